"""Works credited to research groups, against a plain loop over roster and works."""

from tests import brute
from tests.conftest import data_dir, rows_of
from topicfolio import schemas
from topicfolio.operators import marts
from topicfolio.operators.groups import author_groups
from topicfolio.plans import marts_jobs
from topicfolio.sources.tables import read_table


def plain_groups(roster):
    given = lambda v: v is not None and v.strip() not in ("", "nan")
    return {(r["OpenAlexID"].strip(), r[c].strip()) for r in roster if given(r["OpenAlexID"])
            for c in ("RG1", "RG2", "RG3", "RG4") if given(r[c])}


def test_groups_of_an_author(spark):
    # Roster rows made up for the test.
    rows = [{"OpenAlexID": " a1\t", "RG1": "Bees", "RG2": " Bees ", "RG4": "Ants"}, {"OpenAlexID": "a1", "RG3": "Wasps", "RG1": "nan"},
            {"OpenAlexID": "nan", "RG1": "Bees"}, {"OpenAlexID": None, "RG1": "Bees"}, {"OpenAlexID": "a2", "RG1": " "}]
    got = author_groups(spark.createDataFrame(rows, schemas.ROSTER))
    assert rows_of(got) == [("a1", "Ants"), ("a1", "Bees"), ("a1", "Wasps")]


def test_refresh_equals_the_marts_of_plainly_credited_works(spark, data_root):
    folder = data_dir(data_root, "sf0.001")
    groups = {}
    for author, group in plain_groups(brute.load(folder, "roster")):
        groups.setdefault(author, []).append(group)
    works = [tuple({**w, "institution_ror": g}[c] for c in schemas.WORKS_COLUMNS)
             for w in brute.load(folder, "authored_works") for g in groups.get(w["author_openalex_id"], [])]
    works = spark.createDataFrame(works, schemas.WORKS)
    snap = marts.build_snapshot(works, read_table(spark, folder, "concept_year_totals"), read_table(spark, folder, "taxonomy_nodes"),
                                as_of="2025-12-31")
    got = marts_jobs.research_group_refresh(spark, folder)
    assert rows_of(got) == rows_of(marts.latest_with_gaps(snap)) and got.columns[0] == "group_name" and got.count()
