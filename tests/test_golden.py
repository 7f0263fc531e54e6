"""Small hand-built cases with values worked out by hand. All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topicfolio import schemas
from topicfolio.functions.dates import parse_publication_date
from topicfolio.operators import attribution, facts, marts, records, roster, seeds, taxonomy
from topicfolio.operators.facts import global_concept_counts
from topicfolio.plans import harvest_jobs


def works_frame(spark, rows):
    full = [(w, f"{y}-06-01", y, a, None, u or f"author:{a}", u or f"Author {a}", u, c, lvl, c.lower())
            for (w, y, a, u, c, lvl) in rows]
    return spark.createDataFrame(full, schemas.WORKS)


METRIC_ROWS = [
    ("w01", 2019, "a1", "U1", "CA", 2), ("w02", 2020, "a2", "U2", "CB", 3), ("w03", 2021, "a1", "U1", "CA", 2),
    ("w04", 2021, "a1", "U1", "CA", 2), ("w05", 2022, "a1", "U1", "CA", 2), ("w06", 2023, "a1", "U1", "CA", 2),
    ("w06", 2023, "a1", "U1", "CA", 2), ("w06", 2023, "a2", "U2", "CA", 2), ("w07", 2023, "a2", "U2", "CA", 2),
    ("w08", 2023, "a2", "U2", "CA", 2), ("w09", 2023, "a3", None, "CA", 2), ("w10", 2023, "a1", "U1", "CB", 3),
    ("w10", 2023, "a4", "U1", "CB", 3), ("w11", 2023, "a1", "U1", "CB", 3), ("w12", 2023, "a1", "U1", "CB", 3),
    ("w12", 2023, "a1", "U1", "CZ", 0),
]


def test_metrics_by_hand(spark):
    works = works_frame(spark, METRIC_ROWS)
    totals = global_concept_counts(works)
    tax = spark.createDataFrame([], schemas.TAXONOMY_NODES)
    snap = marts.build_snapshot(works, totals, tax, n=3, threshold=4, as_of="2025-12-31")
    got = {(r.unit_id, r.concept_id): r for r in snap.collect()}
    gaps = {(r.unit_id, r.concept_id): r.gap_score for r in marts.gap_portfolio(snap).collect()}
    assert set(got) == {("U1", "CA"), ("U1", "CB"), ("U2", "CA"), ("U2", "CB")}
    r = got[("U1", "CA")]
    assert (r.period, r.works, r.active_hits, r.has_critical_mass) == (2023, 1, 4, True)
    assert r.lq == pytest.approx(0.6875) and r.share_global == pytest.approx(4 / 11)
    assert r.growth_rate == pytest.approx(0.5 ** (1 / 3) - 1)
    assert r.global_growth == pytest.approx(2 ** (1 / 3) - 1)
    assert gaps[("U1", "CA")] == pytest.approx((2 ** (1 / 3) - 1) * 0.3125)
    r = got[("U1", "CB")]
    assert (r.works, r.active_hits, r.has_critical_mass, r.growth_rate, r.global_growth) == (3, 2, False, None, None)
    assert r.lq == pytest.approx(2.75)
    r = got[("U2", "CA")]
    assert (r.works, r.active_hits, r.lq) == (3, 1, pytest.approx(2.75))
    r = got[("U2", "CB")]
    assert (r.period, r.works, r.lq) == (2020, 1, pytest.approx(1.0))
    assert gaps[("U1", "CB")] == 0.0 and gaps[("U2", "CA")] == 0.0
    assert all(str(v) != "-0.0" for v in gaps.values())


def test_missing_global_row_gives_null_lq_and_growth_score(spark):
    works = works_frame(spark, [("w1", 2024, "a1", "U1", "CQ", 2)])
    totals = spark.createDataFrame(
        [("CQ", 2015 + i, 100) for i in range(7)] + [("CQ", 2023, int(100 * 1.2 ** 8))], schemas.GLOBALS
    )
    snap = marts.build_snapshot(works, totals, spark.createDataFrame([], schemas.TAXONOMY_NODES), as_of="2025-12-31")
    (row,) = marts.gap_portfolio(snap).collect()
    assert row.lq is None
    assert row.global_growth == pytest.approx(0.2, abs=1e-3)
    assert row.gap_score == pytest.approx(row.global_growth)


def test_recent_works_cutoff(spark):
    dates = ["2022-12-31", "2023-01-01", "2025-01-01", "2023-05", "2023-01-01T10:00:00Z"]
    rows = [(f"w{i}", d, 2023, "a1", None, "U1", "U1", "U1", "CA", 2, "x") for i, d in enumerate(dates)]
    works = spark.createDataFrame(rows, schemas.WORKS)
    (r,) = facts.concept_period_facts(works, as_of=dt.date(2024, 6, 30)).collect()
    assert (r.works, r.works_lastyear) == (5, 2)


def test_dates_fall_back_to_year(spark):
    good = ["2020", "2020-05", "20200517", "2020-05-17T10:00:00Z", "2020-02-29", "20200101T101530Z", "2020-01-01T1030"]
    bad = ["2020-13-01", "2021-02-30", "2020-5-7", "", None, "n.d.", "forthcoming", "2020-05-17 10:00", "2020-05-17T10:1530"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r.y for r in df.select(F.coalesce(F.year(parse_publication_date(F.col("t"))), F.lit(1999)).alias("y"))
           .collect()]
    assert got == [2020] * len(good) + [1999] * len(bad)


def test_first_nonempty_date_field(spark):
    rows = [("w1", "", "2019-03-01", 2018, ("2017",), None, None, dt.datetime(2024, 1, 1)),
            ("w2", None, None, 2016, ("bad",), None, None, dt.datetime(2024, 1, 1)),
            ("w3", None, "", 2014, ("2016-02-01",), None, None, dt.datetime(2024, 1, 1))]
    recs = spark.createDataFrame(rows, schemas.WORK_RECORD)
    got = {r.work_id: (r.published_date, r.year) for r in records.record_dates(recs).collect()}
    assert got == {"w1": ("2019-03-01", 2019), "w2": ("bad", 2016), "w3": ("2016-02-01", 2016)}
    assert {r.work_id for r in records.records_since(recs).collect()} == {"w1", "w2", "w3"}


def test_concepts_and_fallback_label(spark):
    concepts = [("https://x/x-ray_c12ab", 0, None), ("C2", None, "Dropped"), ("", 2, "Dropped"),
                ("C3", 3, ""), ("C4", 2, " padded "), ("C4", 2, " padded ")]
    recs = spark.createDataFrame([("w1", "2020-01-01", None, 2020, None, None, concepts, dt.datetime(2024, 1, 1))],
                                 schemas.WORK_RECORD)
    got = sorted(tuple(r) for r in records.work_concepts(recs).collect())
    assert got == sorted([("w1", "https://x/x-ray_c12ab", 0, "X-Ray C12Ab"), ("w1", "C3", 3, "C3"),
                          ("w1", "C4", 2, " padded "), ("w1", "C4", 2, " padded ")])


def test_roster_ids_cleaning_and_failure(spark):
    cols = schemas.ROSTER_COLUMNS

    def roster_of(ids):
        return spark.createDataFrame([tuple(i if c == "OpenAlexID" else "x" for c in cols) for i in ids],
                                     schemas.ROSTER)

    got = sorted(r.openalex_id for r in roster.roster_ids(roster_of([" A1 ", "nan", "", None, "A1", "\tA2\n"]))
                 .collect())
    assert got == ["A1", "A1", "A2"]
    with pytest.raises(roster.RosterError):
        roster.roster_ids(roster_of(["nan", " ", None]))
    with pytest.raises(roster.RosterError):
        roster.roster_ids(roster_of(["A1"]).drop("OpenAlexID"))


# Affiliations of a made-up museum; the later of two equal priorities never wins, and two patterns can't be used.
RULES = [("conservation", "unit:care", "Conservation", 10, 1), ("(?i)painting", "unit:art", "Art", 30, 2),
         (r"\bCoins?\b", "unit:coins", None, 30, 3), ("(?i)medals", None, "Medals", 30, 4), ("*", "unit:star", "Star", 99, 5),
         (None, "unit:none", "None", 99, 6), ("(?i)CONSERVATION", "unit:late", "Late", 10, 7)]
CASES = [
    # work, author, affiliation, institutions (id, key, name), expected unit, name, institution key, rule, step
    ("both", "ann", "Painting conservation", [], ("unit:art", "Art", None, 2, 2)),
    ("tie", "ann", "conservation lab", [("i1", "r1", "Museum")], ("unit:care", "Conservation", "r1", 1, 2)),
    ("named", "ann", "Coin room", [("i1", "r1", "Museum")], ("unit:coins", "Museum", "r1", 3, 2)),
    ("keyed", "ann", "medals", [("i1", None, "Museum")], ("i1", "Medals", "i1", 4, 2)),
    ("bare", "ann", "Medals", None, ("author:ann", "Medals", None, 4, 2)),
    ("by name", "ann", None, [("i1", "r1", "Zoo"), ("i2", "r2", "Paintings")], ("unit:art", "Art", "r2", 2, 2)),
    ("longest", "ann", "coins", [("i1", "r1", "Zoo"), ("i2", "r2", "Gallery"), ("i3", "r3", "Academy")], ("r2", "Gallery", "r2", None, 3)),
    ("unnamed", "ann", "", [("i4", "", None)], ("i4", "i4", "i4", None, 3)),
    ("alone", "ann", None, None, ("author:ann", "Author ann", None, None, 4)),
    ("moved", "bob", "Painting", [("i1", "r1", "Museum")], ("unit:desk", "Author bob", None, 2, 1)),
]


@pytest.fixture(scope="module")
def museum(spark, tmp_path_factory):
    """The cases as stored tables; ann stands twice on the roster."""
    out = str(tmp_path_factory.mktemp("museum"))
    concepts = [("http://c/dry_fresco", 2, None), ("c2", None, "no level"), ("c3", 3, "Frames")]
    tables = {
        "work_records": [(w, "2020-01-01", None, 2019, None, [((a,), text, units)], concepts, dt.datetime(2024, 1, 1))
                         for w, a, text, units, _ in CASES]
        + [("old", "2011-01-01", None, 2011, None, [(("ann",), "Painting", None)], concepts, dt.datetime(2024, 1, 1))],
        "roster": [tuple(i if c == "OpenAlexID" else "x" for c in schemas.ROSTER_COLUMNS) for i in ("ann", " ann ", "bob")],
        "unit_aliases": RULES, "author_overrides": [("bob", "unit:first", "First", 1), (" bob", "unit:desk ", " ", 2)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def test_units_of_every_step(spark, museum):
    want = {w: (unit, name, key, step) for w, _, _, _, (unit, name, key, _, step) in CASES}
    got = {r.work_id: (r.unit_id_auto, r.unit_name_auto, r.institution_ror, r.step)
           for r in harvest_jobs.resolve_unit(spark, museum).collect()}
    assert got == want | {"old": ("unit:art", "Art", None, 2)}
    rules = {r.work_id: r.rule_order for r in harvest_jobs.alias_matches(spark, museum).collect()}
    assert rules == {c[0]: c[4][3] for c in CASES} | {"old": 2}


def test_rule_ranks_and_usage(spark, museum):
    got = {r.rule_order: (r.valid, r["rank"], r.pairs) for r in harvest_jobs.alias_rule_usage(spark, museum).collect()}
    assert got == {1: (True, 4, 1), 2: (True, 1, 3), 3: (True, 2, 1), 4: (True, 3, 2), 5: (False, None, 0),
                   6: (False, None, 0), 7: (True, 5, 0)}
    summary = {(r.unit_id_auto, r.step): (r.pairs, r.authors) for r in harvest_jobs.attribution_summary(spark, museum).collect()}
    assert summary[("unit:art", 2)] == (3, 1) and summary[("unit:desk", 1)] == (1, 1) and len(summary) == 9


def test_harvest_rows(spark, museum):
    """Each work since 2015 gives a row per usable concept, twice for the author who is listed twice."""
    rows = harvest_jobs.harvest_works(spark, museum).collect()
    assert len(rows) == 9 * 2 * 2 + 2 and {r.year for r in rows} == {2020}
    assert {(r.concept_id, r.concept_level, r.concept_label_openalex) for r in rows} == {
        ("http://c/dry_fresco", 2, "Dry Fresco"), ("c3", 3, "Frames")}
    assert {(r.work_id, r.unit_id_auto, r.institution_ror) for r in rows} == {(c[0], c[4][0], c[4][2]) for c in CASES}


def test_best_institutions(spark, museum):
    got = {(r.work_id, r.position): (r.institution_key, r.institution_name)
           for r in harvest_jobs.best_institutions(spark, museum).collect()}
    assert got[("longest", 1)] == ("r2", "Gallery") and got[("unnamed", 1)] == ("i4", "i4")
    assert ("alone", 1) not in got and ("both", 1) not in got and len(got) == 7


def test_many_rules_are_matched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(seeds, "RULE_BLOCK", 5000)
    rules = [(f"room {k}$", f"unit:{k}", None, k % 7, k) for k in range(12_000)]
    table = seeds.alias_rule_table(spark.createDataFrame(rules, schemas.ALIAS_RULES))
    ranked = [r.rule_order for r in table.orderBy("rank").collect()]
    assert ranked == sorted(range(12_000), key=lambda k: (-(k % 7), k))
    texts = spark.createDataFrame([("room 11999",), ("room 3",), ("hall",)], "haystack string")
    found = attribution.with_alias_match(texts, seeds.load_alias_rules(table)).collect()
    assert {r.haystack: r.rule_order for r in found} == {"room 11999": 11999, "room 3": 3, "hall": None}


def test_deep_hierarchy(spark):
    nodes = spark.createDataFrame([(f"n{k}", None, 1, [f"n{k + 1}"], None, None, None) for k in range(70)], schemas.TAXONOMY_NODES)
    pairs = taxonomy.ancestors(nodes)
    assert pairs.count() == 70 * 71 // 2 and pairs.agg({"depth": "max"}).first()[0] == 70
