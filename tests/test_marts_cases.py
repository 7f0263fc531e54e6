"""Every mart and dashboard view over a small made-up works table, with values worked out by hand.

Topic x has 25,600 works worldwide in 2023 (256 times those of 2016, so it
doubles on average each of eight years) and topic y has 1,000.  Unit A has 4
works on x in 2023, unit B has 1 on x and 3 on y.  The three unit-topic rows of
2023 add up to 25,600 + 25,600 + 1,000 = 52,200 works.
"""

import re

import pytest

from tests.conftest import norm, rows_of
from topicfolio import schemas
from topicfolio.operators.metrics_sql import CONCEPTS_DIM_SQL, GLOBAL_CONCEPT_COUNTS_SQL, GLOBALS_BY_PERIOD_SQL
from topicfolio.plans import catalog_jobs
from topicfolio.plans import marts_jobs as J

X, Y = "http://topics.example/x", "y"
LQ_AX, LQ_BX, LQ_BY = 52200 / 25600, 0.25 * 52200 / 25600, 0.75 * 52.2
GAP = 1 - LQ_BX


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("marts"))

    def row(work, year, author, unit, concept, level=2, date=None, label="ex"):
        own = f"team {unit}" if unit else f"author:{author}"
        return (work, date or f"{year}-06-01", year, author, None, own, own, unit, concept, level, label)

    works = [row(f"a{y}", y, "p", "A", X) for y in range(2016, 2024)]
    works += [row(f"a2023-{k}", 2023, "p", "A", X) for k in range(3)] + [row("a2023", 2023, "q", "A", X)]
    works += [row("b1", 2023, "q", "B", X), row("b2", 2023, "q", "B", Y, 3, label="why"), row("b3", 2023, "r", "B", Y, 3, label=None),
              row("b4", 2023, "r", "B", Y, 3, "2024-02-01", "Why"), row("b4", 2023, "r", "B", Y, 3, "2024-02-01", "Why")]
    works += [row("c1", 2023, "s", None, X), row("a0", None, "p", "A", Y, 3), row("a9", 2023, "p", "A", "z", 0)]
    totals = [(X, y, 100) for y in range(2016, 2023)] + [(X, 2023, 25000), (X, 2023, 600), (Y, 2023, 1000), (Y, None, 5)]
    nodes = [(X, "Topic x", 2, ["TAX:top"], None, None, None), ("TAX:top", "Top", 1, [], None, None, None)]
    for name, rows in (("authored_works", works), ("concept_year_totals", totals), ("taxonomy_nodes", nodes)):
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def panel(unit, concept, year, works, hits, works_all=None, total=100, share=1.0, all_total=100):
    return (unit, concept, year, works, works_all or works, total, share, total / all_total, hits)


LATEST = [panel("A", X, 2023, 4, 5, 4, 25600, 1.0, 52200), panel("B", X, 2023, 1, 1, 4, 25600, 0.25, 52200),
          panel("B", Y, 2023, 3, 2, 4, 1000, 0.75, 52200)]
EARLIER = [panel("A", X, 2016 + k, 1, min(k + 1, 4)) for k in range(7)]
GAPS = [("B", X, "Topic x", LQ_BX, 1, 1.0, GAP), ("A", X, "Topic x", LQ_AX, 4, 1.0, 0.0), ("B", Y, "why", LQ_BY, 3, None, 0.0)]
TABLE = [("A", 1, X, "Topic x", X, 2.04, 5, 1.0, 0.0), ("B", 1, X, "Topic x", X, 0.51, 1, 1.0, 0.49),
         ("B", 2, Y, "why", None, 39.15, 2, 0.0, 0.0)]

EXPECTED = {
    "concept_period_facts": [("A", X, 2016 + k, 1, 0, 1) for k in range(7)] + [
        ("A", X, 2023, 4, 0, 2), ("A", Y, None, 1, 0, 1), ("B", X, 2023, 1, 0, 1), ("B", Y, 2023, 3, 1, 2), (None, X, 2023, 1, 0, 1)],
    "unit_period_totals": [("A", 2016 + k, 1) for k in range(7)] + [("A", 2023, 4), ("A", None, 1), ("B", 2023, 4), (None, 2023, 1)],
    "unit_concept_period": EARLIER + LATEST,
    "latest_panel_rows": LATEST,
    "location_quotient": [("A", X, 2016 + k, 1.0) for k in range(7)] + [
        ("A", X, 2023, LQ_AX), ("B", X, 2023, LQ_BX), ("B", Y, 2023, LQ_BY)],
    "lq_growth": [("A", X, 2023, LQ_AX, 4, 4 ** (1 / 8) - 1), ("B", X, 2023, LQ_BX, 1, None), ("B", Y, 2023, LQ_BY, 3, None)],
    "critical_mass": [("A", X, 2023, 5, True), ("B", X, 2023, 1, False), ("B", Y, 2023, 2, False)],
    "critical_mass_matrix": [("A", X, LQ_AX, 5), ("B", X, LQ_BX, 1), ("B", Y, LQ_BY, 2)],
    "concept_labels": [(X, "Topic x"), (Y, "why"), ("z", "ex")],
    "unit_concept_latest": [("A", X, "Topic x", 2023, LQ_AX, 4, True), ("B", X, "Topic x", 2023, LQ_BX, 1, False),
                            ("B", Y, "why", 2023, LQ_BY, 3, False)],
    "global_momentum": [(X, 1.0), (Y, None)],
    "gap_portfolio": GAPS,
    "portfolio_treemap": [("Topic x", 1, "A", 4), ("Topic x", 1, "B", 1), ("why", 1, "B", 3)],
    "treemap_nodes": [("A", "Topic x", "", 4), ("B", "Topic x", "", 1), ("B", "why", "", 3)],
    "matrix_points": [("A", X, "Topic x", LQ_AX, 5, True, True), ("B", X, "Topic x", LQ_BX, 1, False, False),
                      ("B", Y, "why", LQ_BY, 2, True, False)],
    "matrix_extents": [("A", LQ_AX, 5), ("B", LQ_BY, 4)],
    "top_gaps": [("A", 1, X, 0.0), ("B", 1, X, GAP), ("B", 2, Y, 0.0)],
    "gap_table": TABLE,
    "unit_dashboard_slice": TABLE[:1],
    "unit_profile": [("A", 1, 1, 1, 0, 4, None), ("B", 2, 1, 0, 1, 4, X)],
    "topic_opportunities": [(X, "Topic x", 1.0, 2, 1, 1, 5, GAP), (Y, "why", None, 1, 1, 0, 3, 0.0)],
}


def ordered(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows(spark, folder, name):
    assert rows_of(getattr(J, name)(spark, folder)) == ordered(EXPECTED[name])


def test_gaps_come_highest_first(spark, folder):
    assert [(r.unit_id, r.concept_id) for r in J.gap_portfolio(spark, folder).collect()] == [g[:2] for g in GAPS]


def test_gaps_by_attributed_unit(spark, folder):
    """The author without an institution counts as a unit, so x stands three times in the world's sum."""
    got = {(r.unit_id, r.concept_id): r.lq for r in J.gap_portfolio_by_alias_unit(spark, folder).collect()}
    assert got == pytest.approx({("team A", X): 77800 / 25600, ("author:s", X): 77800 / 25600,
                                 ("team B", X): 0.25 * 77800 / 25600, ("team B", Y): 0.75 * 77.8})


def test_typed_unit(spark, folder):
    for typed, want in ((" B\t", TABLE[1:]), ("nobody", []), ("  ", []), ("b", [])):
        assert rows_of(J.unit_dashboard_slice(spark, folder, unit=typed)) == ordered(want)


def test_parameters(spark, folder):
    assert rows_of(J.critical_mass(spark, folder, threshold=2)) == ordered(
        [("A", X, 2023, 5, True), ("B", X, 2023, 1, False), ("B", Y, 2023, 2, True)])
    growth = {r.unit_id: r.growth_rate for r in J.lq_growth(spark, folder, n=2).where(f"concept_id = '{X}'").collect()}
    assert growth == {"A": pytest.approx(1.0), "B": None}


def test_rollup(spark, folder):
    assert rows_of(catalog_jobs.taxonomy_rollup(spark, folder)) == ordered([
        ("A", X, "Topic x", 2, 0, 1, 4, 1, 1, LQ_AX), ("A", "TAX:top", "Top", 1, 1, 1, 4, 1, 1, LQ_AX),
        ("B", X, "Topic x", 2, 0, 1, 1, 0, 0, LQ_BX), ("B", "TAX:top", "Top", 1, 1, 1, 1, 0, 0, LQ_BX)])


@pytest.mark.parametrize("name,sql", [("globals_by_period", GLOBALS_BY_PERIOD_SQL), ("concepts_dim", CONCEPTS_DIM_SQL),
                                      ("global_concept_counts", GLOBAL_CONCEPT_COUNTS_SQL)])
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_counts_match_sql(spark, data_root, size, name, sql):
    from tests.conftest import data_dir, duck_rows

    d = data_dir(data_root, size)
    assert rows_of(getattr(J, name)(spark, d)) == duck_rows(d, sql)


def test_shares_need_no_shuffle_by_year(spark, folder):
    """Only the sums of a year may be dealt by year alone, and marts without labels read no taxonomy."""
    for name in ("lq_growth", "critical_mass", "critical_mass_matrix"):
        plan = getattr(J, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(period#\d+, \d+\)", plan)
        assert "taxonomy_nodes" not in plan and "label" not in plan
