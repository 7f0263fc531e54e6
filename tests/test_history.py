"""The history of gaps equals the marts built from what was known at the end of each year."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from topicfolio import schemas
from topicfolio.operators import history, marts
from topicfolio.plans import marts_jobs
from topicfolio.sources.tables import read_table


@pytest.mark.parametrize("name, year", [("sf0.001", 2016), ("odd", 2021), ("sf0.001", 2025)])
def test_year_equals_the_marts_of_that_year(spark, data_root, name, year):
    folder = data_dir(data_root, name)
    works, totals, nodes = (read_table(spark, folder, t) for t in ("authored_works", "concept_year_totals", "taxonomy_nodes"))
    snap = marts.build_snapshot(works.where(F.coalesce(F.col("year") <= year, F.lit(True))),
                                totals.where(F.coalesce(F.col("period") <= year, F.lit(True))), nodes, as_of="2025-12-31")
    want = marts.latest_with_gaps(snap).drop("concept_label")
    got = marts_jobs.gap_history(spark, folder).where(F.col("as_of") == year)
    assert rows_of(got.drop("as_of", "concept_label")) == rows_of(want)
    labels = {r.concept_id: r.concept_label for r in marts_jobs.concept_labels(spark, folder).collect()}
    assert all(labels[r.concept_id] == r.concept_label for r in got.select("concept_id", "concept_label").distinct().collect())


def test_rows_last_until_the_next_one(spark):
    # Works and totals made up for the test: unit u has works on x in 2014, 2017 and 2018.
    works = [(f"w{y}", f"{y}-01-01", y, "a", None, "u", "u", "u", "x", 2, "Ex") for y in (2014, 2017, 2018)]
    works = spark.createDataFrame([*works, ("w0", None, None, "a", None, "u", "u", "u", "x", 2, "Ex")], schemas.WORKS)
    totals = spark.createDataFrame([("x", 2014, 1), ("x", 2016, 9), ("x", None, 4)], schemas.GLOBALS)
    got = history.gap_history(works, totals, spark.createDataFrame([], schemas.TAXONOMY_NODES), 2013, 2019, n=2)
    got = {r.as_of: (r.latest_period, r.lq, r.has_critical_mass, r.global_growth, r.gap_score) for r in got.collect()}
    assert got == {
        2014: (2014, 1.0, False, -0.5, 0.0), 2015: (2014, 1.0, False, -0.5, 0.0), 2016: (2014, 1.0, False, 2.0, 0.0),
        2017: (2017, None, False, 2.0, 2.0), 2018: (2018, None, False, 2.0, 2.0), 2019: (2018, None, False, 2.0, 2.0),
    }
