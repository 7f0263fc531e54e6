"""Comparisons between units, authors, institutions and harvests, with rows worked out by hand (all made up)."""

import datetime as dt

from tests.conftest import data_dir, rows_of
from topicfolio import schemas
from topicfolio.operators import comparison
from topicfolio.plans import comparison_jobs
from topicfolio.sources.tables import read_table


def works_of(spark, rows):
    return spark.createDataFrame([(w, None, y, a, None, u, u, u, c, 2, c) for w, y, a, u, c in rows], schemas.WORKS)


def test_topic_experts(spark):
    works = works_of(spark, [("w1", 2020, "a", "A", "x"), ("w1", 2020, "a", "A", "x"), ("w2", 2021, "a", "A", "x"),
                             ("w3", 2019, "b", "A", "x"), ("w4", None, "c", "A", "x"), ("w5", 2022, "d", "A", "x")])
    roster = spark.createDataFrame([tuple({"OpenAlexID": " a\t", "Name": " Ann "}.get(c) for c in schemas.ROSTER_COLUMNS)] * 2,
                                   schemas.ROSTER)
    assert rows_of(comparison.topic_experts(works, roster, most=3)) == [
        ("x", 1, "a", "Ann", 2, 2021), ("x", 2, "d", None, 1, 2022), ("x", 3, "b", None, 1, 2019)]


def test_unit_peers(spark):
    works = works_of(spark, [("w1", 2020, "a", "A", "x"), ("w2", 2020, "a", "A", "x"), ("w3", 2020, "a", "A", "y"),
                             ("w1", 2020, "b", "B", "x"), ("w9", 2020, "c", "C", "y"), ("w9", None, "c", "C", "y"), ("w8", 1, "d", "D", "z")])
    assert rows_of(comparison.unit_peers(works)) == [
        ("A", 1, "B", 0.894427, 1), ("A", 2, "C", 0.447214, 1), ("B", 1, "A", 0.894427, 1), ("C", 1, "A", 0.447214, 1)]


def test_institution_network(spark):
    def record(work, year, *authors):
        units = [(None, [(k, None, None) for k in keys]) for keys in authors]
        return (work, str(year), None, year, None, [(None, text, i) for text, i in units], None, dt.datetime(2024, 1, 1))

    rows = [record("w1", 2020, "ab", "bc"), record("w2", 2022, "ba"), record("w3", 2010, "ab"), record("w4", 2021, "a", "")]
    got = rows_of(comparison.institution_network(spark.createDataFrame(rows, schemas.WORK_RECORD)))
    assert got == [("a", "b", 2, 2020, 2022), ("a", "c", 1, 2020, 2020), ("b", "c", 1, 2020, 2020)]


def test_harvest_changes(spark, data_root):
    old = works_of(spark, [("same", 2020, "a", "A", "x"), ("same", 2020, "a", "A", "x"), ("gone", 2020, "a", "A", "x"),
                           ("unit", 2020, "a", "A", "x"), ("topic", 2020, "a", "A", "x"), ("year", None, "a", "A", "x")])
    new = works_of(spark, [("same", 2020, "a", "A", "x"), ("new", 2020, "a", "A", "x"), ("unit", 2020, "a", "B", "x"),
                           ("topic", 2020, "a", "A", "x"), ("topic", 2020, "a", "A", "y"), ("year", 2020, "a", "A", "x")])
    assert rows_of(comparison.harvest_changes(old, new)) == sorted([
        ("same", "same", 1, 1, False, False), ("gone", "gone", 1, 0, None, None), ("new", "new", 0, 1, None, None),
        ("unit", "changed", 1, 1, True, False), ("topic", "changed", 1, 2, False, True), ("year", "changed", 1, 1, False, False)], key=repr)
    table = read_table(spark, data_dir(data_root, "odd"), "authored_works")
    assert {r.status for r in comparison.harvest_changes(table, table).collect()} == {"same"}


def test_gap_partners(spark):
    snap = spark.createDataFrame([(u, "x", lq, w, mass) for u, lq, w, mass in [
        ("A", 0.5, 1, True), ("B", 2.0, 9, True), ("C", 1.0, 9, True), ("D", 3.0, 20, False), ("E", 1.5, 12, True)]],
        "unit_id string, concept_id string, lq double, works long, has_critical_mass boolean")
    gaps = spark.createDataFrame([("A", "x", "ex", 0.4), ("B", "x", "ex", 0.0), ("E", "x", "ex", 0.1)],
                                 "unit_id string, concept_id string, concept_label string, gap_score double")
    works = works_of(spark, [("w1", 2020, "a", "A", "q"), ("w1", 2020, "b", "E", "x"), ("w1", 2020, "b", "E", "q"), ("w2", 2020, "b", "B", "x")])
    assert rows_of(comparison.gap_partners(snap, works, gaps, most=2)) == [
        ("A", "x", 1, "ex", 0.4, "E", 1.5, 12, 1), ("A", "x", 2, "ex", 0.4, "B", 2.0, 9, 0),
        ("E", "x", 1, "ex", 0.1, "B", 2.0, 9, 0), ("E", "x", 2, "ex", 0.1, "C", 1.0, 9, 0)]


def test_jobs_run_on_odd_tables(spark, data_root):
    d = data_dir(data_root, "odd")
    for name in ("topic_experts", "gap_partners", "unit_peers", "institution_network", "harvest_changes"):
        assert getattr(comparison_jobs, name)(spark, d).count() > 0
