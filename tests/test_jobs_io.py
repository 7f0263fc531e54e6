"""Jobs that write: exports, seed, harvest tables, upsert; and the approximate counts' bound."""

import os
import tempfile

import pytest

from tests.conftest import data_dir, rows_of
from topicfolio import schemas
from topicfolio.plans import catalog_jobs, harvest_jobs, marts_jobs
from topicfolio.plans.dashboard import build_marts
from topicfolio.sources.exports import read_csv, write_csv
from topicfolio.sources.tables import read_table


def test_csv_round_trip_keeps_awkward_text(spark):
    # Labels made up for the test, with a comma, a quote, a newline, a pipe and an empty value.
    rows = [("a", 'Label, with "quotes"\nand a newline', 1), ("b", "", 2), ("c", None, 3), ("d", "x|y,z", 4),
            ("e", "  padded\t", 5)]
    schema = "k string, label string, n int"
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    from pyspark.sql import types as T

    back = read_csv(spark, path, T._parse_datatype_string(schema))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_dashboard_export_files_hold_the_marts(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="exports-")
    counts = {r.export_name: r.row_count for r in catalog_jobs.dashboard_export(spark, d, out).collect()}
    assert set(counts) == {"unit_concept_latest", "gaps_opportunities", "critical_mass_matrix", "portfolio_treemap"}
    expected = {
        "unit_concept_latest": marts_jobs.unit_concept_latest(spark, d),
        "gaps_opportunities": marts_jobs.gap_portfolio(spark, d),
        "critical_mass_matrix": marts_jobs.critical_mass_matrix(spark, d),
        "portfolio_treemap": marts_jobs.portfolio_treemap(spark, d),
    }
    for name, df in expected.items():
        back = read_csv(spark, f"{out}/{name}", df.schema)
        assert counts[name] == df.count()
        assert rows_of(back) == rows_of(df)
    again = {r.export_name: r.row_count for r in catalog_jobs.dashboard_export(spark, d, out).collect()}
    assert again == counts


def test_build_marts_uses_one_snapshot(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    m = build_marts(read_table(spark, d, "authored_works"), read_table(spark, d, "concept_year_totals"),
                    read_table(spark, d, "taxonomy_nodes"), as_of="2025-12-31")
    for df in m.values():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Scan parquet" not in plan or "authored_works" not in plan


def test_full_refresh_writes_everything_and_reruns(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="refresh-")
    first = rows_of(catalog_jobs.full_refresh(spark, d, out))
    works = spark.read.schema(schemas.WORKS).parquet(f"{out}/works")
    assert rows_of(works) == rows_of(harvest_jobs.harvest_works(spark, d))
    totals = spark.read.schema(schemas.GLOBALS).parquet(f"{out}/concept_year_totals")
    assert totals.count() > 0
    assert rows_of(catalog_jobs.full_refresh(spark, d, out)) == first


def test_taxonomy_seed_round_trip(spark, data_root):
    d = data_dir(data_root, "odd")
    from topicfolio.operators.taxonomy import taxonomy_seed

    want = rows_of(taxonomy_seed(read_table(spark, d, "taxonomy_nodes")))
    assert rows_of(catalog_jobs.taxonomy_seed(spark, d, tempfile.mkdtemp(prefix="seed-"))) == want
    assert all(r[3] is not None for r in want)


def test_works_upsert_replaces_carried_works_and_is_idempotent(spark, data_root):
    from tests import brute
    from tests.conftest import norm

    d = data_dir(data_root, "sf0.001")
    table = tempfile.mkdtemp(prefix="upsert-") + "/works"
    read_table(spark, d, "authored_works").write.parquet(table)
    first = rows_of(harvest_jobs.works_upsert(spark, d, works_path=table))
    carried = {r["id"] for r in brute.load(d, "work_records")}
    kept = [tuple(r[c] for c in schemas.WORKS_COLUMNS) for r in brute.load(d, "authored_works")
            if r["work_id"] not in carried]
    fresh = rows_of(harvest_jobs.harvest_works(spark, d))
    assert first == sorted([*(tuple(norm(x) for x in r) for r in kept), *fresh], key=repr)
    assert rows_of(harvest_jobs.works_upsert(spark, d, works_path=table)) == first


def test_union_harvests_keeps_every_row(spark, data_root):
    from tests import brute
    from tests.conftest import norm

    d = data_dir(data_root, "sf0.001")
    stored = [tuple(r[c] for c in schemas.WORKS_COLUMNS) for r in brute.load(d, "authored_works")]
    want = sorted([*(tuple(norm(x) for x in r) for r in stored), *rows_of(harvest_jobs.harvest_works(spark, d))], key=repr)
    assert rows_of(harvest_jobs.union_harvests(spark, d)) == want


def test_approx_counts_within_five_percent(spark, data_root):
    d = data_dir(data_root, "sf0.01")
    exact = {(r[0], r[1]): r[2] for r in marts_jobs.global_concept_counts(spark, d).collect()}
    approx = {(r[0], r[1]): r[2] for r in marts_jobs.approx_global_concept_counts(spark, d).collect()}
    assert set(exact) == set(approx)
    assert all(v >= 1 and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in approx.items())
    exact = {(r[0], r[1], r[2]): (r[3], r[5]) for r in marts_jobs.concept_period_facts(spark, d).collect()}
    approx = {(r[0], r[1], r[2]): (r[3], r[4]) for r in marts_jobs.approx_concept_period_facts(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, (w, a) in approx.items():
        assert abs(w - exact[k][0]) <= 0.05 * exact[k][0] and abs(a - exact[k][1]) <= 0.05 * exact[k][1]


def test_rollup_matches_brute_force(spark, data_root):
    d = data_dir(data_root, "odd")
    roll = {(r.unit_id, r.area_id): r for r in catalog_jobs.taxonomy_rollup(spark, d).collect()}
    nodes = {r.id: r for r in read_table(spark, d, "taxonomy_nodes").collect()}
    anc = {}
    for r in catalog_jobs.taxonomy_ancestors(spark, d).collect():
        anc.setdefault(r.id, {})[r.ancestor] = r.depth
    want = {}
    for r in marts_jobs.unit_concept_latest(spark, d).collect():
        areas = dict(anc.get(r.concept_id, {}))
        if r.concept_id in nodes:
            areas[r.concept_id] = 0
        for area, depth in areas.items():
            w = want.setdefault((r.unit_id, area), [0, 0, 0, 0, None, depth])
            w[0] += 1
            w[1] += r.works_latest
            w[2] += 1 if r.has_critical_mass else 0
            w[3] += 1 if (r.lq is not None and r.lq >= 1) else 0
            w[4] = r.lq if w[4] is None else (max(w[4], r.lq) if r.lq is not None else w[4])
            w[5] = min(w[5], depth)
    assert set(roll) == set(want)
    for k, (n, works, crit, spec, max_lq, depth) in want.items():
        g = roll[k]
        assert (g.concepts, g.works_latest, g.critical_concepts, g.specialised_concepts, g.min_depth) == (
            n, works, crit, spec, depth)
        assert (g.max_lq is None and max_lq is None) or abs(g.max_lq - max_lq) < 1e-9


def test_empty_harvest_still_writes_both_tables(spark, data_root):
    from topicfolio.plans.harvest import harvest_works, write_works

    d = data_dir(data_root, "sf0.001")
    empty = harvest_works(read_table(spark, d, "work_records"), read_table(spark, d, "roster"),
                          read_table(spark, d, "unit_aliases"), read_table(spark, d, "author_overrides"),
                          start="2999-01-01")
    out = tempfile.mkdtemp(prefix="empty-harvest-")
    works = write_works(spark, empty, f"{out}/works", f"{out}/totals")
    assert works.count() == 0
    raw_works = spark.read.parquet(f"{out}/works")
    raw_totals = spark.read.parquet(f"{out}/totals")
    assert raw_works.columns == schemas.WORKS_COLUMNS
    assert raw_totals.columns == ["concept_id", "period", "global_works"] and raw_totals.count() == 0


def test_failed_replacement_leaves_the_old_table(spark, tmp_path):
    from pyspark.sql import functions as F

    from topicfolio.sources.folders import recover_table, replace_table

    path = str(tmp_path / "table")
    spark.range(5).write.parquet(path)
    bad = spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error("made up").cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        replace_table(bad, path)
    assert spark.read.parquet(path).count() == 5
    replace_table(spark.read.parquet(path).where("id > 1"), path)
    assert spark.read.parquet(path).count() == 3
    os.rename(path, str(tmp_path / "table.next-cut"))  # as after a run that stopped between the two renames
    recover_table(spark, path)
    assert spark.read.parquet(path).count() == 3
