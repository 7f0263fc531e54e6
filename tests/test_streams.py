"""Streams processed in pieces, stopped and resumed, end equal to their batch counterparts."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir, rows_of
from topicfolio.plans import harvest_jobs, marts_jobs, stream_jobs
from topicfolio.sources.buckets import latest_version
from topicfolio.sources.tables import read_table
from topicfolio.streaming import counts, harvest, marts
from topicfolio.streaming.sources import table_stream, use_rocksdb_state


def split_table(src_folder, name, parts, seed=7):
    """Copy a table into ``parts`` shuffled files (rows in random order) under a new folder."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    chunks = [idx[i::parts] for i in range(parts)]
    return out, [table.take(c) for c in chunks]


def land(folder, pieces, i):
    pq.write_table(pieces[i], os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def source(data_root):
    return data_dir(data_root, "odd")


def test_global_counts_resume(spark, source):
    use_rocksdb_state(spark)
    inbox, pieces = split_table(source, "authored_works", 3)
    out = tempfile.mkdtemp(prefix="counts-out-")
    land(inbox, pieces, 0)
    land(inbox, pieces, 1)
    stream = table_stream(spark, inbox, "authored_works", files_per_batch=1, file_glob="*.parquet")
    counts.start_global_counts(stream, f"{out}/t", f"{out}/ck").awaitTermination()
    partial = counts.read_counts(spark, f"{out}/t").count()
    land(inbox, pieces, 2)
    stream = table_stream(spark, inbox, "authored_works", files_per_batch=1, file_glob="*.parquet")
    counts.start_global_counts(stream, f"{out}/t", f"{out}/ck").awaitTermination()
    got = rows_of(counts.read_counts(spark, f"{out}/t"))
    assert partial > 0
    assert got == rows_of(marts_jobs.global_concept_counts(spark, source))


def test_global_counts_repeat_file_counts_once(spark, source):
    """The same rows landing again in a new file do not change any count."""
    use_rocksdb_state(spark)
    inbox, pieces = split_table(source, "authored_works", 2)
    out = tempfile.mkdtemp(prefix="counts-rep-")
    land(inbox, pieces, 0)
    land(inbox, pieces, 1)
    pq.write_table(pieces[0], os.path.join(inbox, "part-again.parquet"))
    stream = table_stream(spark, inbox, "authored_works", files_per_batch=1, file_glob="*.parquet")
    counts.start_global_counts(stream, f"{out}/t", f"{out}/ck").awaitTermination()
    assert rows_of(counts.read_counts(spark, f"{out}/t")) == rows_of(marts_jobs.global_concept_counts(spark, source))


def test_latest_marts_resume(spark, source):
    use_rocksdb_state(spark)
    inbox, pieces = split_table(source, "authored_works", 3, seed=11)
    out = tempfile.mkdtemp(prefix="marts-out-")
    totals = read_table(spark, source, "concept_year_totals")
    tax = read_table(spark, source, "taxonomy_nodes")
    land(inbox, pieces, 0)
    stream = table_stream(spark, inbox, "authored_works", files_per_batch=1, file_glob="*.parquet")
    marts.start_latest_marts(stream, totals, tax, f"{out}/t", f"{out}/ck", as_of="2025-12-31").awaitTermination()
    assert marts.read_latest(spark, f"{out}/t").count() > 0
    land(inbox, pieces, 1)
    land(inbox, pieces, 2)
    stream = table_stream(spark, inbox, "authored_works", files_per_batch=1, file_glob="*.parquet")
    marts.start_latest_marts(stream, totals, tax, f"{out}/t", f"{out}/ck", as_of="2025-12-31").awaitTermination()
    assert rows_of(marts.read_latest(spark, f"{out}/t")) == rows_of(marts_jobs.unit_concept_latest(spark, source))


@pytest.mark.parametrize("merge_every", [20, 3, 1])
def test_harvest_resume_and_revisions(spark, source, merge_every):
    """Versions arrive shuffled over batches; revisions replace, late old versions change nothing.

    The same holds if the log is merged after the third of four batches, or after each.
    """
    use_rocksdb_state(spark)
    inbox, pieces = split_table(source, "work_records", 4, seed=3)
    out = tempfile.mkdtemp(prefix="harvest-out-")
    roster = read_table(spark, source, "roster")
    aliases = read_table(spark, source, "unit_aliases")
    overrides = read_table(spark, source, "author_overrides")
    for i in (0, 1):
        land(inbox, pieces, i)
    stream = table_stream(spark, inbox, "work_records", files_per_batch=1, file_glob="*.parquet")
    harvest.start_harvest(stream, roster, aliases, overrides, f"{out}/log", f"{out}/ck", merge_every=merge_every).awaitTermination()
    between = harvest.current_works(spark, f"{out}/log").count()
    for i in (2, 3):
        land(inbox, pieces, i)
    stream = table_stream(spark, inbox, "work_records", files_per_batch=1, file_glob="*.parquet")
    harvest.start_harvest(stream, roster, aliases, overrides, f"{out}/log", f"{out}/ck", merge_every=merge_every).awaitTermination()
    assert between > 0
    got = rows_of(harvest.current_works(spark, f"{out}/log"))
    assert got == rows_of(harvest_jobs.harvest_works(spark, source))
    merged = latest_version(spark, f"{out}/log_merged")
    assert (merged.progress if merged else None) == {20: None, 3: 2, 1: 3}[merge_every]
    harvest.merge_log(spark, f"{out}/log")
    harvest.merge_log(spark, f"{out}/log")
    assert rows_of(harvest.current_works(spark, f"{out}/log")) == got


def test_harvest_versions_by_hand(spark):
    """Made-up records: a revision replaces, a late stale version is ignored, a too-old revision removes."""
    import datetime as dt

    from topicfolio import schemas

    use_rocksdb_state(spark)
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2024, 9, 1)
    author = [(("A1",), "Dept of Things", [(None, "ror:x", "X Univ")])]

    def rec(wid, date, concepts, ts):
        return (wid, date, None, None, None, author, concepts, ts)

    batches = [
        [rec("w1", "2020-01-01", [("C1", 2, "One")], t1), rec("w2", "2021-01-01", [("C2", 2, "Two")], t1)],
        [rec("w1", "2020-01-01", [("C9", 3, "Nine")], t2), rec("w2", "2010-01-01", [("C2", 2, "Two")], t3)],
        [rec("w1", "2020-01-01", [("C1", 2, "One")], t1), rec("w1", "2020-01-01", [("C9", 3, "Nine")], t2)],
    ]
    inbox = tempfile.mkdtemp(prefix="stream-hand-")
    out = tempfile.mkdtemp(prefix="stream-hand-out-")
    roster = spark.createDataFrame([tuple("A1" if c == "OpenAlexID" else "x" for c in schemas.ROSTER_COLUMNS)],
                                   schemas.ROSTER)
    aliases = spark.createDataFrame([], schemas.ALIAS_RULES)
    overrides = spark.createDataFrame([], schemas.OVERRIDES)
    seen = []
    for i, rows in enumerate(batches):
        import glob
        import shutil

        staged = tempfile.mkdtemp(prefix="stream-stage-")
        spark.createDataFrame(rows, schemas.WORK_RECORD).coalesce(1).write.mode("append").parquet(staged)
        shutil.copy(glob.glob(f"{staged}/part-*.parquet")[0], os.path.join(inbox, f"b{i}.parquet"))
        stream = table_stream(spark, inbox, "work_records", files_per_batch=1, file_glob="*.parquet")
        harvest.start_harvest(stream, roster, aliases, overrides, f"{out}/log", f"{out}/ck",
                              publish_path=f"{out}/works").awaitTermination()
        seen.append(sorted((r.work_id, r.concept_id) for r in harvest.current_works(spark, f"{out}/log").collect()))
        published = sorted((r.work_id, r.concept_id) for r in spark.read.parquet(f"{out}/works").collect())
        assert published == seen[-1]
    assert seen[0] == [("w1", "C1"), ("w2", "C2")]
    assert seen[1] == [("w1", "C9")]
    assert seen[2] == [("w1", "C9")]


@pytest.mark.parametrize("job,batch,tables", [
    (stream_jobs.harvest_stream, harvest_jobs.harvest_works, ["work_records", "roster", "unit_aliases", "author_overrides"]),
    (stream_jobs.global_counts_stream, marts_jobs.global_concept_counts, ["authored_works"]),
    (stream_jobs.latest_marts_stream, marts_jobs.unit_concept_latest, ["authored_works", "concept_year_totals", "taxonomy_nodes"]),
])
def test_streams_read_tables_stored_as_folders(spark, source, tmp_path, job, batch, tables):
    for name in tables:
        read_table(spark, source, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = rows_of(job(spark, str(tmp_path)))
    assert got and got == rows_of(batch(spark, str(tmp_path)))


def test_harvest_stream_keeps_no_records_in_state(spark, source, tmp_path):
    """Texts of all records would otherwise be copied to the state store and its checkpoint."""
    stream_jobs.harvest_stream(spark, source, str(tmp_path))
    assert (tmp_path / "_checkpoint" / "commits").exists()
    assert not [p for p in (tmp_path / "_checkpoint" / "state").rglob("*") if p.is_file()]
