"""Tables in buckets: merges against plain lists, failed and competing updates, and the works table."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_dir, rows_of
from topicfolio.plans import harvest, harvest_jobs
from topicfolio.schemas import WORKS
from topicfolio.sources import buckets
from topicfolio.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType())])


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def content(spark, path, **options):
    return Counter(tuple(r) for r in buckets.read_buckets(spark, path, SCHEMA, **options).collect())


def test_merges_match_lists(spark):
    path = tempfile.mkdtemp(prefix="buckets-") + "/t"
    buckets.create_buckets(spark, path, "id", 8)
    assert content(spark, path) == Counter()
    first = [(f"k{i % 20}", i) for i in range(60)] + [(None, 1), (None, 1), ("", 5)]
    assert len(buckets.merge_rows(spark, path, SCHEMA, table(spark, first))) > 4
    assert content(spark, path) == Counter(first)
    old = buckets.latest_version(spark, path)

    new = [("k3", 100), ("new", 1), ("new", 1)]
    gone = table(spark, [("k3", 0), ("k4", 0), ("k4", 0), ("absent", 0)])
    changed = buckets.merge_rows(spark, path, SCHEMA, table(spark, new), gone, progress=7)
    second = [r for r in first if r[0] not in ("k3", "k4")] + new
    assert content(spark, path) == Counter(second)
    now = buckets.latest_version(spark, path)
    assert now.progress == 7 and len(changed) <= 4
    assert [k for k in range(8) if now.updates[k] != old.updates[k]] == changed, "other buckets keep their files"
    assert content(spark, path, version=old) == Counter(first), "the earlier version stays readable"

    buckets.merge_rows(spark, path, SCHEMA, table(spark, []), table(spark, [(None, 0)]))
    assert content(spark, path) == Counter(r for r in second if r[0] is not None)
    everything = buckets.read_buckets(spark, path, SCHEMA)
    buckets.merge_rows(spark, path, SCHEMA, table(spark, []), everything)
    assert content(spark, path) == Counter() and set(buckets.latest_version(spark, path).updates) == {None}


def test_failed_and_competing_updates_change_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="buckets-") + "/t"
    buckets.create_buckets(spark, path, "id", 4)
    with pytest.raises(FileExistsError):
        buckets.create_buckets(spark, path, "id", 4)
    buckets.merge_rows(spark, path, SCHEMA, table(spark, [("a", 1)]))
    bad = table(spark, [("a", 2)]).withColumn("n", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        buckets.merge_rows(spark, path, SCHEMA, bad, table(spark, [("a", 0)]))
    assert content(spark, path) == Counter([("a", 1)])
    seen = buckets.latest_version(spark, path)
    buckets.merge_rows(spark, path, SCHEMA, table(spark, [("b", 1)]))
    monkeypatch.setattr(buckets, "latest_version", lambda *_: seen)
    with pytest.raises(FileExistsError):
        buckets.merge_rows(spark, path, SCHEMA, table(spark, [("c", 1)]))
    monkeypatch.undo()
    assert content(spark, path) == Counter([("a", 1), ("b", 1)])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_works_upsert_equals_the_one_that_rewrites_the_table(spark, data_root, name):
    d = data_dir(data_root, name)
    path = tempfile.mkdtemp(prefix="buckets-") + "/works"
    buckets.create_buckets(spark, path, "work_id", 8)
    buckets.merge_rows(spark, path, WORKS, read_table(spark, d, "authored_works"))
    want = rows_of(harvest_jobs.works_upsert(spark, d))
    assert rows_of(harvest_jobs.works_upsert(spark, d, works_path=path)) == want
    assert rows_of(harvest_jobs.works_upsert(spark, d, works_path=path)) == want


def test_upsert_of_one_work_rewrites_one_bucket(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    path = tempfile.mkdtemp(prefix="buckets-") + "/works"
    buckets.create_buckets(spark, path, "work_id", 16)
    buckets.merge_rows(spark, path, WORKS, read_table(spark, d, "authored_works"))
    before = buckets.latest_version(spark, path)
    records = read_table(spark, d, "work_records").where("id is not null").orderBy("id").limit(1)
    seeds = [read_table(spark, d, t) for t in ("roster", "unit_aliases", "author_overrides")]
    harvest.upsert_bucketed_works(spark, path, records, *seeds)
    after = buckets.latest_version(spark, path)
    assert sum(a != b for a, b in zip(before.updates, after.updates)) <= 1


def test_only_keys_are_stored_aside(spark, monkeypatch):
    """New rows are written once, straight into their buckets."""
    path = tempfile.mkdtemp(prefix="buckets-") + "/t"
    buckets.create_buckets(spark, path, "id", 4)
    columns = []
    monkeypatch.setattr(buckets, "stored", lambda df, name, f=buckets.stored: columns.append(df.columns) or f(df, name))
    buckets.merge_rows(spark, path, SCHEMA, table(spark, [("a", 1), ("b", 2)]))
    buckets.merge_rows(spark, path, SCHEMA, table(spark, [("a", 3)]), table(spark, [("a", 0)]))
    assert content(spark, path) == Counter([("a", 3), ("b", 2)])
    assert all(c == ["id"] for c in columns)
