"""The harvest kept current over a stream of work record versions.

Each micro-batch harvests the newest version that it holds of each work and
appends the rows, plus one marker row per work, to a log partitioned by batch
id.  A retried batch overwrites its own partition only, so nothing is written
twice.  All rows carry their version's update time, so the stream keeps no
records in state.

The current works table is the log's newest version of each work, markers
removed: a revision arriving after its original replaces it, an older version
arriving late changes nothing, and a work whose newest version yields no rows
(too old, no roster author) disappears.  The table is readable between batches.

Now and then the log's new batches are merged into a table in buckets beside
it, so a reader takes that table and only sorts out the batches since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topicfolio.operators.records import DEFAULT_START, dedupe_work_records, harvest_fields
from topicfolio.operators.roster import roster_id_counts, roster_ids
from topicfolio.operators.seeds import alias_rule_table, load_alias_rules
from topicfolio.plans.harvest import harvest_current
from topicfolio.schemas import WORKS, WORKS_COLUMNS
from topicfolio.sources.buckets import create_buckets, latest_version, merge_rows, read_buckets
from topicfolio.sources.folders import names_in, replace_table

# The merged table keeps the markers too: they hold the update times of works without rows.
MERGED_SCHEMA = T.StructType(WORKS.fields + [
    T.StructField("updated_date", T.TimestampType()),
    T.StructField("is_marker", T.BooleanType()),
])
LOG_SCHEMA = T.StructType(MERGED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def start_harvest(records_stream: DataFrame, roster: DataFrame, aliases: DataFrame, overrides: DataFrame,
                  log_path: str, checkpoint: str, start: dt.date | str = DEFAULT_START,
                  available_now: bool = True, publish_path: str | None = None, merge_every: int = 20,
                  buckets: int = 64) -> StreamingQuery:
    """Start the incremental harvest; see :func:`current_works` for the table it maintains.

    ``log_path`` and ``checkpoint`` belong together: batch ids come from the
    checkpoint, so a new checkpoint needs a new log folder.  With
    ``publish_path`` the current works table is also rewritten there as a
    plain Parquet table after every batch, for readers that should not pay
    for the log view (each batch then costs a rewrite of the whole table).
    After every ``merge_every`` batches :func:`merge_log` takes them into a
    table of so many ``buckets``.
    """
    id_counts = roster_id_counts(roster_ids(roster))
    rules = load_alias_rules(alias_rule_table(aliases))

    published: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = harvest_fields(batch, start)
        rows = harvest_current(dedupe_work_records(versions), id_counts, rules, overrides, versions, ["updated_date"])
        markers = batch.groupBy(F.col("id").alias("work_id")).agg(F.max("updated_date").alias("updated_date"))
        (
            rows.withColumn("is_marker", F.lit(False))
            .unionByName(markers.withColumn("is_marker", F.lit(True)), allowMissingColumns=True)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
            .parquet(log_path)
        )
        if (batch_id + 1) % merge_every == 0:
            merge_log(batch.sparkSession, log_path, buckets)
        if publish_path is not None:
            replace_table(current_works(batch.sparkSession, log_path), publish_path, previous_is_own=bool(published))
            published.append(batch_id)

    writer = records_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _merged_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_merged"


def _newest_rows(spark: SparkSession, log_path: str, after: int) -> DataFrame:
    """The log's rows of the newest version of each work, markers included, among batches later than ``after``."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("batch_id") > after)
    batches = [int(n.removeprefix("batch_id=")) for n in names_in(spark, log_path) if n.startswith("batch_id=")]
    if sum(n > after for n in batches) < 2:  # a batch has one version of each work
        return log
    version = F.struct("updated_date", "batch_id")
    log = log.withColumn("_newest", F.max(version).over(Window.partitionBy("work_id")))
    return log.where(version == F.col("_newest")).drop("_newest")


def _without_stale(newest: DataFrame, merged: DataFrame) -> DataFrame:
    """Leaves out works of which the merged table has a newer version."""
    known = merged.where("is_marker").select("work_id", F.col("updated_date").alias("_known"))
    stale = newest.where("is_marker").join(known, "work_id").where("_known > updated_date").select("work_id")
    return newest.join(stale, "work_id", "left_anti")


def merge_log(spark: SparkSession, log_path: str, buckets: int = 64) -> None:
    """Take the log's new batches into the merged table beside it, rewriting only the buckets of their works.

    How far the log is merged is part of the table's version, so a merge that
    fails or runs twice leaves the current works as they are.
    """
    path = _merged_path(log_path)
    if latest_version(spark, path) is None:
        create_buckets(spark, path, "work_id", buckets)
    merged = latest_version(spark, path)
    newest = _newest_rows(spark, log_path, merged.progress)
    upto = newest.agg(F.max("batch_id")).first()[0]
    if upto is not None:
        fresh = _without_stale(newest, read_buckets(spark, path, MERGED_SCHEMA, version=merged))
        merge_rows(spark, path, MERGED_SCHEMA, fresh, fresh.where("is_marker").select("work_id"), progress=upto)


def current_works(spark: SparkSession, log_path: str) -> DataFrame:
    """The works table as of the last finished batch: the rows of each work's newest version.

    Works of the merged table are only looked up among those of later batches.
    """
    path = _merged_path(log_path)
    merged = latest_version(spark, path)
    newest = _newest_rows(spark, log_path, merged.progress if merged else -1)
    if merged is None:
        return newest.where("not is_marker").select(*WORKS_COLUMNS)
    before = read_buckets(spark, path, MERGED_SCHEMA, version=merged)
    fresh = _without_stale(newest, before)
    kept = before.join(fresh.where("is_marker").select("work_id"), "work_id", "left_anti")
    return kept.unionByName(fresh.drop("batch_id")).where("not is_marker").select(*WORKS_COLUMNS)
