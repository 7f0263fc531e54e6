"""Streaming jobs over a data folder: each runs its stream over the stored table to the end.

The table's files are read as a stream (all present files, then stop), with
progress in a checkpoint under a new folder of the shared work folder, and
the maintained table is returned.  Pointing the same functions at a folder
where new files keep landing, with ``available_now=False``, runs them
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicfolio.plans.marts_jobs import AS_OF
from topicfolio.session import fresh_dir
from topicfolio.sources.tables import read_table
from topicfolio.streaming import counts, harvest, marts
from topicfolio.streaming.sources import table_stream, use_rocksdb_state


def harvest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The works table kept current as record versions stream in; returns it after the stream ends."""
    out = out_dir or fresh_dir(spark, "harvest_stream")
    q = harvest.start_harvest(
        table_stream(spark, data_dir, "work_records"), read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "unit_aliases"), read_table(spark, data_dir, "author_overrides"),
        f"{out}/works_log", f"{out}/_checkpoint",
    )
    q.awaitTermination()
    return harvest.current_works(spark, f"{out}/works_log")


def global_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Concept-year distinct work counts kept current as works rows stream in."""
    use_rocksdb_state(spark)
    out = out_dir or fresh_dir(spark, "global_counts_stream")
    q = counts.start_global_counts(
        table_stream(spark, data_dir, "authored_works"), f"{out}/concept_year_totals", f"{out}/_checkpoint"
    )
    q.awaitTermination()
    return counts.read_counts(spark, f"{out}/concept_year_totals")


def latest_marts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled latest unit x concept snapshot kept current as works rows stream in."""
    use_rocksdb_state(spark)
    out = out_dir or fresh_dir(spark, "latest_marts_stream")
    q = marts.start_latest_marts(
        table_stream(spark, data_dir, "authored_works"), read_table(spark, data_dir, "concept_year_totals"),
        read_table(spark, data_dir, "taxonomy_nodes"), f"{out}/unit_concept_latest", f"{out}/_checkpoint",
        as_of=AS_OF,
    )
    q.awaitTermination()
    return marts.read_latest(spark, f"{out}/unit_concept_latest")
