"""The labelled latest unit x concept snapshot kept current over a stream of works rows.

The expensive part, exact distinct counting over all works, is incremental:
every (unit, concept, year) item - a work, a recent work, an author - and
every (concept, label) is deduplicated in the state store and counted per
group.  After each micro-batch the small counted facts are turned into the
panel and snapshot (shares need every unit of a year, so that part is
recomputed) against static topic totals and taxonomy, and the snapshot table
is replaced.  The batch reads nothing it replaces, so a retried batch writes
the same table again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicfolio.functions.dates import strict_full_date
from topicfolio.operators import marts
from topicfolio.operators.facts import DEFAULT_LEVELS, recent_cutoff
from topicfolio.sources.folders import recover_table, replace_table

WORK, RECENT, AUTHOR, LABEL = "work", "recent", "author", "label"


def fact_items(works_stream: DataFrame, unit_col: str = "institution_ror", levels=DEFAULT_LEVELS,
               as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct counting items per group, as (unit_id, concept_id, period, kind, item) rows."""
    leveled = works_stream.where(F.col("concept_level").isin(list(levels)))
    keys = [F.col(unit_col).alias("unit_id"), F.col("concept_id"), F.col("year").alias("period")]
    recent = strict_full_date(F.col("published_date")) >= recent_cutoff(as_of)
    works = leveled.select(*keys, F.lit(WORK).alias("kind"), F.col("work_id").alias("item"))
    recents = leveled.where(recent).select(*keys, F.lit(RECENT).alias("kind"), F.col("work_id").alias("item"))
    authors = leveled.select(*keys, F.lit(AUTHOR).alias("kind"), F.col("author_openalex_id").alias("item"))
    labels = works_stream.select(
        F.lit(None).cast("string").alias("unit_id"), "concept_id", F.lit(None).cast("int").alias("period"),
        F.lit(LABEL).alias("kind"), F.col("concept_label_openalex").alias("item"),
    )
    return works.unionByName(recents).unionByName(authors).unionByName(labels)


def counted_items(items: DataFrame) -> DataFrame:
    """Per (group, kind): the number of distinct items and the greatest item."""
    keys = ["unit_id", "concept_id", "period", "kind"]
    return items.dropDuplicates(keys + ["item"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("item").alias("top")
    )


def facts_from_counts(counts: DataFrame) -> DataFrame:
    def of(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    return (
        counts.where(F.col("kind") != LABEL).groupBy("unit_id", "concept_id", "period")
        .agg(of(WORK).alias("works"), of(RECENT).alias("works_lastyear"), of(AUTHOR).alias("authors_touching"))
    )


def dim_from_counts(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("kind") == LABEL).select("concept_id", F.col("top").alias("concept_label_openalex"))


def start_latest_marts(works_stream: DataFrame, totals: DataFrame, taxonomy: DataFrame, table_path: str,
                       checkpoint: str, *, unit_col: str = "institution_ror", levels=DEFAULT_LEVELS,
                       n: int = marts.DEFAULT_N, threshold: int = marts.DEFAULT_THRESHOLD,
                       as_of: dt.date | str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the query; ``table_path`` holds the current ``unit_concept_latest`` after every micro-batch."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        snap = marts.snapshot_from_facts(
            facts_from_counts(batch), dim_from_counts(batch), totals, taxonomy, n=n, threshold=threshold
        )
        replace_table(marts.unit_concept_latest(snap), table_path, previous_is_own=bool(written))
        written.append(batch_id)
        batch.unpersist()

    counts = counted_items(fact_items(works_stream, unit_col=unit_col, levels=levels, as_of=as_of))
    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    recover_table(spark, table_path)
    return spark.read.parquet(table_path)
