"""Concept-year distinct work counts kept current over a stream of works rows.

The stream is deduplicated on (concept, year, work) in the state store, so a
work arriving again in any batch never counts twice, then counted per
(concept, year).  Each micro-batch writes the complete counts table; the
write reads nothing it replaces, so a retried batch simply rewrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicfolio.schemas import GLOBALS
from topicfolio.sources.folders import recover_table, replace_table


def distinct_counts(works_stream: DataFrame) -> DataFrame:
    return (
        works_stream.select("concept_id", F.col("year").alias("period"), "work_id")
        .dropDuplicates(["concept_id", "period", "work_id"])
        .groupBy("concept_id", "period")
        .agg(F.count(F.lit(1)).alias("global_works"))
    )


def start_global_counts(works_stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the query; the counts table at ``table_path`` is complete after every micro-batch."""
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(*[F.col(f.name).cast(f.dataType) for f in GLOBALS.fields])
        replace_table(counts, table_path, previous_is_own=bool(written))
        written.append(batch_id)

    writer = (
        distinct_counts(works_stream).writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    recover_table(spark, table_path)
    return spark.read.schema(GLOBALS).parquet(table_path)
