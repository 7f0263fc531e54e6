"""The corpus pipeline: from raw documents to packed training sequences in five stages.

Each stage reads what the one before it kept.  ``run`` writes each stage's
result as Parquet in the session's shared folder and reads it back.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from topicfolio.llm import decontamination, jaccard_join, packing, quality_rules, toxicity
from topicfolio.session import stored
from topicfolio.sources.tables import table_path

#: Documents that a Python worker gets at a time.  A batch is held several times over, in the JVM and in the worker.
BATCH_ROWS = 500


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that every quality rule accepts."""
    return quality_rules.keep_good(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the model, trained on the labels, finds unlikely to be toxic."""
    _small_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.train(*toxicity.labelled_sample(docs, labels))
    return toxicity.with_scores(docs, model).where("score < 0.5").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    _small_batches(spark)
    return jaccard_join.one_of_each_group(docs, width=5, similarity=Fraction(4, 5))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the remaining documents into training sequences."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near copies", one_of_near_copies),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
