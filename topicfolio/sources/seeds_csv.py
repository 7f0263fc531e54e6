"""Delimited-text readers for the flat tables and curated seeds as curators keep them.

Headers are matched case-insensitively; the file line order of the seeds is
captured as a column (``rule_order`` / ``row_order``) while reading, because
it decides ties between rules and which override row wins.  Years written
as ``2020.0`` by spreadsheet tools are read as numbers first, then cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio import schemas
from topicfolio.sources.exports import READ_NULL_MARKER
from topicfolio.sources.folders import exists

# An empty field reads as NULL and a quoted empty field ("") as ''.
_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": READ_NULL_MARKER,
}


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.options(**_OPTIONS).csv(path)
    return df.toDF(*[c.strip().lower() for c in df.columns])


def _col_or_null(df: DataFrame, name: str, dtype: str):
    return (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)


def _with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Number rows in file order: ids increase with the split and the position within it."""
    return df.withColumn(name, F.monotonically_increasing_id())


def _optional(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """An empty seed when the file does not exist: the seeds are optional."""
    return None if exists(spark, path) else spark.createDataFrame([], schema)


def read_alias_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Alias rules with lower-cased headers; a missing priority column reads as NULL (treated as 0).

    A missing file gives no rules.
    """
    empty = _optional(spark, path, schemas.ALIAS_RULES)
    if empty is not None:
        return empty
    df = _read_text_columns(spark, path)
    out = df.select(_col_or_null(df, "pattern", "string"), _col_or_null(df, "unit_id", "string"),
                    _col_or_null(df, "unit_name", "string"),
                    F.col("priority").try_cast("double").cast("int").alias("priority")
                    if "priority" in df.columns else F.lit(None).cast("int").alias("priority"))
    return _with_file_order(out, "rule_order")


def read_overrides_csv(spark: SparkSession, path: str) -> DataFrame:
    """Author overrides; a missing file gives no overrides."""
    empty = _optional(spark, path, schemas.OVERRIDES)
    if empty is not None:
        return empty
    df = _read_text_columns(spark, path)
    out = df.select(_col_or_null(df, "author_openalex_id", "string"), _col_or_null(df, "unit_id", "string"),
                    _col_or_null(df, "unit_name", "string"))
    return _with_file_order(out, "row_order")


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The roster, every cell as text, headers as written."""
    return spark.read.options(**_OPTIONS).csv(path)


def read_works_csv(spark: SparkSession, path: str) -> DataFrame:
    """A works table written as delimited text, with declared column types."""
    df = spark.read.options(**_OPTIONS).csv(path)
    cols = []
    for f in schemas.WORKS.fields:
        c = F.col(f.name)
        if f.name in ("year", "concept_level"):
            c = c.try_cast("double").cast("int")
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_globals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Concept-year totals written as delimited text, bound by header name."""
    df = _read_text_columns(spark, path)
    return df.select(
        F.col("concept_id").cast("string").alias("concept_id"),
        F.col("period").try_cast("double").cast("int").alias("period"),
        F.col("global_works").try_cast("double").cast("bigint").alias("global_works"),
    )


def read_taxonomy_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The flat taxonomy seed (lists joined into text), its seven columns typed."""
    df = _read_text_columns(spark, path)
    return df.select(*[
        (F.col(f.name).try_cast("double").cast("int") if f.name == "level" else F.col(f.name).cast(f.dataType))
        .alias(f.name)
        for f in schemas.TAXONOMY_SEED.fields
    ])
