"""What the dashboard shows, computed for every unit at once.

Labels fall back to the concept ID when empty, NULL metrics show as 0, and
the table view keeps each unit's fifty highest gap scores rounded to two
decimals.  Slicing to one unit happens last, so the global shares behind the
numbers always span all units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.functions.text import ustrip
from topicfolio.operators.marts import DEFAULT_THRESHOLD, gap_score_expr

DEFAULT_TOP_K = 50


def _label() -> Column:
    return F.coalesce(F.nullif(F.col("concept_label"), F.lit("")), F.col("concept_id"))


def round2(c: Column) -> Column:
    """Round half up to two decimals, as floor(x * 100 + 0.5) / 100."""
    return (F.floor(c * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)).cast("double")


def matrix_points(snap: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    lq = F.coalesce(F.col("lq"), F.lit(0.0))
    head = F.col("active_hits")
    return snap.select(
        "unit_id", "concept_id", _label().alias("label"), lq.alias("lq"), head.alias("headcount"),
        (lq >= F.lit(1.0)).alias("specialised"), (head >= F.lit(threshold)).alias("has_mass"),
    )


def treemap_nodes(treemap: DataFrame) -> DataFrame:
    return treemap.select(
        "unit_id", F.col("node").alias("label"), F.lit("").alias("parent"),
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("value"),
    )


def _ranked_gaps(snap: DataFrame, k: int) -> DataFrame:
    """Per unit, rows ranked by gap score (NULL as 0) descending, then concept ID; ranks 1..k."""
    scored = snap.withColumn("gap_score", gap_score_expr())
    order = Window.partitionBy("unit_id").orderBy(
        F.coalesce(F.col("gap_score"), F.lit(0.0)).desc(), F.col("concept_id").asc()
    )
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_gaps(snap: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    return _ranked_gaps(snap, k).select("unit_id", "rank", "concept_id", "gap_score")


def gap_table(snap: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each unit's dashboard gap table: label, link, LQ, headcount, growth and score."""
    ranked = _ranked_gaps(snap, k)
    link = F.when(F.col("concept_id").startswith("http"), F.col("concept_id"))
    return ranked.select(
        "unit_id", "rank", "concept_id", _label().alias("label"), link.alias("link"),
        round2(F.coalesce(F.col("lq"), F.lit(0.0))).alias("lq"),
        F.col("active_hits").alias("headcount"),
        round2(F.coalesce(F.col("global_growth"), F.lit(0.0))).alias("global_growth"),
        round2(F.coalesce(F.col("gap_score"), F.lit(0.0))).alias("gap_score"),
    )


def matrix_extents(matrix: DataFrame) -> DataFrame:
    """Per unit, the largest LQ and headcount, never below the guide lines 1 and 4."""
    return matrix.groupBy("unit_id").agg(
        F.greatest(F.lit(1.0), F.max("lq")).alias("max_lq"),
        F.greatest(F.lit(DEFAULT_THRESHOLD).cast("bigint"), F.max("headcount")).alias("max_headcount"),
    )


def unit_slice(table: DataFrame, unit: str | None) -> DataFrame:
    """Rows of one unit, the ID typed in with surrounding white space removed; blank selects nothing."""
    typed = ustrip(F.lit(unit if unit is not None else "").cast("string"))
    return table.where((typed != F.lit("")) & (F.col("unit_id") == typed))


def unit_profile(snap: DataFrame) -> DataFrame:
    """One summary row per unit for the dashboard's unit picker.

    concepts, specialised (LQ >= 1), critical (has critical mass) and gaps
    (positive gap score) count the unit's concepts; works_latest sums its
    latest works; top_gap_concept is the concept with the highest gap score
    (ties: smallest concept ID), NULL when no score is positive.
    """
    scored = snap.withColumn("gap_score", gap_score_expr())
    best = F.min_by(F.col("concept_id"), F.struct(-F.col("gap_score"), F.col("concept_id")))
    return scored.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("concepts"),
        F.count(F.when(F.col("lq") >= 1.0, 1)).alias("specialised"),
        F.count(F.when(F.col("has_critical_mass"), 1)).alias("critical"),
        F.count(F.when(F.col("gap_score") > 0, 1)).alias("gaps"),
        F.sum("works").cast("bigint").alias("works_latest"),
        F.when(F.max("gap_score") > 0, best).alias("top_gap_concept"),
    )


def topic_opportunities(snap: DataFrame) -> DataFrame:
    """One row per topic across all units, for spotting topics the whole portfolio is weak in.

    units counts the units with a row for the topic; specialised (LQ >= 1)
    and critical (critical mass) count among them; works_latest sums their
    latest works; max_gap_score is the largest unit gap score.  Rows are
    ordered by global growth (highest first, unknown last), then concept ID.
    """
    scored = snap.withColumn("gap_score", gap_score_expr())
    stats = scored.groupBy("concept_id").agg(
        F.max("global_growth").alias("global_growth"),
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(F.col("lq") >= 1.0, 1)).alias("specialised"),
        F.count(F.when(F.col("has_critical_mass"), 1)).alias("critical"),
        F.sum("works").cast("bigint").alias("works_latest"),
        F.max("gap_score").alias("max_gap_score"),
    )
    # The label depends on the concept only, so distinct pairs give one label per
    # concept without a string aggregate over every unit's row.
    labels = snap.select("concept_id", "concept_label").distinct()
    return (
        stats.join(labels, "concept_id")
        .select("concept_id", "concept_label", "global_growth", "units", "specialised", "critical",
                "works_latest", "max_gap_score")
        .orderBy(F.col("global_growth").desc_nulls_last(), F.col("concept_id").asc())
    )
