"""Dashboard marts built from the panel snapshot, topic totals and the taxonomy.

``unit_snapshot`` computes one row per (unit, concept); labels and global
momentum are joined only for marts that return them.  ``build_snapshot`` has
everything, for jobs that build several marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.operators.facts import DEFAULT_LEVELS, concept_period_facts, concepts_dim, globals_by_period
from topicfolio.operators.panel import snapshot

DEFAULT_THRESHOLD = 4
DEFAULT_N = 8


def global_momentum(totals: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """Compound yearly growth of a concept's global works between its newest and n-th newest rows.

    Rows are ranked by year descending with a NULL year ranked last; growth
    is NULL when there is no n-th row or its count is 0.
    """
    newest_first = Window.partitionBy("concept_id").orderBy(F.col("period").desc_nulls_last())
    ranked = globals_by_period(totals).select(
        "concept_id", "global_works",
        F.row_number().over(newest_first).alias("rk"),
        F.lead("global_works", n - 1).over(newest_first).alias("prev"),
    )
    growth = F.when(
        F.col("prev").isNotNull() & (F.col("prev") != 0),
        F.pow(F.col("global_works").cast("double") / F.col("prev").cast("double"), F.lit(1.0 / n)) - F.lit(1.0),
    )
    return ranked.where(F.col("rk") == 1).select("concept_id", growth.alias("global_growth"))


def labels_from_dim(dim: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Display label per concept of ``dim``: taxonomy label, else harvested label, else the ID."""
    tax = taxonomy.select(F.col("id").alias("concept_id"), F.col("label").alias("tax_label")).where(
        F.col("tax_label").isNotNull()
    )
    return dim.join(tax, "concept_id", "left").select(
        "concept_id", F.coalesce("tax_label", "concept_label_openalex", "concept_id").alias("concept_label")
    )


def concept_labels(works: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Display label per concept: taxonomy label, else greatest harvested label, else the ID."""
    return labels_from_dim(concepts_dim(works), taxonomy)


def build_snapshot(works: DataFrame, totals: DataFrame, taxonomy: DataFrame, *, unit_col: str = "institution_ror",
                   levels=DEFAULT_LEVELS, n: int = DEFAULT_N, threshold: int = DEFAULT_THRESHOLD,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """One row per (unit, concept) with every measure the marts need.

    Columns: the newest panel row, ``lq``, ``growth_rate``, ``concept_label``,
    ``active_hits`` (NULL as 0), ``has_critical_mass`` and ``global_growth``.
    """
    facts = concept_period_facts(works, unit_col=unit_col, levels=levels, as_of=as_of)
    return snapshot_from_facts(facts, concepts_dim(works), totals, taxonomy, n=n, threshold=threshold)


def snapshot_from_facts(facts: DataFrame, dim: DataFrame, totals: DataFrame, taxonomy: DataFrame, *,
                        n: int = DEFAULT_N, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The snapshot from already counted facts and a concept label dimension."""
    snap = unit_snapshot(facts, totals, n=n, threshold=threshold)
    return with_momentum(with_labels(snap, dim, taxonomy), totals, n=n)


def unit_snapshot(facts: DataFrame, totals: DataFrame, *, n: int = DEFAULT_N,
                  threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The snapshot without labels and global momentum, for marts that return neither."""
    hits = F.coalesce(F.col("active_author_hits"), F.lit(0)).cast("bigint")
    return snapshot(facts, totals, n=n).withColumn("active_hits", hits).withColumn(
        "has_critical_mass", F.col("active_hits") >= F.lit(threshold)
    )


def with_labels(snap: DataFrame, dim: DataFrame, taxonomy: DataFrame) -> DataFrame:
    return snap.join(labels_from_dim(dim, taxonomy), "concept_id", "left")


def with_momentum(snap: DataFrame, totals: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    return snap.join(global_momentum(totals, n=n), "concept_id", "left")


def lq_growth(snap: DataFrame) -> DataFrame:
    return snap.select(
        "unit_id", "concept_id", F.col("period").alias("latest_period"), "lq",
        F.col("works").alias("works_latest"), "growth_rate",
    )


def critical_mass(snap: DataFrame) -> DataFrame:
    return snap.select(
        "unit_id", "concept_id", F.col("period").alias("latest_period"), "active_hits", "has_critical_mass"
    )


def critical_mass_matrix(snap: DataFrame) -> DataFrame:
    return snap.select("unit_id", "concept_id", "lq", F.col("active_hits").alias("headcount"))


def unit_concept_latest(snap: DataFrame) -> DataFrame:
    return snap.select(
        "unit_id", "concept_id", "concept_label", F.col("period").alias("latest_period"), "lq",
        F.col("works").alias("works_latest"), "has_critical_mass",
    )


def gap_score_expr():
    """coalesce(global_growth, 0) * (1 - min(1, coalesce(lq, 0))), with -0.0 turned into +0."""
    lq0 = F.coalesce(F.col("lq"), F.lit(0.0))
    score = F.coalesce(F.col("global_growth"), F.lit(0.0)) * (F.lit(1.0) - F.least(F.lit(1.0), lq0))
    return score + F.lit(0.0)


def gap_portfolio(snap: DataFrame, ordered: bool = True) -> DataFrame:
    """Opportunity gaps: growing concepts in which the unit is under-specialised."""
    out = snap.select(
        "unit_id", "concept_id", "concept_label", "lq", F.col("works").alias("works_latest"), "global_growth",
        gap_score_expr().alias("gap_score"),
    )
    if ordered:
        out = out.orderBy(F.col("gap_score").desc_nulls_last(), F.col("unit_id").asc(), F.col("concept_id").asc())
    return out


def latest_with_gaps(snap: DataFrame, *more: str) -> DataFrame:
    """The labelled latest snapshot with ``more`` columns of it, the topic's global growth and the gap score."""
    return snap.select(
        "unit_id", "concept_id", "concept_label", F.col("period").alias("latest_period"), "lq",
        F.col("works").alias("works_latest"), "has_critical_mass", *more, "global_growth", gap_score_expr().alias("gap_score"),
    )


def portfolio_treemap(latest: DataFrame) -> DataFrame:
    """Latest works summed per (label, unit); concepts sharing a label merge into one node."""
    return latest.groupBy(F.col("concept_label").alias("node"), "unit_id").agg(
        F.sum("works_latest").cast("bigint").alias("size")
    ).select("node", F.lit(1).alias("level"), "unit_id", "size")
