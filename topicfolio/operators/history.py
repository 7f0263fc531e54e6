"""The dashboard for past years: what the marts would have shown at the end of each year.

A panel row depends only on its own and earlier years.  So it is its pair's
latest row from its own year until the year before the pair's next one, and the
whole history comes from one panel.  Topic growth is dated in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.operators.facts import concept_period_facts, globals_by_period
from topicfolio.operators.marts import DEFAULT_N, DEFAULT_THRESHOLD, concept_labels, gap_score_expr
from topicfolio.operators.panel import location_quotient_expr, ranked_panel


def years_valid(newer: Column, first: int, last: int) -> Column:
    """The years between ``first`` and ``last`` in which a row of ``period`` is the latest, given the next newer period."""
    start = F.greatest(F.col("period"), F.lit(first))
    end = F.least(F.coalesce(newer - 1, F.lit(last)), F.lit(last))
    return F.when(start <= end, F.sequence(start, end))


def momentum_history(totals: DataFrame, first: int, last: int, n: int = DEFAULT_N) -> DataFrame:
    """Rows (as_of, concept_id, global_growth): each topic's growth over ``n`` observed years as of each year.

    Totals without a year count as older than all others.
    """
    newest_first = Window.partitionBy("concept_id").orderBy(F.col("period").desc_nulls_last())
    dated = globals_by_period(totals).select(
        "concept_id", "period", "global_works", F.lead("global_works", n - 1).over(newest_first).alias("earlier"),
        F.lag("period").over(newest_first).alias("newer"),
    )
    growth = F.pow(F.try_divide(F.col("global_works").cast("double"), F.col("earlier").cast("double")), F.lit(1.0 / n)) - 1.0
    return dated.select(F.explode(years_valid(F.col("newer"), first, last)).alias("as_of"), "concept_id", growth.alias("global_growth"))


def gap_history(works: DataFrame, totals: DataFrame, taxonomy: DataFrame, first: int, last: int, *,
                n: int = DEFAULT_N, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per year, unit and topic: the latest snapshot and gap score as they stood at the end of the year.

    Labels are today's, so a topic has the same one in every year.
    """
    newest_first = Window.partitionBy("unit_id", "concept_id").orderBy(F.col("period").desc())
    panel = ranked_panel(concept_period_facts(works), totals, n=n).withColumn("newer", F.lag("period").over(newest_first))
    rows = panel.select(
        F.explode(years_valid(F.col("newer"), first, last)).alias("as_of"), "unit_id", "concept_id",
        F.col("period").alias("latest_period"), location_quotient_expr().alias("lq"), F.col("works").alias("works_latest"),
        (F.coalesce("active_author_hits", F.lit(0)) >= threshold).alias("has_critical_mass"),
    )
    rows = rows.join(momentum_history(totals, first, last, n), ["as_of", "concept_id"], "left")
    rows = rows.join(concept_labels(works, taxonomy), "concept_id", "left")
    return rows.select("as_of", "unit_id", "concept_id", "concept_label", "latest_period", "lq", "works_latest",
                       "has_critical_mass", "global_growth", gap_score_expr().alias("gap_score"))
