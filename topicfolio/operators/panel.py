"""The yearly unit x concept panel and its newest-row snapshot.

The panel holds one row per observed (unit, concept, year).  Missing years
have no row, and every "latest" or "n-th newest" counts observed rows, not
calendar years.  One window over (unit, concept), newest first, yields the
rank, the trailing four-row author hits and the n-th newest works together,
so the panel is sorted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.operators.facts import globals_by_period
from topicfolio.session import stored

PANEL_COLUMNS = [
    "unit_id", "concept_id", "period", "works", "works_all", "global_works",
    "share_unit", "share_global", "active_author_hits",
]


def _shares(facts: DataFrame, totals: DataFrame) -> DataFrame:
    """Within-unit and global shares of the facts rows that have a unit and a year."""
    keyed = stored(facts.where(F.col("unit_id").isNotNull() & F.col("period").isNotNull()), "facts")
    by_unit_year = Window.partitionBy("unit_id", "period")
    rows = keyed.withColumn("works_all", F.sum("works").over(by_unit_year).cast("bigint"))
    globals_ = globals_by_period(totals)
    # A concept counts once per unit having a row in that year.  The sums are stored, so
    # their real size, one row a year, decides how they are joined back.
    units = keyed.groupBy("period", "concept_id").agg(F.count("*").alias("units")).join(globals_, ["period", "concept_id"])
    year_sums = units.groupBy("period").agg(F.sum(F.col("global_works") * F.col("units")).alias("year_global_works"))
    rows = rows.join(globals_, ["period", "concept_id"], "left").join(stored(year_sums, "year-sums"), "period", "left")
    return rows.select(
        "unit_id", "concept_id", "period", "works", "works_all", "global_works", "authors_touching",
        F.try_divide(F.col("works").cast("double"), F.col("works_all").cast("double")).alias("share_unit"),
        F.try_divide(F.col("global_works").cast("double"), F.col("year_global_works").cast("double"))
        .alias("share_global"),
    )


def ranked_panel(facts: DataFrame, totals: DataFrame, n: int = 8, hits_rows: int = 4) -> DataFrame:
    """The panel plus ``newest_rank`` (1 = latest) and ``works_nth`` (works of the n-th newest row)."""
    newest_first = Window.partitionBy("unit_id", "concept_id").orderBy(F.col("period").desc())
    rows = _shares(facts, totals)
    return rows.select(
        *[c for c in rows.columns if c != "authors_touching"],
        F.sum("authors_touching").over(newest_first.rowsBetween(0, hits_rows - 1)).cast("bigint")
        .alias("active_author_hits"),
        F.row_number().over(newest_first).alias("newest_rank"),
        F.lead("works", n - 1).over(newest_first).alias("works_nth"),
    )


def unit_concept_period(facts: DataFrame, totals: DataFrame) -> DataFrame:
    """The panel: shares and trailing active-author hits per observed (unit, concept, year)."""
    return ranked_panel(facts, totals).select(*PANEL_COLUMNS)


def location_quotient_expr():
    """share_unit / share_global; NULL when the global share is 0 or NULL."""
    return F.try_divide(F.col("share_unit"), F.col("share_global"))


def location_quotient(panel: DataFrame) -> DataFrame:
    return panel.select("unit_id", "concept_id", "period", location_quotient_expr().alias("lq"))


def snapshot(facts: DataFrame, totals: DataFrame, n: int = 8) -> DataFrame:
    """The newest panel row per (unit, concept), with lq, growth over n observed rows and hits."""
    ranked = ranked_panel(facts, totals, n=n)
    growth = F.when(
        F.col("works_nth").isNotNull() & (F.col("works_nth") != 0),
        F.pow(F.col("works").cast("double") / F.col("works_nth").cast("double"), F.lit(1.0 / n)) - F.lit(1.0),
    )
    return ranked.where(F.col("newest_rank") == 1).select(
        *PANEL_COLUMNS,
        location_quotient_expr().alias("lq"),
        growth.alias("growth_rate"),
    )


def latest_panel_rows(snap: DataFrame) -> DataFrame:
    return snap.select(*PANEL_COLUMNS)
