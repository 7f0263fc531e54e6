"""Dashboard build: all marts from one snapshot, written as the four exports.

The (unit, concept) snapshot is checkpointed to the shared work folder once,
so the four exports are cheap projections of it instead of four re-runs of
the distinct counting over the works table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from topicfolio.operators import marts
from topicfolio.plans.harvest import harvest_works, write_works
from topicfolio.session import checkpointed
from topicfolio.sources.exports import export_marts

EXPORT_NAMES = ("unit_concept_latest", "gaps_opportunities", "critical_mass_matrix", "portfolio_treemap")


def build_marts(works: DataFrame, totals: DataFrame, taxonomy: DataFrame, *, unit_col: str = "institution_ror",
                n: int = marts.DEFAULT_N, threshold: int = marts.DEFAULT_THRESHOLD,
                as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """The four exported marts, keyed by export name."""
    snap = marts.build_snapshot(works, totals, taxonomy, unit_col=unit_col, n=n, threshold=threshold, as_of=as_of)
    snap = checkpointed(snap)
    latest = marts.unit_concept_latest(snap)
    return {
        "unit_concept_latest": latest,
        "gaps_opportunities": marts.gap_portfolio(snap),
        "critical_mass_matrix": marts.critical_mass_matrix(snap),
        "portfolio_treemap": marts.portfolio_treemap(latest),
    }


def dashboard_export(spark: SparkSession, works: DataFrame, totals: DataFrame, taxonomy: DataFrame, out_dir: str,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Build the marts and write the four exports under ``out_dir``; returns their row counts."""
    return export_marts(spark, build_marts(works, totals, taxonomy, as_of=as_of), out_dir)


def full_refresh(spark: SparkSession, records: DataFrame, roster: DataFrame, aliases: DataFrame,
                 overrides: DataFrame, taxonomy: DataFrame, out_dir: str,
                 as_of: dt.date | str | None = None) -> DataFrame:
    """Harvest, write works and totals, then build and write the exports from the written tables.

    The totals are the harvest's own concept-year distinct-work counts.
    Everything under ``out_dir`` is overwritten on a rerun.
    """
    base = out_dir.rstrip("/")
    works = write_works(spark, harvest_works(records, roster, aliases, overrides), f"{base}/works",
                        f"{base}/concept_year_totals")
    from topicfolio.schemas import GLOBALS

    totals = spark.read.schema(GLOBALS).parquet(f"{base}/concept_year_totals")
    return dashboard_export(spark, works, totals, taxonomy, f"{base}/exports", as_of=as_of)
