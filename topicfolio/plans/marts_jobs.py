"""Metric and dashboard jobs over a stored works table, topic totals and taxonomy.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with declared schemas and returns the result DataFrame.  The
parameters are the project defaults: concept levels 2 and 3, growth over
eight observed years, critical mass at four author hits, and recent works
counted from 1 January of the year before 2025-12-31.  Jobs on the panel take
other settings by keyword: ``n`` (rows that growth spans), ``threshold`` (author
hits for critical mass) and ``as_of`` (the day that recent works count from).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio.operators import facts, groups, history, marts, panel, views
from topicfolio.session import stored
from topicfolio.sources.tables import read_table

AS_OF = "2025-12-31"


def _works(spark, data_dir):
    return read_table(spark, data_dir, "authored_works")


def _totals(spark, data_dir):
    return read_table(spark, data_dir, "concept_year_totals")


def _facts(spark, data_dir, unit_col: str = "institution_ror", as_of: str = AS_OF, **_):
    return facts.concept_period_facts(_works(spark, data_dir), unit_col=unit_col, as_of=as_of)


def _unit_snapshot(spark: SparkSession, data_dir: str, n: int = marts.DEFAULT_N,
                   threshold: int = marts.DEFAULT_THRESHOLD, as_of: str = AS_OF) -> DataFrame:
    return marts.unit_snapshot(_facts(spark, data_dir, as_of=as_of), _totals(spark, data_dir), n=n, threshold=threshold)


def _snapshot(spark: SparkSession, data_dir: str, unit_col: str = "institution_ror", n: int = marts.DEFAULT_N,
              threshold: int = marts.DEFAULT_THRESHOLD, as_of: str = AS_OF) -> DataFrame:
    return marts.build_snapshot(
        _works(spark, data_dir), _totals(spark, data_dir), read_table(spark, data_dir, "taxonomy_nodes"),
        unit_col=unit_col, n=n, threshold=threshold, as_of=as_of,
    )


def global_concept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct works per (concept, year) over the whole works table; NULL year is its own group."""
    return facts.global_concept_counts(_works(spark, data_dir))


def approx_global_concept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the distinct works per (concept, year), for fast exploration at scale."""
    return facts.approx_global_concept_counts(_works(spark, data_dir))


def concept_period_facts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per (institution, concept, year) at levels 2 and 3: distinct works, recent works and authors."""
    return _facts(spark, data_dir, **settings)


def approx_concept_period_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the distinct works and authors per (institution, concept, year)."""
    return facts.approx_concept_period_facts(_works(spark, data_dir))


def unit_period_totals(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per (unit, year): the sum of its concept-work counts, the within-unit share denominator."""
    return facts.unit_period_totals(_facts(spark, data_dir, **settings))


def globals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic totals with batch rows summed to one count per (year, concept)."""
    return facts.globals_by_period(_totals(spark, data_dir))


def concepts_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest harvested label of each concept."""
    return facts.concepts_dim(_works(spark, data_dir))


def unit_concept_period(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The yearly unit x concept panel: works, within-unit and global shares, trailing author hits."""
    return panel.unit_concept_period(_facts(spark, data_dir, **settings), _totals(spark, data_dir))


def location_quotient(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The location quotient of every panel row (NULL when the global share is 0 or missing)."""
    return panel.location_quotient(unit_concept_period(spark, data_dir, **settings))


def latest_panel_rows(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Each unit x concept's newest panel row with all its measures."""
    return panel.latest_panel_rows(panel.snapshot(_facts(spark, data_dir, **settings), _totals(spark, data_dir)))


def lq_growth(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Latest LQ and works per unit x concept, with compound growth over eight observed years."""
    return marts.lq_growth(_unit_snapshot(spark, data_dir, **settings))


def critical_mass(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per unit x concept: the latest trailing author hits and whether they reach four."""
    return marts.critical_mass(_unit_snapshot(spark, data_dir, **settings))


def critical_mass_matrix(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per unit x concept: latest LQ against headcount, for the critical-mass matrix export."""
    return marts.critical_mass_matrix(_unit_snapshot(spark, data_dir, **settings))


def concept_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each concept's display label: taxonomy label, else harvested label, else the ID."""
    return marts.concept_labels(_works(spark, data_dir), read_table(spark, data_dir, "taxonomy_nodes"))


def unit_concept_latest(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The labelled latest snapshot per unit x concept, the main dashboard export."""
    return marts.unit_concept_latest(_snapshot(spark, data_dir, **settings))


def global_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each concept's compound yearly growth of global works over eight observed years."""
    return marts.global_momentum(_totals(spark, data_dir))


def gap_portfolio(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The flagship: each unit's opportunity gaps, highest score first."""
    return marts.gap_portfolio(_snapshot(spark, data_dir, **settings))


def gap_portfolio_by_alias_unit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Opportunity gaps per curated unit (override, alias or institution) instead of registry key."""
    return marts.gap_portfolio(_snapshot(spark, data_dir, unit_col="unit_id_auto", **settings))


def portfolio_treemap(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Latest works summed per (label, unit), the treemap export."""
    return marts.portfolio_treemap(marts.unit_concept_latest(_snapshot(spark, data_dir, **settings)))


def matrix_points(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Every unit's matrix points: label, LQ and headcount with NULL as 0, guide-line sides marked."""
    return views.matrix_points(_snapshot(spark, data_dir, **settings))


def treemap_nodes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Every unit's flat treemap nodes: label, empty parent, size."""
    return views.treemap_nodes(portfolio_treemap(spark, data_dir, **settings))


def top_gaps(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Each unit's fifty highest gap scores, ranked."""
    return views.top_gaps(marts.with_momentum(_unit_snapshot(spark, data_dir, **settings), _totals(spark, data_dir)))


def gap_table(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Each unit's dashboard gap table: top fifty with label, link, LQ, headcount, growth, score."""
    return views.gap_table(_snapshot(spark, data_dir, **settings))


def matrix_extents(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Each unit's matrix axis extents, never below the guide lines 1 and 4."""
    return views.matrix_extents(marts.critical_mass_matrix(_unit_snapshot(spark, data_dir, **settings)))


def largest_unit(latest: DataFrame) -> DataFrame:
    """The unit with the largest total of latest works (ties: smallest ID), as a one-row frame."""
    return (
        latest.groupBy("unit_id").agg(F.sum("works_latest").alias("total"))
        .orderBy(F.col("total").desc(), F.col("unit_id").asc()).limit(1)
    )


def unit_dashboard_slice(spark: SparkSession, data_dir: str, unit: str | None = None, **settings) -> DataFrame:
    """One unit's gap table as the dashboard shows it when a unit ID is typed in.

    Without ``unit``, the unit with the largest total of latest works is
    shown; the snapshot is stored, since both steps read it.
    """
    snap = stored(_snapshot(spark, data_dir, **settings), "snapshot")
    table = views.gap_table(snap)
    if unit is not None:
        return views.unit_slice(table, unit)
    chosen = largest_unit(marts.unit_concept_latest(snap)).select("unit_id")
    return table.join(chosen, "unit_id", "left_semi")


def unit_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per unit: concept counts by standing, latest works and the most promising gap."""
    return views.unit_profile(marts.with_momentum(_unit_snapshot(spark, data_dir, **settings), _totals(spark, data_dir)))


def topic_opportunities(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per topic across all units: global growth, units active, specialised and critical, largest gap."""
    return views.topic_opportunities(stored(_snapshot(spark, data_dir, **settings), "snapshot"))


def gap_history(spark: SparkSession, data_dir: str, first: int = 2015, last: int = 2025, n: int = marts.DEFAULT_N,
                threshold: int = marts.DEFAULT_THRESHOLD) -> DataFrame:
    """Every unit's specialisation, critical mass and gaps per topic, as they stood at the end of each year."""
    return history.gap_history(_works(spark, data_dir), _totals(spark, data_dir), read_table(spark, data_dir, "taxonomy_nodes"),
                               first, last, n=n, threshold=threshold)


def research_group_refresh(spark: SparkSession, data_dir: str, n: int = marts.DEFAULT_N,
                           threshold: int = marts.DEFAULT_THRESHOLD, as_of: str = AS_OF) -> DataFrame:
    """Every research group's specialisation, critical mass and gaps per topic, from the works of its members on the roster."""
    works = groups.works_of_groups(_works(spark, data_dir), read_table(spark, data_dir, "roster"))
    snap = marts.build_snapshot(works, _totals(spark, data_dir), read_table(spark, data_dir, "taxonomy_nodes"),
                                n=n, threshold=threshold, as_of=as_of)
    return marts.latest_with_gaps(snap).withColumnRenamed("unit_id", "group_name")
