"""Counting operators over the flat works table and the topic totals.

All counts are exact distinct counts unless the name says ``approx``.  Every
grouping keeps NULL keys as groups of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicfolio.functions.dates import strict_full_date

DEFAULT_LEVELS = (2, 3)


def recent_cutoff(as_of: dt.date | str | None = None) -> Column:
    """1 January of the year before ``as_of`` (today when not given)."""
    base = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.add_months(F.trunc(base, "year"), -12)


def global_concept_counts(works: DataFrame) -> DataFrame:
    """Distinct works per (concept, year) over every level and unit; NULL year is a group."""
    return (
        works.groupBy("concept_id", F.col("year").alias("period"))
        .agg(F.count_distinct("work_id").alias("global_works"))
    )


# log2 of the HLL sketch size: 2^14 slots, about 0.8% relative standard error at large
# cardinalities; small groups are kept as exact lists of item hashes.
DEFAULT_LG_K = 14


def approx_distinct(c, lg_k: int = DEFAULT_LG_K):
    """Estimated distinct count of ``c`` per group, from a mergeable HLL sketch; at least 1."""
    return F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(1)).cast("bigint")


def approx_global_concept_counts(works: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Sketch estimate of :func:`global_concept_counts`.

    Each task builds one fixed-size sketch per group and only sketches are
    shuffled, instead of every distinct (group, work) pair, so huge groups
    stay cheap; small groups are counted exactly.
    """
    return (
        works.groupBy("concept_id", F.col("year").alias("period"))
        .agg(approx_distinct(F.col("work_id"), lg_k).alias("global_works"))
    )


def level_filter(works: DataFrame, levels=DEFAULT_LEVELS) -> DataFrame:
    return works.where(F.col("concept_level").isin(list(levels)))


def concept_period_facts(works: DataFrame, unit_col: str = "institution_ror", levels=DEFAULT_LEVELS,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Per (unit, concept, year): distinct works, distinct recent works and distinct authors.

    Recent works have an exact ``YYYY-MM-DD`` date on or after 1 January of
    the year before ``as_of``, with no upper bound.  Catalyst plans the three
    distinct counts as one expanded aggregation with map-side combining.
    """
    recent = strict_full_date(F.col("published_date")) >= recent_cutoff(as_of)
    return (
        level_filter(works, levels)
        .groupBy(F.col(unit_col).alias("unit_id"), "concept_id", F.col("year").alias("period"))
        .agg(
            F.count_distinct("work_id").alias("works"),
            F.count_distinct(F.when(recent, F.col("work_id"))).alias("works_lastyear"),
            F.count_distinct("author_openalex_id").alias("authors_touching"),
        )
    )


def approx_concept_period_facts(works: DataFrame, unit_col: str = "institution_ror", levels=DEFAULT_LEVELS,
                                lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Sketch estimates of the distinct works and authors of :func:`concept_period_facts`."""
    return (
        level_filter(works, levels)
        .groupBy(F.col(unit_col).alias("unit_id"), "concept_id", F.col("year").alias("period"))
        .agg(
            approx_distinct(F.col("work_id"), lg_k).alias("works"),
            approx_distinct(F.col("author_openalex_id"), lg_k).alias("authors_touching"),
        )
    )


def unit_period_totals(facts: DataFrame) -> DataFrame:
    """Sum of concept-work counts per (unit, year): a work counts once per concept."""
    return facts.groupBy("unit_id", "period").agg(F.sum("works").cast("bigint").alias("works_all"))


def globals_by_period(totals: DataFrame) -> DataFrame:
    """One total per (year, concept): batch rows, exact repeats included, are summed."""
    return totals.groupBy("period", "concept_id").agg(F.sum("global_works").cast("bigint").alias("global_works"))


def concepts_dim(works: DataFrame) -> DataFrame:
    """The greatest harvested label per concept, in code point order, over all levels.

    Rows are first reduced to distinct (concept, label) pairs with a hash
    aggregate, so the string maximum (a sort-based aggregate) only sees the
    few label variants of each concept.
    """
    pairs = works.select("concept_id", "concept_label_openalex").distinct()
    return pairs.groupBy("concept_id").agg(F.max("concept_label_openalex").alias("concept_label_openalex"))
