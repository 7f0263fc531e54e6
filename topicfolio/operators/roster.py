"""Roster operators: the author IDs to harvest, the staged authors table and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicfolio.functions.text import ustrip


class RosterError(ValueError):
    """The roster cannot drive a harvest (no ID column or no usable ID)."""


def roster_ids(roster: DataFrame, check: bool = True) -> DataFrame:
    """Stripped OpenAlexID per roster row, without blanks and 'nan'; duplicates kept.

    With ``check`` the roster must have an ``OpenAlexID`` column and at
    least one usable ID; the check reads a single row.
    """
    if "OpenAlexID" not in roster.columns:
        raise RosterError("roster has no OpenAlexID column")
    ids = roster.select(ustrip(F.col("OpenAlexID")).alias("openalex_id")).where(
        F.col("openalex_id").isNotNull() & ~F.col("openalex_id").isin("", "nan")
    )
    if check and ids.isEmpty():
        raise RosterError("no author ID remains in the roster")
    return ids


def roster_id_counts(ids: DataFrame) -> DataFrame:
    """One row per distinct roster ID with ``roster_rows``, the number of roster rows giving it."""
    return ids.groupBy("openalex_id").agg(F.count(F.lit(1)).alias("roster_rows"))


def staged_authors(roster: DataFrame) -> DataFrame:
    """The roster as the authors table: name and ID unchanged, empty affiliation."""
    return roster.select(
        F.col("Name").cast("string").alias("name"),
        F.col("OpenAlexID").cast("string").alias("openalex_id"),
        F.lit("").alias("affiliation"),
    )
