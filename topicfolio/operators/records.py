"""Operators over nested work records: current version, dates, concepts and quarantine.

A work can appear in several record versions; only the newest by
``updated_date`` counts, and exact repeats collapse.  All per-record logic is
expressed with built-in array and struct functions, so it runs inside
whole-stage code generation without Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.functions.dates import parse_publication_date
from topicfolio.functions.text import concept_fallback_label, first_present
from topicfolio.session import stored

DEFAULT_START = "2015-01-01"


def dedupe_work_records(records: DataFrame) -> DataFrame:
    """One row per work id: its newest version by ``updated_date``.

    Rows equal in id and update time are equal, so which copy survives does
    not matter.  The ``row_number() == 1`` filter lets Spark keep only each
    partition's newest version before the shuffle by id.
    """
    newest_first = Window.partitionBy("id").orderBy(F.col("updated_date").desc())
    return (
        records.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def published_date_text() -> Column:
    """First of publication_date, from_publication_date, host_venue.published_date that is non-empty."""
    return first_present(F.col("publication_date"), F.col("from_publication_date"), F.col("host_venue.published_date"))


def with_dates(current: DataFrame) -> DataFrame:
    """Adds ``published_date`` (text), ``parsed_date`` and ``year`` (parsed year, else publication_year)."""
    return (
        current.withColumn("published_date", published_date_text())
        .withColumn("parsed_date", parse_publication_date(F.col("published_date")))
        .withColumn("year", F.coalesce(F.year("parsed_date"), F.col("publication_year")).cast("int"))
    )


def since_condition(start: dt.date | str = DEFAULT_START) -> Column:
    """Kept if the parsed date is on or after ``start``, or, when it does not parse, the year is not earlier."""
    start_date = F.lit(str(start)).cast("date")
    by_date = F.col("parsed_date") >= start_date
    by_year = F.col("parsed_date").isNull() & (F.col("year") >= F.year(start_date))
    return F.coalesce(by_date | by_year, F.lit(False))


def harvest_fields(records: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """What the harvest needs of each record version.

    A version from before ``start`` loses its lists and so gives no rows, but
    still takes the place of the work's older versions.
    """
    since = since_condition(start)
    return with_dates(records).select(
        "id", "updated_date", "published_date", "year", F.when(since, F.col("authorships")).alias("authorships"),
        F.when(since, F.filter("concepts", usable_concept)).alias("concepts"),
    )


def record_dates(current: DataFrame) -> DataFrame:
    return with_dates(current).select(F.col("id").alias("work_id"), "published_date", "year")


def records_since(current: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    return (
        with_dates(current).where(since_condition(start))
        .select(F.col("id").alias("work_id"), "published_date", "year")
    )


def usable_concept(c: Column) -> Column:
    return c["id"].isNotNull() & (c["id"] != F.lit("")) & c["level"].isNotNull()


def concept_label(c: Column) -> Column:
    """display_name if non-empty, else a readable form of the concept ID."""
    return F.coalesce(F.nullif(c["display_name"], F.lit("")), concept_fallback_label(c["id"]))


def explode_concepts(frame: DataFrame, keep: list) -> DataFrame:
    """One row per usable concept entry (repeats kept, level 0 kept), with its label."""
    exploded = frame.select(*keep, F.explode("concepts").alias("_c"))
    return exploded.where(usable_concept(F.col("_c"))).select(
        *keep,
        F.col("_c.id").alias("concept_id"),
        F.col("_c.level").alias("concept_level"),
        concept_label(F.col("_c")).alias("concept_label"),
    )


def work_concepts(current: DataFrame) -> DataFrame:
    return explode_concepts(current.withColumnRenamed("id", "work_id"), ["work_id"])


def record_quarantine(current: DataFrame, roster_id_set: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Current records the harvest cannot use, one row per (work, reason).

    ``roster_id_set`` holds one row per distinct roster ID in ``openalex_id``.
    """
    author_ids = F.filter(F.transform(F.col("authorships"), lambda a: a["author"]["id"]), lambda x: x.isNotNull())
    has_concept = F.coalesce(F.exists(F.col("concepts"), usable_concept), F.lit(False))
    no_date = F.col("parsed_date").isNull() & F.col("publication_year").isNull()
    reasons = F.array(
        F.when(no_date, F.lit("no_date")),
        F.when(~no_date & ~since_condition(start), F.lit("before_start")),
        F.when(~has_concept, F.lit("no_concepts")),
    )
    # What later steps need is stored, so the nested records are read once.
    slim = stored(with_dates(current).select(
        F.col("id").alias("work_id"), F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"),
        F.array_distinct(author_ids).alias("authors"),
    ), "record-reasons")
    listed = slim.select("work_id", F.explode("authors").alias("openalex_id"))
    with_roster = listed.join(roster_id_set, "openalex_id", "left_semi").select("work_id").distinct()
    without = slim.select("work_id").join(with_roster, "work_id", "left_anti")
    return slim.select("work_id", F.explode("reasons").alias("reason")).unionByName(
        without.withColumn("reason", F.lit("no_roster_author"))
    )
