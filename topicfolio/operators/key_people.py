"""Researchers on whom a unit's critical mass in a topic depends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.functions.text import ustrip
from topicfolio.operators.facts import level_filter
from topicfolio.operators.marts import DEFAULT_THRESHOLD
from topicfolio.session import stored


def key_researchers(works: DataFrame, roster: DataFrame, threshold: int = DEFAULT_THRESHOLD, years: int = 4) -> DataFrame:
    """One row per unit, topic and author without whom the unit's author hits fall below ``threshold``.

    An author has a hit in each of the pair's newest ``years`` observed years with
    works of theirs on the topic; ``active_hits`` are those of all authors.
    ``name`` comes from any roster row with the author's ID.
    """
    active = stored(
        level_filter(works).where("institution_ror is not null and year is not null")
        .select(F.col("institution_ror").alias("unit_id"), "concept_id", "year", "author_openalex_id").distinct(), "author-years")
    newest_first = Window.partitionBy("unit_id", "concept_id").orderBy(F.col("year").desc())
    observed = active.select("unit_id", "concept_id", "year").distinct().withColumn("place", F.row_number().over(newest_first))
    recent = active.join(observed.where(F.col("place") <= years).drop("place"), ["unit_id", "concept_id", "year"])
    own = recent.where("author_openalex_id is not null").groupBy("unit_id", "concept_id", "author_openalex_id")
    own = stored(own.agg(F.count("*").alias("own_hits")), "author-hits")
    pairs = own.groupBy("unit_id", "concept_id").agg(F.sum("own_hits").alias("active_hits")).where(F.col("active_hits") >= threshold)
    found = own.join(pairs, ["unit_id", "concept_id"]).withColumn("remaining_hits", F.col("active_hits") - F.col("own_hits"))
    names = roster.groupBy(ustrip("OpenAlexID").alias("author_openalex_id")).agg(F.min(ustrip("Name")).alias("name"))
    return found.where(F.col("remaining_hits") < threshold).join(names, "author_openalex_id", "left").select(
        "unit_id", "concept_id", "author_openalex_id", "name", "active_hits", "own_hits", "remaining_hits")
