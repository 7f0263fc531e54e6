"""Curation lists over the works table: label variants and the unit directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concept_label_variants(works: DataFrame) -> DataFrame:
    """Concepts harvested under two or more distinct labels, with the label the dimension keeps."""
    return (
        works.select("concept_id", "concept_label_openalex").distinct()
        .groupBy("concept_id")
        .agg(
            F.count_distinct("concept_label_openalex").alias("variants"),
            F.max("concept_label_openalex").alias("chosen"),
        )
        .where(F.col("variants") >= 2)
    )


def unit_directory(works: DataFrame) -> DataFrame:
    """Every attributed unit with one of its names, its name count, authors and works.

    Names come from the distinct (unit, name) pairs, so the string minimum
    (a sort-based aggregate) never sees the full works table.
    """
    names = works.select("unit_id_auto", "unit_name_auto").distinct().groupBy("unit_id_auto").agg(
        F.min("unit_name_auto").alias("name"), F.count("unit_name_auto").alias("names")
    )
    sizes = works.groupBy("unit_id_auto").agg(
        F.count_distinct("author_openalex_id").alias("authors"), F.count_distinct("work_id").alias("works")
    )
    return names.join(sizes, "unit_id_auto").select("unit_id_auto", "name", "names", "authors", "works")


def author_unit_moves(works: DataFrame) -> DataFrame:
    """Authors whose main unit changes from one observed year to the next.

    An author's main unit in a year is the attributed unit with the most
    distinct works that year (ties: smallest unit ID).  Per author with at
    least one change: the first and last main unit with their years, the
    number of distinct main units and the number of year-to-year changes.
    Rows without a year are left out.
    """
    from pyspark.sql import Window

    per_year = (
        works.where(F.col("year").isNotNull())
        .groupBy("author_openalex_id", "year", "unit_id_auto")
        .agg(F.count_distinct("work_id").alias("n"))
    )
    best = Window.partitionBy("author_openalex_id", "year").orderBy(F.col("n").desc(), F.col("unit_id_auto").asc())
    main = per_year.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r", "n")
    by_year = Window.partitionBy("author_openalex_id").orderBy("year")
    stepped = main.withColumn("_prev", F.lag("unit_id_auto").over(by_year))
    first = F.min_by(F.struct("unit_id_auto", "year"), F.col("year"))
    last = F.max_by(F.struct("unit_id_auto", "year"), F.col("year"))
    return (
        stepped.groupBy("author_openalex_id")
        .agg(
            F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("unit_id_auto")), 1)).alias("moves"),
            F.count_distinct("unit_id_auto").alias("units"),
            first.alias("_first"), last.alias("_last"),
        )
        .where(F.col("moves") > 0)
        .select(
            "author_openalex_id", F.col("_first.unit_id_auto").alias("first_unit"),
            F.col("_first.year").alias("first_year"), F.col("_last.unit_id_auto").alias("last_unit"),
            F.col("_last.year").alias("last_year"), "units", "moves",
        )
    )
