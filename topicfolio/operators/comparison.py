"""Comparisons between units, researchers, institutions and harvests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.functions.text import ustrip
from topicfolio.operators.attribution import institution_key
from topicfolio.operators.facts import DEFAULT_LEVELS
from topicfolio.operators.records import DEFAULT_START, since_condition, with_dates
from topicfolio.schemas import WORKS_COLUMNS


def _ranked(df: DataFrame, keys: list[str], order: list, most: int) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)


def topic_experts(works: DataFrame, roster: DataFrame, most: int = 10) -> DataFrame:
    """The authors with the most works on each topic, with a name from the roster.

    Ties go to the author with the later newest work, then to the smaller ID.
    """
    rows = works.where(F.col("concept_level").isin(list(DEFAULT_LEVELS)))
    counts = rows.groupBy("concept_id", "author_openalex_id").agg(
        F.count_distinct("work_id").alias("works"), F.max("year").alias("latest_year")
    )
    order = [F.desc("works"), F.col("latest_year").desc_nulls_last(), F.asc("author_openalex_id")]
    names = roster.select(ustrip(F.col("OpenAlexID")).alias("author_openalex_id"), ustrip(F.col("Name")).alias("name"))
    names = names.groupBy("author_openalex_id").agg(F.max("name").alias("name"))
    return _ranked(counts, ["concept_id"], order, most).join(names, "author_openalex_id", "left").select(
        "concept_id", "rank", "author_openalex_id", "name", "works", "latest_year"
    )


def gap_partners(snap: DataFrame, works: DataFrame, gaps: DataFrame, most: int = 5) -> DataFrame:
    """For each positive gap of a unit, the strongest specialised units with critical mass in the topic.

    ``snap`` is the labelled snapshot and ``gaps`` its gap scores.  The units
    are ranked by latest works; ``shared_works`` counts works with authors of
    both units.  Ranking each topic's strong units first leaves at most one more
    candidate than partners for each gap.
    """
    strong = snap.where("lq >= 1 and has_critical_mass").select(
        "concept_id", F.col("unit_id").alias("partner_id"), F.col("lq").alias("partner_lq"), F.col("works").alias("partner_works")
    )
    order = [F.desc("partner_works"), F.asc("partner_id")]
    strong = _ranked(strong, ["concept_id"], order, most + 1).drop("rank")
    found = gaps.where("gap_score > 0").select("unit_id", "concept_id", "concept_label", "gap_score")
    found = _ranked(found.join(strong, "concept_id").where("partner_id <> unit_id"), ["unit_id", "concept_id"], order, most)
    units = works.where("institution_ror is not null").select("work_id", F.col("institution_ror").alias("unit_id")).distinct()
    pairs = found.select("unit_id", "partner_id").distinct()
    shared = pairs.join(units, "unit_id").join(units.withColumnRenamed("unit_id", "partner_id"), ["work_id", "partner_id"])
    shared = shared.groupBy("unit_id", "partner_id").agg(F.count_distinct("work_id").alias("shared_works"))
    return found.join(shared, ["unit_id", "partner_id"], "left").select(
        "unit_id", "concept_id", "rank", "concept_label", "gap_score", "partner_id", "partner_lq", "partner_works",
        F.coalesce("shared_works", F.lit(0)).cast("bigint").alias("shared_works"),
    )


def unit_peers(works: DataFrame, most: int = 10) -> DataFrame:
    """The units whose works are spread over topics most alike, by the cosine of their topic profiles."""
    rows = works.where(F.col("concept_level").isin(list(DEFAULT_LEVELS)) & F.col("institution_ror").isNotNull())
    profile = rows.groupBy(F.col("institution_ror").alias("unit_id"), "concept_id").agg(
        F.count_distinct("work_id").cast("double").alias("n"))
    size = profile.groupBy("unit_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("size"))
    other = profile.select(F.col("unit_id").alias("peer_id"), "concept_id", F.col("n").alias("m"))
    common = profile.join(other, "concept_id").where("unit_id <> peer_id").groupBy("unit_id", "peer_id").agg(
        F.sum(F.col("n") * F.col("m")).alias("dot"), F.count("*").alias("common_concepts"))
    common = common.join(size, "unit_id").join(size.select(F.col("unit_id").alias("peer_id"), F.col("size").alias("peer_size")), "peer_id")
    similarity = F.floor(F.col("dot") / (F.col("size") * F.col("peer_size")) * 1e6 + 0.5) / 1e6
    order = [F.desc("similarity"), F.desc("common_concepts"), F.asc("peer_id")]
    return _ranked(common.withColumn("similarity", similarity), ["unit_id"], order, most).select(
        "unit_id", "rank", "peer_id", "similarity", "common_concepts"
    )


def institution_network(current: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """How many works since ``start`` each pair of institutions published together."""
    dated = with_dates(current).where(since_condition(start))
    listed = F.flatten(F.transform(F.col("authorships"), lambda a: F.coalesce(a["institutions"], F.array().cast("array<struct<id:string,ror:string,display_name:string>>"))))
    keys = F.array_sort(F.array_distinct(F.filter(F.transform(listed, institution_key), lambda k: k.isNotNull())))
    rows = dated.select("year", keys.alias("keys")).where(F.size("keys") > 1)
    first = rows.select("year", "keys", F.posexplode("keys").alias("at", "institution_a"))
    pairs = first.select("year", "institution_a", F.explode(F.slice("keys", F.col("at") + 2, F.size("keys"))).alias("institution_b"))
    return pairs.groupBy("institution_a", "institution_b").agg(
        F.count("*").alias("works"), F.min("year").alias("first_year"), F.max("year").alias("latest_year")
    )


def harvest_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per work of either works table, whether its rows differ, and whether its units or topics do.

    Rows are compared by 128-bit fingerprints of all their columns, so both tables
    are shuffled once, by work, without their texts.
    """
    parts = {"rows": WORKS_COLUMNS, "units": ["author_openalex_id", "unit_id_auto"], "concepts": ["concept_id"]}

    def described(df, side):
        prints = [F.unhex(F.md5(F.to_json(F.struct(*columns)))).alias(part) for part, columns in parts.items()]
        return df.select("work_id", F.lit(side).alias("side"), *prints)

    def found(part, side):
        return F.collect_set(F.when(F.col("side") == side, F.col(part))).alias(f"{part}_{side}")

    both = described(before, "before").unionByName(described(after, "after")).groupBy("work_id").agg(
        *[found(part, side) for part in parts for side in ("before", "after")])

    def differs(part):
        return F.array_sort(f"{part}_before") != F.array_sort(f"{part}_after")

    new, gone = F.size("rows_before") == 0, F.size("rows_after") == 0
    return both.select(
        "work_id", F.when(new, "new").when(gone, "gone").when(differs("rows"), "changed").otherwise("same").alias("status"),
        F.size("rows_before").cast("bigint").alias("rows_before"), F.size("rows_after").cast("bigint").alias("rows_after"),
        F.when(~new & ~gone, differs("units")).alias("units_changed"),
        F.when(~new & ~gone, differs("concepts")).alias("concepts_changed"),
    )
