"""Topic hierarchy: the flat seed, link checks, ancestors, coverage and roll-up.

The hierarchy is a curated node table whose ``parents`` lists link a node to
broader nodes.  Ancestors are found by breadth-first expansion with joins,
one hop per round, so every pair gets its smallest depth and cycles end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicfolio.session import checkpointed


def taxonomy_seed(nodes: DataFrame) -> DataFrame:
    """Lists joined into text: parents with ',', the other lists with '|'; missing lists give ''."""
    def joined(c, sep):
        return F.coalesce(F.concat_ws(sep, F.col(c)), F.lit(""))

    return nodes.select(
        "id", "label", "level", joined("parents", ",").alias("parents"), joined("synonyms", "|").alias("synonyms"),
        joined("include_keywords", "|").alias("include_keywords"),
        joined("exclude_keywords", "|").alias("exclude_keywords"),
    )


def parent_links(nodes: DataFrame) -> DataFrame:
    """Distinct (id, parent) links; NULL or empty lists give none."""
    return nodes.select("id", F.explode(F.array_distinct(F.col("parents"))).alias("parent")).where(
        F.col("parent").isNotNull()
    )


def dangling_parents(nodes: DataFrame) -> DataFrame:
    """Links whose parent names no node."""
    ids = nodes.select(F.col("id").alias("parent"))
    return parent_links(nodes).join(ids, "parent", "left_anti").select("id", "parent")


def ancestors(nodes: DataFrame) -> DataFrame:
    """Every (id, ancestor) reachable through one or more parent links, with the smallest depth.

    Each round joins the newest pairs with the links and keeps the pairs not
    seen before, until none is left, whatever the hierarchy's depth; results are
    checkpointed every round so the plan stays short.
    """
    links = checkpointed(parent_links(nodes).withColumnRenamed("id", "child"))
    found = links.select(F.col("child").alias("id"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
    found = checkpointed(found)
    frontier, depth = found, 1
    while not frontier.isEmpty():
        depth += 1
        step = checkpointed(
            frontier.join(links, frontier["ancestor"] == links["child"])
            .select(frontier["id"], links["parent"].alias("ancestor"))
            .distinct()
            .join(found.select("id", "ancestor"), ["id", "ancestor"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        found = checkpointed(found.unionByName(step))
        frontier = step
    return found


def coverage(nodes: DataFrame, works: DataFrame) -> DataFrame:
    """Distinct works per taxonomy node whose id equals a concept id exactly (0 if none)."""
    ids = nodes.select(F.col("id").alias("concept_id"))
    per_concept = works.join(ids, "concept_id", "left_semi").groupBy("concept_id").agg(
        F.count_distinct("work_id").alias("works")
    )
    return nodes.select("id", "level").join(
        per_concept.withColumnRenamed("concept_id", "id"), "id", "left"
    ).select(
        "id", "level", F.coalesce(F.col("works"), F.lit(0)).cast("bigint").alias("works"),
        (F.coalesce(F.col("works"), F.lit(0)) > 0).alias("matched"),
    )


def rollup(latest: DataFrame, nodes: DataFrame, ancestor_pairs: DataFrame) -> DataFrame:
    """Unit metrics summed up the hierarchy.

    Each (unit, concept) of the latest snapshot counts toward the concept's
    own taxonomy node (depth 0) and every ancestor area once, however many
    paths lead there.  Per (unit, area): concepts, latest works, concepts with
    critical mass, concepts where the unit is specialised (LQ >= 1) and the
    largest LQ.
    """
    own = nodes.select(F.col("id").alias("concept_id"), F.col("id").alias("area_id"), F.lit(0).alias("depth"))
    up = ancestor_pairs.select(F.col("id").alias("concept_id"), F.col("ancestor").alias("area_id"), "depth")
    # A node on a cycle is its own ancestor too; keep each (concept, area) once.
    areas = own.unionByName(up).groupBy("concept_id", "area_id").agg(F.min("depth").alias("depth"))
    labels = nodes.select(
        F.col("id").alias("area_id"), F.col("label").alias("area_label"), F.col("level").alias("area_level")
    )
    return (
        latest.join(areas, "concept_id")
        .groupBy("unit_id", "area_id")
        .agg(
            F.count(F.lit(1)).alias("concepts"),
            F.sum("works_latest").cast("bigint").alias("works_latest"),
            F.count(F.when(F.col("has_critical_mass"), 1)).alias("critical_concepts"),
            F.count(F.when(F.col("lq") >= 1.0, 1)).alias("specialised_concepts"),
            F.max("lq").alias("max_lq"),
            F.min("depth").alias("min_depth"),
        )
        .join(labels, "area_id", "left")
        .select("unit_id", "area_id", "area_label", "area_level", "min_depth", "concepts", "works_latest",
                "critical_concepts", "specialised_concepts", "max_lq")
    )
