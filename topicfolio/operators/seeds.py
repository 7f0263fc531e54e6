"""Curation seeds: regex alias rules and hard author overrides.

Both seeds are small curated tables.  Rules are validated with Python regex
syntax (the syntax curators write them in) and ranked by priority, file
order breaking ties; overrides keep the last row per author in file order.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.functions.pyregex import python_regex_valid
from topicfolio.functions.text import ustrip_or_null
from topicfolio.session import fresh_dir, stored

log = logging.getLogger(__name__)

# Rules that are read and matched at a time, in rank order.
RULE_BLOCK = 5_000


def alias_rule_table(aliases: DataFrame) -> DataFrame:
    """Cleaned rules with ``valid`` (compiles as a Python regex) and ``rank`` (valid rules only).

    The valid rules are sorted into ranges, numbered within each range, and
    raised by the number of rules in the ranges before, so a seed of any size
    is ranked without gathering it in one task.
    """
    cleaned = aliases.select(
        "rule_order",
        ustrip_or_null(F.col("pattern")).alias("pattern"),
        ustrip_or_null(F.col("unit_id")).alias("unit_id"),
        ustrip_or_null(F.col("unit_name")).alias("unit_name"),
        F.coalesce(F.col("priority"), F.lit(0)).cast("int").alias("priority"),
    ).withColumn("valid", F.coalesce(python_regex_valid(F.col("pattern")), F.lit(False)))
    order = [F.col("valid").desc(), F.col("priority").desc(), F.col("rule_order").asc()]
    parts = stored(cleaned.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "alias-rules")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = parts.groupBy("part").agg(F.count("*").alias("rules")).select(
        "part", F.coalesce(F.sum("rules").over(before), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return parts.join(offsets, "part").select(
        "rule_order", "pattern", "unit_id", "unit_name", "priority", "valid",
        F.when(F.col("valid"), place).cast("int").alias("rank"),
    )


@dataclass(frozen=True)
class AliasRules:
    """The ranked rules, stored once and read a block at a time."""

    table: DataFrame
    valid: int  # number of rules that can apply

    def blocks(self) -> Iterator[list[tuple[int, str]]]:
        """(rule_order, pattern) of the valid rules, best rank first, at most ``RULE_BLOCK`` at a time."""
        for first in range(1, self.valid + 1, RULE_BLOCK):
            block = self.table.where(F.col("rank").between(first, first + RULE_BLOCK - 1)).orderBy("rank")
            yield [(r["rule_order"], r["pattern"]) for r in block.select("rule_order", "pattern").collect()]

    def units(self) -> DataFrame:
        """The valid rules' units."""
        return self.table.where("valid").select(
            "rule_order", F.col("unit_id").alias("rule_unit_id"), F.col("unit_name").alias("rule_unit_name")
        )


def load_alias_rules(rule_table: DataFrame) -> AliasRules:
    """Store the ranked rule table once; rules that can never apply are written to a table of their own, whose place is logged."""
    table = stored(rule_table, "ranked-alias-rules")
    total, valid = table.agg(F.count("*"), F.count_if("valid")).first()
    if total > valid:
        path = fresh_dir(table.sparkSession, "skipped-alias-rules")
        invalid_rules(table).write.parquet(path)
        log.warning("%d alias rules skipped, pattern missing or not a valid regex: see %s", total - valid, path)
    return AliasRules(table, valid)


def invalid_rules(rule_table: DataFrame) -> DataFrame:
    """The rules that can never apply, for reporting."""
    return rule_table.where(~F.col("valid")).select("rule_order", "pattern", "unit_id")


def _clean_overrides(overrides: DataFrame) -> DataFrame:
    return overrides.select(
        ustrip_or_null(F.col("author_openalex_id")).alias("author_openalex_id"),
        ustrip_or_null(F.col("unit_id")).alias("unit_id"),
        ustrip_or_null(F.col("unit_name")).alias("unit_name"),
        "row_order",
    ).where(F.col("author_openalex_id").isNotNull())


def override_table(overrides: DataFrame) -> DataFrame:
    """One hard assignment per author: the row with the greatest ``row_order``."""
    last = F.max_by(F.struct("unit_id", "unit_name", "row_order"), F.col("row_order"))
    return (
        _clean_overrides(overrides).groupBy("author_openalex_id").agg(last.alias("_last"))
        .select("author_openalex_id", "_last.unit_id", "_last.unit_name", "_last.row_order")
    )


def override_conflicts(overrides: DataFrame) -> DataFrame:
    """Authors whose override rows disagree, with the winning (last) assignment."""
    last = F.max_by(F.struct("unit_id", "unit_name"), F.col("row_order"))
    return (
        _clean_overrides(overrides).groupBy("author_openalex_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("unit_id", "unit_name")).alias("variants"),
            last.alias("_last"),
        )
        .where(F.col("variants") >= 2)
        .select("author_openalex_id", "rows", "variants", "_last.unit_id", "_last.unit_name")
    )
