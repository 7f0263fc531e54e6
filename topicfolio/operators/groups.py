"""Research groups on the roster: works credited to the groups of their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicfolio.functions.text import ustrip

GROUP_COLUMNS = ("RG1", "RG2", "RG3", "RG4")


def author_groups(roster: DataFrame) -> DataFrame:
    """Distinct rows (author_openalex_id, group_name) from all roster rows of an author; blank and ``nan`` are no value."""
    named = roster.select(
        ustrip("OpenAlexID").alias("author_openalex_id"), F.explode(F.array(*[ustrip(c) for c in GROUP_COLUMNS])).alias("group_name")
    )
    given = [~F.col(c).isin("", "nan") for c in named.columns]  # NULL is dropped too
    return named.where(given[0] & given[1]).distinct()


def works_of_groups(works: DataFrame, roster: DataFrame) -> DataFrame:
    """Each works row once for each group of its author, with the group as ``institution_ror``.

    Authors without a group drop out.
    """
    joined = works.join(author_groups(roster), "author_openalex_id")
    return joined.withColumn("institution_ror", F.col("group_name")).select(*works.columns)
