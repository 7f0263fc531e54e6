"""The harvest: nested work records and the roster become the flat works table.

One Spark plan: date filter, one row per distinct roster author on the newest
version of each work, unit attribution, then one row per usable concept,
repeated for roster rows that give the same ID.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio.operators.attribution import newest_roster_pairs, repeat_by, resolve, roster_pairs
from topicfolio.operators.facts import global_concept_counts
from topicfolio.operators.records import DEFAULT_START, explode_concepts, harvest_fields
from topicfolio.operators.roster import roster_id_counts, roster_ids
from topicfolio.operators.seeds import AliasRules, alias_rule_table, load_alias_rules
from topicfolio.schemas import GLOBALS, WORKS, WORKS_COLUMNS
from topicfolio.sources.buckets import merge_rows, read_buckets
from topicfolio.sources.folders import replace_table
from topicfolio.sources.responses import PAGE, parsed, records_of


def harvest_works(records: DataFrame, roster: DataFrame, aliases: DataFrame, overrides: DataFrame,
                  start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Roster author x current work x concept rows with unit attribution, for works since ``start``.

    Fails when the roster has no ``OpenAlexID`` column or no usable ID;
    alias patterns that do not compile are skipped and logged.
    """
    counts = roster_id_counts(roster_ids(roster))
    rules = load_alias_rules(alias_rule_table(aliases))
    pairs = newest_roster_pairs(harvest_fields(records, start), counts, ["published_date", "year", "concepts"])
    return _works_rows(pairs, rules, overrides, [])


def harvest_current(current: DataFrame, id_counts: DataFrame, rules: AliasRules, overrides: DataFrame,
                    versions: DataFrame | None = None, keep: list | None = None) -> DataFrame:
    """The harvest of :func:`harvest_fields` already reduced to one version per work, with prepared seeds.

    ``versions`` may name those that ``current`` was chosen from, and ``keep``
    columns of it to put behind those of the works table.
    """
    more = list(keep or [])
    pairs = roster_pairs(current, id_counts, ["published_date", "year", "concepts", *more], versions)
    return _works_rows(pairs, rules, overrides, more)


def _works_rows(pairs: DataFrame, rules: AliasRules, overrides: DataFrame, more: list) -> DataFrame:
    """The rows of the works table, and the columns ``more``, for roster authors on works."""
    resolved = resolve(pairs, rules, overrides)
    keep = ["work_id", "published_date", "year", "author_openalex_id", "raw_affiliation", "unit_id_auto",
            "unit_name_auto", "institution_ror", "roster_rows", *more]
    rows = repeat_by(explode_concepts(resolved, keep))
    return rows.select(
        *[F.col("concept_label").alias("concept_label_openalex") if c == "concept_label_openalex" else F.col(c)
          for c in [*WORKS_COLUMNS, *more]]
    )


def harvest_responses(responses: DataFrame, roster: DataFrame, aliases: DataFrame, overrides: DataFrame, out_dir: str,
                      set_aside: bool = False) -> DataFrame:
    """Harvest saved service responses, and count for each roster ID its responses, those unreadable, and its works.

    ``responses`` has ``author_openalex_id``, whose works were asked for, and the
    ``response`` text.  Works and totals are written under ``out_dir``, overwriting.
    An unreadable response stops the job, or, with ``set_aside``, goes to
    ``unreadable_responses`` there; its authors are those to fetch again.
    """
    read = parsed(responses, "response", PAGE, f"{out_dir}/unreadable_responses" if set_aside else None)
    works = write_works(responses.sparkSession, harvest_works(records_of(read), roster, aliases, overrides),
                        f"{out_dir}/works", f"{out_dir}/concept_year_totals")
    asked = read.groupBy("author_openalex_id").agg(F.count("*").alias("responses"), F.count_if("unreadable").alias("unreadable"))
    found = works.groupBy("author_openalex_id").agg(F.count_distinct("work_id").alias("works"))
    ids = roster_id_counts(roster_ids(roster)).select(F.col("openalex_id").alias("author_openalex_id"))
    return ids.join(asked, "author_openalex_id", "left").join(found, "author_openalex_id", "left").na.fill(0).select(
        "author_openalex_id", "responses", "unreadable", "works")


def harvest_topics(records: DataFrame, roster: DataFrame, aliases: DataFrame, overrides: DataFrame, topics: DataFrame,
                   start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Roster author x current work x curated topic rows with unit attribution, for works since ``start``.

    ``topics`` has ``work_id``, ``topic_id``, ``topic_level`` and ``topic_label``; it takes the
    place of the concepts in the records.  Each author counts once on a work,
    however often the roster lists them.
    """
    counts = roster_id_counts(roster_ids(roster))
    pairs = newest_roster_pairs(harvest_fields(records, start), counts, ["published_date", "year"])
    resolved = resolve(pairs, load_alias_rules(alias_rule_table(aliases)), overrides)
    return resolved.join(topics, "work_id").withColumnsRenamed(
        {"topic_id": "concept_id", "topic_level": "concept_level", "topic_label": "concept_label_openalex"}
    ).select(*WORKS_COLUMNS)


def write_works(spark: SparkSession, works: DataFrame, works_path: str, totals_path: str) -> DataFrame:
    """Overwrite the works table and, from what was written, its concept-year totals.

    The totals are counted from the written table, so the harvest runs once.
    Empty results still write both tables with their schemas.  Returns the
    written works table.
    """
    works.select(*WORKS_COLUMNS).write.mode("overwrite").parquet(works_path)
    written = spark.read.schema(WORKS).parquet(works_path)
    global_concept_counts(written).select(*[f.name for f in GLOBALS.fields]).write.mode("overwrite").parquet(
        totals_path
    )
    return written


def union_harvests(*batches: DataFrame) -> DataFrame:
    """Append works tables by column name, keeping every row."""
    out = batches[0].select(*WORKS_COLUMNS)
    for b in batches[1:]:
        out = out.unionByName(b.select(*WORKS_COLUMNS))
    return out


def merge_works(existing: DataFrame, records: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace every work that ``records`` carries (any version) by its new harvest rows.

    All other existing rows stay as they are, repeats and NULLs included.
    """
    carried = records.select(F.col("id").alias("work_id")).distinct()
    kept = existing.select(*WORKS_COLUMNS).join(carried, "work_id", "left_anti")
    return kept.select(*WORKS_COLUMNS).unionByName(new_rows.select(*WORKS_COLUMNS))


def upsert_works(spark: SparkSession, existing: DataFrame, records: DataFrame, roster: DataFrame,
                 aliases: DataFrame, overrides: DataFrame, out_path: str,
                 start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Merge a fresh harvest into a works table and write the result to ``out_path``.

    ``out_path`` may be the folder ``existing`` was read from: the merge is
    written beside it and then takes its place, so a failed run leaves the old
    table complete.  The old version stays beside the new one.  Re-running with
    the same inputs gives the same table.
    """
    merged = merge_works(existing, records, harvest_works(records, roster, aliases, overrides, start))
    replace_table(merged, out_path)
    return spark.read.schema(WORKS).parquet(out_path)


def upsert_bucketed_works(spark: SparkSession, path: str, records: DataFrame, roster: DataFrame, aliases: DataFrame,
                          overrides: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Merge a fresh harvest into the works table in buckets at ``path``, as :func:`upsert_works` does.

    Only buckets that hold works of ``records`` are read and rewritten.
    """
    carried = records.select(F.col("id").alias("work_id")).where("work_id is not null")
    merge_rows(spark, path, WORKS, harvest_works(records, roster, aliases, overrides, start), carried)
    return read_buckets(spark, path, WORKS)
