"""Harvest-side jobs over a data folder of stored tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Records
are reduced to the newest version per work first; where a job says "since",
works published before 2015-01-01 are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio.operators import attribution, records, roster, seeds
from topicfolio.plans import harvest
from topicfolio.schemas import WORKS
from topicfolio.session import fresh_dir
from topicfolio.sources.buckets import latest_version
from topicfolio.sources.folders import recover_table
from topicfolio.sources.tables import read_table


def _current(spark, data_dir):
    return records.dedupe_work_records(read_table(spark, data_dir, "work_records"))


def _counts(spark, data_dir):
    return roster.roster_id_counts(roster.roster_ids(read_table(spark, data_dir, "roster")))


def _pairs(spark, data_dir):
    return attribution.newest_roster_pairs(read_table(spark, data_dir, "work_records"), _counts(spark, data_dir))


def _rules(spark, data_dir):
    return seeds.load_alias_rules(seeds.alias_rule_table(read_table(spark, data_dir, "unit_aliases")))


def _resolved(spark, data_dir):
    return attribution.resolve(_pairs(spark, data_dir), _rules(spark, data_dir),
                               read_table(spark, data_dir, "author_overrides"))


def dedupe_work_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per work: the newest version by update time."""
    return _current(spark, data_dir)


def record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current work's publication date text and year."""
    return records.record_dates(_current(spark, data_dir))


def records_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current works published on or after 2015-01-01 (by date, else by year)."""
    return records.records_since(_current(spark, data_dir))


def work_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current work's usable concepts with a label."""
    return records.work_concepts(_current(spark, data_dir))


def roster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned author IDs to harvest, one per roster row; fails when none remains."""
    return roster.roster_ids(read_table(spark, data_dir, "roster"))


def staged_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster as the authors table: name, author ID, empty affiliation."""
    return roster.staged_authors(read_table(spark, data_dir, "roster"))


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records the harvest cannot use, one row per reason."""
    ids = _counts(spark, data_dir).select("openalex_id")
    return records.record_quarantine(_current(spark, data_dir), ids)


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct roster ID: its roster rows and the current works since the start date listing it."""
    counts = _counts(spark, data_dir)
    since = records.with_dates(_current(spark, data_dir)).where(records.since_condition())
    listed = attribution.roster_pairs(since, counts, versions=read_table(spark, data_dir, "work_records"))
    found = listed.groupBy(F.col("author_openalex_id").alias("openalex_id")).agg(F.count(F.lit(1)).alias("works"))
    return counts.join(found, "openalex_id", "left").select(
        "openalex_id", F.col("roster_rows").cast("bigint").alias("roster_rows"),
        F.coalesce(F.col("works"), F.lit(0)).cast("bigint").alias("works"),
    )


def alias_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, validated and ranked alias rules."""
    return seeds.alias_rule_table(read_table(spark, data_dir, "unit_aliases"))


def override_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hard unit assignment per author: the last override row."""
    return seeds.override_table(read_table(spark, data_dir, "author_overrides"))


def override_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose override rows disagree, with the winning assignment."""
    return seeds.override_conflicts(read_table(spark, data_dir, "author_overrides"))


def roster_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster row paired with each current work listing that author, with the author's position."""
    return attribution.roster_works(_pairs(spark, data_dir))


def best_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen (longest-named) institution of every authorship that has one."""
    return attribution.best_institutions(_current(spark, data_dir))


def alias_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each roster authorship, the haystack text and the first alias rule found in it."""
    return attribution.alias_matches(_pairs(spark, data_dir), _rules(spark, data_dir))


def resolve_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit of each roster authorship and the attribution step that decided it."""
    return _resolved(spark, data_dir).select(*attribution.RESOLVED_COLUMNS)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and attribution step: roster authorships and distinct authors."""
    return attribution.attribution_summary(_resolved(spark, data_dir))


def alias_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many roster authorships each alias rule attributes (0 for dead or invalid rules)."""
    rule_table = seeds.alias_rule_table(read_table(spark, data_dir, "unit_aliases"))
    rules = seeds.load_alias_rules(rule_table)
    resolved = attribution.resolve(_pairs(spark, data_dir), rules, read_table(spark, data_dir, "author_overrides"))
    return attribution.alias_rule_usage(resolved, rule_table)


def _harvest(spark, data_dir):
    return harvest.harvest_works(
        read_table(spark, data_dir, "work_records"), read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "unit_aliases"), read_table(spark, data_dir, "author_overrides"),
    )


def harvest_works(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harvest, overwrite the works and concept-year totals tables under ``out_dir``, return the works."""
    out = out_dir or fresh_dir(spark, "harvest")
    return harvest.write_works(spark, _harvest(spark, data_dir), f"{out}/works", f"{out}/concept_year_totals")


def union_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored works table followed by a fresh harvest, every row kept."""
    return harvest.union_harvests(read_table(spark, data_dir, "authored_works"), _harvest(spark, data_dir))


def works_upsert(spark: SparkSession, data_dir: str, works_path: str | None = None,
                 out_path: str | None = None) -> DataFrame:
    """Merge the harvest of ``work_records`` into a works table.

    The existing table is ``works_path`` when given (and is replaced in
    place unless ``out_path`` says otherwise), else the stored
    ``authored_works``, in which case the merged table goes to a new folder.
    Of a table in buckets (``sources/buckets``), which is always updated in
    place, only the buckets of the works in ``work_records`` are rewritten.
    """
    tables = [read_table(spark, data_dir, name) for name in ("work_records", "roster", "unit_aliases", "author_overrides")]
    if works_path is not None and latest_version(spark, works_path):
        if out_path is not None:
            raise ValueError("a works table in buckets is updated in place")
        return harvest.upsert_bucketed_works(spark, works_path, *tables)
    if works_path is not None:
        recover_table(spark, works_path)
        existing = spark.read.schema(WORKS).parquet(works_path)
        target = out_path or works_path
    else:
        existing = read_table(spark, data_dir, "authored_works")
        target = out_path or f"{fresh_dir(spark, 'upsert')}/works"
    return harvest.upsert_works(spark, existing, *tables, target)
