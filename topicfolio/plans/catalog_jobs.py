"""Taxonomy, curation and export jobs over a data folder of stored tables.

Each function takes ``(spark, data_dir)``; jobs that write take an optional
output folder and otherwise write to a new folder under the shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio.operators import curation, marts, taxonomy, views
from topicfolio.operators.text_topics import text_topics
from topicfolio.plans import dashboard, harvest
from topicfolio.plans.marts_jobs import AS_OF
from topicfolio.schemas import GLOBALS, TAXONOMY_SEED
from topicfolio.session import fresh_dir
from topicfolio.sources import seeds_csv
from topicfolio.sources.exports import read_csv, write_csv
from topicfolio.sources.tables import read_table


def taxonomy_seed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the taxonomy nodes, write the seed as delimited text and return what reads back."""
    path = f"{out_dir or fresh_dir(spark, 'taxonomy_seed')}/concept_taxonomy"
    write_csv(taxonomy.taxonomy_seed(read_table(spark, data_dir, "taxonomy_nodes")), path)
    return read_csv(spark, path, TAXONOMY_SEED)


def taxonomy_dangling_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent links that name no existing taxonomy node."""
    return taxonomy.dangling_parents(read_table(spark, data_dir, "taxonomy_nodes"))


def taxonomy_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's ancestors through parent links, with the smallest number of steps."""
    return taxonomy.ancestors(read_table(spark, data_dir, "taxonomy_nodes"))


def taxonomy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct works per taxonomy node, exposing nodes that match no concept."""
    return taxonomy.coverage(read_table(spark, data_dir, "taxonomy_nodes"), read_table(spark, data_dir, "authored_works"))


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit metrics rolled up to every broader area of the topic hierarchy."""
    nodes = read_table(spark, data_dir, "taxonomy_nodes")
    snap = marts.build_snapshot(
        read_table(spark, data_dir, "authored_works"), read_table(spark, data_dir, "concept_year_totals"), nodes,
        as_of=AS_OF,
    )
    return taxonomy.rollup(marts.unit_concept_latest(snap), nodes, taxonomy.ancestors(nodes))


def concept_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concepts harvested under several labels, with the label the dimension keeps."""
    return curation.concept_label_variants(read_table(spark, data_dir, "authored_works"))


def unit_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attributed unit with a display name, its name count, authors and works."""
    return curation.unit_directory(read_table(spark, data_dir, "authored_works"))


def dashboard_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the marts from the stored works, totals and taxonomy and write the four exports."""
    return dashboard.dashboard_export(
        spark, read_table(spark, data_dir, "authored_works"), read_table(spark, data_dir, "concept_year_totals"),
        read_table(spark, data_dir, "taxonomy_nodes"), out_dir or fresh_dir(spark, "exports"), as_of=AS_OF,
    )


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harvest the stored records, derive totals, build the marts and write the four exports."""
    return dashboard.full_refresh(
        spark, read_table(spark, data_dir, "work_records"), read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "unit_aliases"), read_table(spark, data_dir, "author_overrides"),
        read_table(spark, data_dir, "taxonomy_nodes"), out_dir or fresh_dir(spark, "refresh"), as_of=AS_OF,
    )


def keyword_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current works tagged with taxonomy topics by the topics' include and exclude keywords."""
    from topicfolio.operators.keywords import keyword_tags
    from topicfolio.operators.records import dedupe_work_records

    return keyword_tags(dedupe_work_records(read_table(spark, data_dir, "work_records")),
                        read_table(spark, data_dir, "taxonomy_nodes"))


def author_unit_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose main attributed unit changes across years, for curating overrides."""
    return curation.author_unit_moves(read_table(spark, data_dir, "authored_works"))


def custom_refresh(spark: SparkSession, data_dir: str, seeds_dir: str, out_dir: str | None = None,
                   start: str = "2015-01-01", threshold: int = marts.DEFAULT_THRESHOLD, n: int = marts.DEFAULT_N,
                   as_of: str = AS_OF, unit: str | None = None) -> DataFrame:
    """Harvest the stored records with seeds kept as text, and return every unit's labelled marts.

    ``seeds_dir`` holds ``roster.csv`` and, if wanted, ``unit_aliases.csv`` and
    ``author_overrides.csv``.  ``n`` and ``threshold`` are the growth window and
    the author hits for critical mass; with ``unit`` only that unit's rows return.
    """
    out = out_dir or fresh_dir(spark, "custom-refresh")
    works = harvest.harvest_works(
        read_table(spark, data_dir, "work_records"), seeds_csv.read_roster_csv(spark, f"{seeds_dir}/roster.csv"),
        seeds_csv.read_alias_rules_csv(spark, f"{seeds_dir}/unit_aliases.csv"),
        seeds_csv.read_overrides_csv(spark, f"{seeds_dir}/author_overrides.csv"), start=start,
    )
    works = harvest.write_works(spark, works, f"{out}/works", f"{out}/concept_year_totals")
    totals = spark.read.schema(GLOBALS).parquet(f"{out}/concept_year_totals")
    snap = marts.build_snapshot(works, totals, read_table(spark, data_dir, "taxonomy_nodes"), n=n, threshold=threshold, as_of=as_of)
    latest = marts.latest_with_gaps(snap, "growth_rate")
    return latest if unit is None else views.unit_slice(latest, unit)


def curated_topic_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, start: str = "2015-01-01",
                          threshold: int = marts.DEFAULT_THRESHOLD, n: int = marts.DEFAULT_N, as_of: str = AS_OF) -> DataFrame:
    """Every unit's standing and gaps on curated topics, which works get by the keywords in their titles and abstracts.

    Overwrites the works table by topic and its concept-year totals under ``out_dir``.
    """
    out = out_dir or fresh_dir(spark, "curated-topics")
    nodes = read_table(spark, data_dir, "taxonomy_nodes")
    works = harvest.harvest_topics(
        read_table(spark, data_dir, "work_records"), read_table(spark, data_dir, "roster"),
        read_table(spark, data_dir, "unit_aliases"), read_table(spark, data_dir, "author_overrides"),
        text_topics(read_table(spark, data_dir, "work_texts"), nodes), start=start,
    )
    works = harvest.write_works(spark, works, f"{out}/works", f"{out}/concept_year_totals")
    totals = spark.read.schema(GLOBALS).parquet(f"{out}/concept_year_totals")
    return marts.latest_with_gaps(marts.build_snapshot(works, totals, nodes, n=n, threshold=threshold, as_of=as_of))
