"""Jobs that compare units, researchers, institutions and harvests over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicfolio.operators import comparison, key_people, marts
from topicfolio.operators.records import dedupe_work_records
from topicfolio.plans import harvest
from topicfolio.plans.marts_jobs import AS_OF
from topicfolio.session import stored
from topicfolio.sources.tables import read_inputs, read_table


def topic_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten researchers with the most works on each topic."""
    return comparison.topic_experts(read_table(spark, data_dir, "authored_works"), read_table(spark, data_dir, "roster"))


def gap_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unit's opportunity gap, up to five strong units to work with."""
    works = read_table(spark, data_dir, "authored_works")
    snap = marts.build_snapshot(works, read_table(spark, data_dir, "concept_year_totals"),
                                read_table(spark, data_dir, "taxonomy_nodes"), as_of=AS_OF)
    snap = stored(snap, "snapshot")
    return comparison.gap_partners(snap, works, marts.gap_portfolio(snap, ordered=False))


def unit_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's ten peers with the most similar research portfolio."""
    return comparison.unit_peers(read_table(spark, data_dir, "authored_works"))


def institution_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common works of each pair of institutions."""
    return comparison.institution_network(dedupe_work_records(read_table(spark, data_dir, "work_records")))


def harvest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a fresh harvest would change in the stored works table, which stays as it is."""
    tables = read_inputs(spark, data_dir, "work_records", "roster", "unit_aliases", "author_overrides")
    return comparison.harvest_changes(read_table(spark, data_dir, "authored_works"), harvest.harvest_works(*tables.values()))


def key_researchers(spark: SparkSession, data_dir: str, threshold: int = marts.DEFAULT_THRESHOLD) -> DataFrame:
    """Researchers without whom their unit would lose critical mass in a topic."""
    return key_people.key_researchers(read_table(spark, data_dir, "authored_works"), read_table(spark, data_dir, "roster"), threshold)
