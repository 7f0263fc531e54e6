"""Streaming sources over folders where new Parquet files of a table land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicfolio import schemas
from topicfolio.sources.folders import is_folder
from topicfolio.sources.tables import table_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


CHANGELOG_CHECKPOINTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider was chosen.

    State lives on the executors' local disks and is checkpointed to the
    query's checkpoint folder; with changelog checkpointing each micro-batch
    uploads only the changed keys instead of a snapshot of all state.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set(CHANGELOG_CHECKPOINTING, "true")


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` with its declared schema.

    A table stored as a folder of part files streams from that folder, one
    stored as a single file from ``folder`` itself.  ``file_glob`` selects other
    files of ``folder`` instead; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    table = table_path(folder, name)
    if file_glob is None and is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_glob or f"{name}.parquet").parquet(folder)
