"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized from the input volume for a cluster run.

    Shuffles start with about one partition per ``partition_bytes`` of input,
    at least two and at most eight per core (map x reduce shuffle blocks grow
    with the square of the count), and adaptive execution coalesces them
    towards half that size, splits skewed partitions and turns joins with
    small measured sides into broadcasts.  Scans split files at
    ``partition_bytes``.  Streaming state goes to RocksDB so large state
    spills to local disk.  For 100 TB on 1,000 executors of 8 cores this
    gives 64,000 initial shuffle partitions.
    """
    partitions = min(max(2 * cores, input_bytes // partition_bytes), 8 * cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "topicfolio",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and skew handling on and the web UI off.

    ``conf`` (for example from :func:`scale_conf`) overrides the defaults.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class NoSharedFolder(RuntimeError):
    """A cluster session has no shared folder for checkpoints and written tables."""


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    This is the folder named by ``spark.checkpoint.dir`` (or already set on
    the context).  Only a local session without one gets a new temporary
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    if current := sc.getCheckpointDir():
        return current
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="topicfolio-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run's outputs."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give this package to the executors, once per application, so tasks can import it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="topicfolio-")) / "topicfolio_package.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    The work is done once, survives lost executors, and later joins know the
    table's real size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Checkpoint files live on shared storage, so they survive the loss of the
    executors that wrote them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
