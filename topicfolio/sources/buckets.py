"""Tables in hash buckets, of which an update rewrites only the buckets that it changes.

The rows of each update lie under ``rows/<update>/bucket=<k>`` in the table's
folder.  ``versions/<number>.json`` names, for every bucket, the update that wrote
it last.  An update counts once its version file is there: readers never see half
of one, a failed one changes nothing, and of two at the same time the later one
fails.  Earlier versions stay readable.

A bucket should hold some hundred megabytes up to a few gigabytes, so that some
thousand buckets serve a table of terabytes.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.session import stored
from topicfolio.sources.folders import names_in, read_text, write_once


@dataclass(frozen=True)
class Version:
    """``updates`` has one entry per bucket, None for an empty one; ``progress`` is a number kept for the writer."""

    number: int
    key: str
    updates: tuple[str | None, ...]
    progress: int = -1

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(len(self.updates))).cast("int")


def _commit(spark: SparkSession, path: str, version: Version) -> None:
    write_once(spark, f"{path}/versions/{version.number:010d}.json", json.dumps(asdict(version)))


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of the table; None if there is no such table."""
    found = [name for name in names_in(spark, f"{path}/versions") if name[:-5].isdigit() and name.endswith(".json")]
    if not found:
        return None
    values = json.loads(read_text(spark, f"{path}/versions/{max(found)}"))
    return Version(**{**values, "updates": tuple(values["updates"])})


def create_buckets(spark: SparkSession, path: str, key: str, buckets: int) -> None:
    """An empty table in so many buckets by the column ``key``; fails if there is one at ``path``."""
    _commit(spark, path, Version(0, key, (None,) * buckets))


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, only: list[int] | None = None,
                 version: Version | None = None) -> DataFrame:
    """The rows of the table, or of some of its buckets, in its newest or the given version."""
    version = version or latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"{path} holds no table in buckets")
    wanted = range(len(version.updates)) if only is None else only
    folders = [f"{path}/rows/{version.updates[k]}/bucket={k}" for k in wanted if version.updates[k]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_rows(spark: SparkSession, path: str, schema: T.StructType, rows: DataFrame, replaced: DataFrame | None = None,
               progress: int | None = None) -> list[int]:
    """Add ``rows`` and drop all earlier rows whose key is in ``replaced``; returns the buckets rewritten.

    ``replaced`` has the key's column; a NULL there stands for rows without a key.
    """
    old = latest_version(spark, path)
    if old is None:
        raise FileNotFoundError(f"{path} holds no table in buckets")
    key, update = old.key, uuid.uuid4().hex[:12]
    folder = f"{path}/rows/{update}"

    def add(some: DataFrame) -> None:
        some.withColumn("bucket", old.bucket()).hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(folder)

    gone = stored((rows.limit(0) if replaced is None else replaced).select(key).distinct(), "replaced-keys")
    add(rows.select(*schema.names))
    changed = {r["bucket"] for r in gone.select(old.bucket().alias("bucket")).distinct().collect()}  # at most one row per bucket
    changed = sorted(changed | {int(name.removeprefix("bucket=")) for name in names_in(spark, folder) if name.startswith("bucket=")})
    before = read_buckets(spark, path, schema, changed, old)
    add(before.join(gone.withColumnRenamed(key, "_gone"), before[key].eqNullSafe(F.col("_gone")), "left_anti"))
    filled = set(names_in(spark, folder))
    updates = list(old.updates)
    for k in changed:
        updates[k] = update if f"bucket={k}" in filled else None
    _commit(spark, path, replace(old, number=old.number + 1, updates=tuple(updates),
                                 progress=old.progress if progress is None else progress))
    return changed
