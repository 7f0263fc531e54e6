"""Table folders on any file system that Spark reads: what they are, and replacing one safely.

A table is replaced by writing the new version beside it and then renaming, so
a failed write leaves the old version complete.  If a run stops between the two
renames, the next call finds the finished new version and puts it in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.exists(at)


def folder_bytes(spark: SparkSession, path: str) -> int:
    files, at = _file_system(spark, path)
    return files.getContentSummary(at).getLength()


def is_folder(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder; none if it doesn't exist."""
    files, at = _file_system(spark, path)
    return [s.getPath().getName() for s in files.listStatus(at)] if files.exists(at) else []


def read_text(spark: SparkSession, path: str) -> str:
    files, at = _file_system(spark, path)
    stream = files.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; fails if the file exists."""
    files, at = _file_system(spark, path)
    written = at.getParent().suffix(f"/.{at.getName()}-{uuid.uuid4().hex[:12]}")
    stream = files.create(written, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    jvm = spark._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        context.rename(files.makeQualified(written), files.makeQualified(at), keep_existing)
    except Exception as error:
        files.delete(written, False)
        raise FileExistsError(f"{path} couldn't be put in place; another run may have written it") from error


def recover_table(spark: SparkSession, path: str) -> None:
    """Put a finished new version in place if the table is missing because a replacement was cut short."""
    files, at = _file_system(spark, path)
    if files.exists(at) or not files.exists(at.getParent()):
        return
    written = [s.getPath() for s in files.listStatus(at.getParent()) if s.getPath().getName().startswith(f"{at.getName()}.next-")]
    done = [p for p in written if files.exists(at.suffix(p.getName()[len(at.getName()):] + "/_SUCCESS"))]
    if done:
        files.rename(max(done, key=lambda p: files.getFileStatus(p).getModificationTime()), at)


def replace_table(df: DataFrame, path: str, previous_is_own: bool = False) -> None:
    """Write ``df`` in place of the Parquet table at ``path``, which ``df`` may still read.

    The old version stays beside the table as ``<path>.previous-<id>``; it is
    removed only if the caller wrote it in this run (``previous_is_own``).
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex[:12]
    recover_table(spark, path)
    df.write.parquet(f"{path}.next-{run}")
    files, at = _file_system(spark, path)
    previous = at.suffix(f".previous-{run}")
    if files.exists(at) and not files.rename(at, previous):
        raise OSError(f"could not set {path} aside")
    if not files.rename(at.suffix(f".next-{run}"), at):
        raise OSError(f"could not put the new version of {path} in place")
    if previous_is_own and files.exists(previous):
        files.delete(previous, True)
