"""Drop lines that repeat across documents, such as menus, notices and boilerplate.

The lines seen so far lie in runs: tables of line hashes, sorted and dealt into
buckets by hash, in which each hash occurs once.  A new batch of documents is
merge-joined with the runs in turn.  What no run holds becomes a run of its own;
of the rest only the number of further documents is kept.  When a level has
``FANOUT`` runs, they are merged into one run of the next level, so a batch
always meets few runs.  Old runs are never shuffled again for a new batch.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio.llm.decontamination import CAPITALS
from topicfolio.llm.tasks import sent_if_small
from topicfolio.session import fresh_dir, stored

#: Characters stripped from both ends of a line before it is compared.
EDGES = " \t\n\x0b\x0c\r"
#: Runs that a level holds before they are merged into one of the next level.
FANOUT = 3
#: Batches in which a table of documents is read.
BATCHES = 4

HASH = ["a", "b"]


class LineRuns:
    """The lines of all documents added so far: in how many documents each occurs, and the largest key among them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, fresh_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch with one row (a, b, key) for each document and distinct line."""
        batch = lines.groupBy(*HASH).agg(F.count("*").alias("docs"), F.max("key").alias("last"))
        new = batch = self._run(batch.repartition(self.buckets, *HASH))
        if runs := [run for level in self.levels for run in level]:
            new = self._run(reduce(_not_in, runs, batch))
            self.repeats.append(stored(_not_in(batch, new), "repeated-lines"))
        self._place(new, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            merged = self._run(reduce(DataFrame.unionByName, self.levels[level]).repartition(self.buckets, *HASH))
            self.levels[level] = []
            self._place(merged, level + 1)

    def _run(self, lines: DataFrame) -> DataFrame:
        """Write lines, already dealt by hash, as a run: one sorted file for each bucket."""
        name = f"line_run_{uuid.uuid4().hex}"
        sorted_run = lines.write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        sorted_run.option("path", f"{self.folder}/{name}").saveAsTable(name, format="parquet")
        return self.spark.table(name)

    def found_in(self, least: int) -> DataFrame:
        """Rows (a, b, last) of the lines that at least ``least`` documents hold."""
        runs = [run for level in self.levels for run in level]
        if not self.repeats:
            return reduce(DataFrame.unionByName, runs).where(F.col("docs") >= least).select(*HASH, "last")
        again = reduce(DataFrame.unionByName, self.repeats).groupBy(*HASH)
        again = stored(again.agg(F.sum("docs").alias("more"), F.max("last").alias("later")), "repeated-lines")
        found = [run.join(again, HASH, "left").where(F.col("docs") + F.coalesce("more", F.lit(0)) >= least) for run in runs]
        return reduce(DataFrame.unionByName, found).select(*HASH, F.greatest("last", "later").alias("last"))


def _not_in(lines: DataFrame, run: DataFrame) -> DataFrame:
    """Merge-anti-join; tables with the same buckets meet without a shuffle."""
    return lines.join(run.hint("merge"), HASH, "left_anti")


def compared(line: Column) -> Column:
    """A line as it is compared: edges stripped, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(EDGES)), CAPITALS, CAPITALS.lower())


def line_hash(line: Column) -> Column:
    """Two 64-bit hashes of a line, so that different lines practically never meet."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def lines_of(text: Column) -> Column:
    """The lines of a text, at least one."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def document_lines(docs: DataFrame, least_length: int, key: str, text: str) -> DataFrame:
    """One row (a, b, key, batch) for each document and each of its distinct lines of at least ``least_length`` characters."""
    lines = F.filter(F.transform(lines_of(F.col(text)), compared), lambda line: F.char_length(line) >= least_length)
    batch = F.pmod(F.xxhash64(F.col(key)), F.lit(BATCHES)).cast("int")
    rows = docs.select(F.inline(F.array_distinct(F.transform(lines, line_hash))), F.col(key).alias("key"), batch.alias("batch"))
    folder = fresh_dir(docs.sparkSession, "document-lines")
    rows.write.partitionBy("batch").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def dropped_lines(lines: DataFrame, least_docs: int) -> DataFrame:
    """Rows (key, a) of the lines that documents lose to the one with the largest key."""
    runs = LineRuns(lines.sparkSession)
    for k in range(BATCHES):
        runs.add(lines.where(F.col("batch") == k))
    repeated = sent_if_small(stored(runs.found_in(least_docs), "lines-in-many-documents"))
    lost = lines.join(repeated, HASH).where(~F.col("key").eqNullSafe(F.col("last")))
    return stored(lost.select("key", "a").distinct(), "dropped-lines")


def without_repeated_lines(docs: DataFrame, least_docs: int = 3, least_length: int = 20, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``row``, with ``n_lines``, ``n_dropped`` and ``kept``, the text that stays.

    A line of at least ``least_length`` characters that ``least_docs`` documents hold
    stays only in the one with the largest key, there as often as it occurs.
    NULL texts count as empty, which is one line.  Each row is a document; rows
    that share the largest key all keep the line, as do all rows if none has a key.
    """
    drops = dropped_lines(document_lines(docs, least_length, key, text), least_docs)
    few = sent_if_small(drops) is not drops
    drops = drops.groupBy("key").agg(F.collect_set("a").alias("lost"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("id"), lines_of(F.col(text)).alias("lines"))
    joined = rows.join(F.broadcast(drops) if few else drops, F.col("id").eqNullSafe(F.col("key")), "left")

    def stays(line: Column) -> Column:
        return (F.char_length(compared(line)) < least_length) | ~F.array_contains("lost", F.xxhash64(compared(line)))

    kept = joined.select("row", "lines", F.when(F.col("lost").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)).alias("stay"))
    n_lines = F.size("lines").cast("long")
    return kept.select("row", n_lines.alias("n_lines"), (n_lines - F.size("stay")).alias("n_dropped"),
                       F.array_join("stay", "\n").alias("kept"))
