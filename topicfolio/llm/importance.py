"""Sample documents that resemble a target corpus, by importance resampling.

Words and pairs of neighbouring words are hashed into buckets, and one
distribution over the buckets is estimated for the target texts and one for
the raw texts.  A document's importance is the ratio of its probabilities under
the two.  Adding Gumbel noise to the log ratio and taking the largest values
draws documents without replacement in proportion to their importance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.llm.tasks import map_batches
from topicfolio.llm.word_hashes import mix, text_words
from topicfolio.session import stored

BUCKETS = 10_000
#: Steps into which a range of values is cut while the smallest chosen value is searched.
STEPS = 1000


def hashed_counts(words: np.ndarray) -> np.ndarray:
    """The buckets of a text's words and pairs of words."""
    pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return (np.concatenate((words, pairs)) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the one column ``texts``; each task sends one row a bucket."""

    def count(batches):
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in text_words(batch.column(0)):
                found += np.bincount(hashed_counts(words), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for row in map_batches(texts, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """For each bucket, the log of its share in the target texts over that in the raw ones, each count raised by 1."""
    one, other = bucket_counts(target) + 1, bucket_counts(raw) + 1
    return np.log(one / one.sum()) - np.log(other / other.sum())


def with_importance(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``row`` with ``log_weight``; 0 for texts without words."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches):
        for batch in batches:
            values = [float(sent.value[hashed_counts(w)].sum()) if len(w) else 0.0 for w in text_words(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], ["row", "log_weight"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    return map_batches(rows, weigh, T.StructType([rows.schema["row"], T.StructField("log_weight", T.DoubleType())]))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise that depends on the key and the seed only, so a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def lowest_selected(df: DataFrame, value: str, wanted: int) -> float:
    """The ``wanted``-th largest value of a column.

    Only counts of ranges of values reach the driver; each round looks into the
    range in which the value lies, until that holds no other value.
    """
    column = F.col(value)
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = F.least(F.floor((column - low) / ((high - low) / STEPS)), F.lit(STEPS - 1))
        ranges = df.where(column.between(low, high)).groupBy(step.alias("step")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for found in ranges.orderBy(F.desc("step")).collect():
            if found["n"] >= wanted:
                break
            wanted -= found["n"]
        if found["n"] == wanted:
            return found["low"]
        low, high = found["low"], found["high"]
    return low


def resampled(docs: DataFrame, target: DataFrame, share: float, key: str = "doc_id", text: str = "text",
              seed: int = 0) -> DataFrame:
    """One row per document: its key, ``log_weight``, and whether it is among the ``share`` that is drawn.

    ``target`` has the column ``text``.  Equal keys with equal texts draw the same
    noise and are chosen together; a text without words has weight 0.  An empty
    table gives an empty one.
    """
    ratios = log_ratios(target.select("text"), docs.select(F.col(text).alias("text")))
    found = with_importance(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), ratios)
    found = found.select("row.key", "log_weight")
    drawn = F.col("log_weight") + gumbel_noise(F.coalesce(F.col("key").cast("string"), F.lit("")), seed)
    found = stored(found.withColumn("drawn", drawn), "importance")
    wanted = int(found.count() * share)
    chosen = F.col("drawn") >= lowest_selected(found, "drawn", wanted) if wanted else F.lit(False)
    return found.select(F.col("key").alias(key), "log_weight", chosen.alias("selected"))
