"""Rank documents for search items by how rare the shared terms are and how often they occur.

A document counts only through the items' terms: how often it holds each of
them, and how long it is.  Documents that agree in both form a class, which is
scored once; its members share the score and are listed in the order of their
keys.  Scores are sums of integers, so they don't depend on how the work is
divided.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.llm.tasks import map_batches
from topicfolio.llm.word_hashes import text_words
from topicfolio.session import stored

#: ASCII characters outside terms: all but digits and letters.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Terms of the items that are searched for at a time; more items are searched in several blocks.
BLOCK_TERMS = 200_000
#: Cells of the table of terms and classes that a task fills at a time (64 MB).
CELLS = 1 << 23


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """One row per item with terms: ``item``, a ``number`` and the hashes of its distinct ``terms``."""

    def hashed(batches):
        for batch in batches:
            found = [np.unique(words).view(np.int64) for words in text_words(batch.column(1), BREAKS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["item", "terms"])

    rows = items.select(F.col(key).alias("item"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["item"], T.StructField("terms", T.ArrayType(T.LongType()))])
    terms = map_batches(rows, hashed, schema).select("item", F.explode("terms").alias("term"))
    grouped = terms.groupBy("item").agg(F.collect_set("term").alias("terms"))
    return stored(grouped.withColumn("number", F.monotonically_increasing_id()), "search-items")


def term_bags(docs: DataFrame, vocabulary: np.ndarray, key: str, text: str) -> DataFrame:
    """Each document's ``key``, its number of terms ``n``, and its ``bag``: which terms of the sorted
    ``vocabulary`` it holds, then how often, as 32-bit integers."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = sent.value
        for batch in batches:
            sizes, bags = [], []
            for words in text_words(batch.column(1), BREAKS):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                terms, times = np.unique(at[known[at] == words], return_counts=True)
                sizes.append(len(words))
                bags.append(np.concatenate((terms, times)).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["key", "n", "bag"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["key"], T.StructField("n", T.LongType()), T.StructField("bag", T.BinaryType())])
    return stored(map_batches(rows, count, schema), "term-bags")


def document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs; each task sends one row a term."""

    def count(batches):
        found = np.zeros(terms, np.int64)
        for batch in batches:
            for bag in batch.column(0).to_pylist():
                ids = np.frombuffer(bag, np.int32)
                found[ids[: len(ids) // 2]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(found)], ["term", "n"])

    counts = np.zeros(terms, np.int64)
    for row in map_batches(bags.select("bag"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return counts


def bag_classes(bags: DataFrame, documents: int, all_terms: int, most: int) -> DataFrame:
    """One row per class of documents with equal bags and length measure ``m``, and its ``most`` smallest keys.

    Rows meet by a hash of bag and measure, and are then told apart by the values
    themselves.  Only the first keys of a class leave a task, so a class may
    hold any share of the documents.
    """
    measure = F.expr(f"100 - 50 + (50 * n * {documents}L) div {all_terms}L")
    rows = bags.where(F.octet_length("bag") > 0).select("key", "bag", measure.alias("m"))
    same = ["hash", "m", "bag"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy("key"))
    first = rows.withColumn("hash", F.xxhash64("m", "bag")).withColumn("place", place).where(F.col("place") <= most)
    members = F.array_sort(F.collect_list(F.struct("place", "key")))
    return first.groupBy(*same).agg(members.alias("members")).select("m", "bag", F.col("members.key").alias("members"))


def class_scores(classes: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, most: int) -> DataFrame:
    """Rows (number, score, members): for each item the classes that can hold one of its ``most`` best documents.

    A task reads its classes in the order of their first keys.  Of equal scores the
    earlier one wins, so a later class only counts if it beats what ``most``
    classes have reached.
    """
    sent = classes.sparkSession.sparkContext.broadcast((items, weights))

    def score(batches):
        items, weights = sent.value
        reached = np.zeros(len(items), np.int64)
        step = max(1, CELLS // len(weights))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                table = _term_values(part, weights)
                numbers, scores, rows = [], [], []
                for i, (number, terms) in enumerate(items):
                    total = table[terms].sum(axis=0)
                    better = np.flatnonzero(total > reached[i])
                    better = better[np.argsort(-total[better], kind="stable")][:most]
                    if len(better) == most:
                        reached[i] = total[better[-1]]
                    numbers.append(np.full(len(better), number))
                    scores.append(total[better])
                    rows.append(better)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(numbers)), pa.array(np.concatenate(scores)),
                     part.column(2).take(pa.array(np.concatenate(rows)))], ["number", "score", "members"])

    schema = T.StructType([T.StructField("number", T.LongType()), T.StructField("score", T.LongType()),
                           classes.schema["members"]])
    return map_batches(classes.select("m", "bag", "members").sortWithinPartitions("members"), score, schema)


def _term_values(classes: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """What each term (rows) adds to the score of each class (columns)."""
    bags = [np.frombuffer(bag, np.int32) for bag in classes.column(1).to_pylist()]
    sizes = np.array([len(bag) // 2 for bag in bags])
    terms = np.concatenate([bag[: len(bag) // 2] for bag in bags])
    times = np.concatenate([bag[len(bag) // 2 :] for bag in bags]).astype(np.int64)
    measure = np.repeat(np.asarray(classes.column(0)), sizes)
    table = np.zeros((len(weights), len(bags)), np.int64)
    table[terms, np.repeat(np.arange(len(bags)), sizes)] = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * measure))
    return table


def best_documents(docs: DataFrame, items: DataFrame, most: int = 50, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` best documents of each item with a score above 0: item key, ``rank``, document key, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
    NULL and empty texts have none and are neither found nor counted.  Equal
    scores rank by ascending document key, NULL first.  Item rows with the same
    key, also NULL, are one item with the terms of all of them; each document row
    is ranked by itself.  An empty table on either side gives no rows.
    """
    numbered = item_terms(items, item_key, item_text)
    total = numbered.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / BLOCK_TERMS))
    block = F.pmod(F.xxhash64("number"), F.lit(blocks))
    found = [_ranked(docs, numbered.where(block == k), most, key, text) for k in range(blocks)]
    ranked = reduce(DataFrame.unionByName, found).join(numbered.select("number", "item"), "number")
    return ranked.select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")


def _ranked(docs: DataFrame, items: DataFrame, most: int, key: str, text: str) -> DataFrame:
    """Rows (number, rank, key, score) for a block of items."""
    rows = [(row["number"], np.array(row["terms"], np.int64).view(np.uint64)) for row in items.collect()]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *[terms for _, terms in rows]]))
    bags = term_bags(docs, vocabulary, key, text)
    documents, all_terms = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = document_counts(bags, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    classes = bag_classes(bags, documents, max(all_terms, 1), most)
    scored = class_scores(classes, [(n, np.searchsorted(vocabulary, terms)) for n, terms in rows], weights, most)
    members = scored.select("number", "score", F.explode("members").alias("key"))
    best_first = Window.partitionBy("number").orderBy(F.col("score").desc(), "key")
    return members.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
