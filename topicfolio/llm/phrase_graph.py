"""Find phrases of two or three words that occur together far more often than their parts suggest.

Only runs of three words are counted.  They are the weighted edges of a graph
whose nodes are pairs of neighbouring words: an edge leads from its first pair to
its second.  How often a pair occurs follows from the graph: it is what flows out
of its node, plus the pieces of text that end with it.  A node that all its
occurrences leave by the same edge is compacted into that edge, as it is only
part of a longer phrase.  Single words are counted with the dictionary that turns
word hashes back into text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.llm.tasks import map_batches
from topicfolio.llm.word_hashes import WordChunk, mix, word_chunks
from topicfolio.session import stored

#: A phrase never crosses these characters.
PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
#: Words that a task counts at a time.
COUNTED_WORDS = 1 << 21
#: Words with at least this share of all words are common; pairs of them are spread over ``SPREAD`` partitions.
COMMON_SHARE = 0.001
SPREAD = 16
#: Partial ranks of a group from which its final rank is taken.
RANK_PARTS = 64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _gathered(batches) -> Iterator[tuple[pa.RecordBatch, list[WordChunk]]]:
    """The words of each batch, about ``COUNTED_WORDS`` at a time."""
    for batch in batches:
        chunks, size = [], 0
        for chunk in word_chunks(batch.column(2), PIECE_BREAKS + SPACES):
            chunks.append(chunk)
            size += len(chunk.hashes)
            if size >= COUNTED_WORDS:
                yield batch, chunks
                chunks, size = [], 0
        if size:
            yield batch, chunks


def _keyed(chunk: WordChunk, salts: np.ndarray) -> np.ndarray:
    """Hashes of words that differ between groups."""
    return mix(chunk.hashes + salts[chunk.rows])


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column(1)).view(np.uint64)


def _word_texts(chunk: WordChunk, words: np.ndarray) -> pa.Array:
    """The chosen words of a chunk as text, A-Z lower-cased."""
    starts, sizes = chunk.starts[words], chunk.ends[words] - chunk.starts[words]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    data = LOWER[chunk.data[at]]
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def dictionary(rows: DataFrame, least: int) -> DataFrame:
    """Rows (word, grp, spelling, n): the words that occur ``least`` times in their group.

    All rarer words of a group share a row without word, so the sum over a
    group is its number of words.
    """

    def count(batches):
        for batch, chunks in _gathered(batches):
            salts, parts = _salts(batch), []
            for chunk in chunks:
                words, at, times = np.unique(_keyed(chunk, salts), return_index=True, return_counts=True)
                parts.append((words, times, chunk.rows[at], _word_texts(chunk, at)))
            words, at, where = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
            times = np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64)
            spellings = pa.concat_arrays([p[3] for p in parts]).take(pa.array(at))
            groups = batch.column(0).take(pa.array(np.concatenate([p[2] for p in parts])[at]))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), groups, spellings, pa.array(times)],
                                             ["word", "grp", "spelling", "n"])

    schema = T.StructType([T.StructField("word", T.LongType()), rows.schema["grp"],
                           T.StructField("spelling", T.StringType()), T.StructField("n", T.LongType())])
    counts = map_batches(rows, count, schema).groupBy("word", "grp", "spelling").agg(F.sum("n").alias("n"))
    frequent = [F.when(F.col("n") >= least, F.col(c)).alias(c) for c in ("word", "spelling")]
    return stored(counts.groupBy(frequent[0], "grp", frequent[1]).agg(F.sum("n").alias("n")), "dictionary")


def phrase_counts(rows: DataFrame, words: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Edges (a, b, c, n) and nodes (a, b, n, inner) that occur ``least`` times; ``inner`` nodes have one way on.

    Each task adds up equal edges before they are shuffled, once for both results.
    An edge without ``c`` (0) stands for pieces that end with the pair; it is left
    out only after the shuffle, so that both results can share it.
    """
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = words.where(F.col("word").isNotNull() & (F.col("n") >= total * COMMON_SHARE)).select("word").collect()
    common = np.sort(np.array([row["word"] for row in common], np.int64))

    def count(batches):
        for batch, chunks in _gathered(batches):
            salts = _salts(batch)
            yield _edges([_runs(chunk, _keyed(chunk, salts)) for chunk in chunks], common)

    found = map_batches(rows, count, "a long, b long, c long, part long, n long").repartition("a", "b", "part")
    n = F.sum("n").alias("n")
    edges = found.groupBy("a", "b", "part", "c").agg(n).where(F.col("n") >= least)
    nodes = found.groupBy("a", "b", "part").agg(n, F.min("c").alias("low"), F.max("c").alias("high"))
    nodes = nodes.where((F.col("part") > 0) | (F.col("n") >= least))  # a node that is spread is added up below
    graph = stored(edges.select("a", "b", "c", "n").unionByName(nodes.drop("part"), allowMissingColumns=True), "phrase-graph")
    edges, nodes = graph.where("c <> 0").select("a", "b", "c", "n"), graph.where("c is null")
    nodes = nodes.groupBy("a", "b").agg(n, F.min("low").alias("low"), F.max("high").alias("high")).where(F.col("n") >= least)
    return edges, stored(nodes.select("a", "b", "n", F.expr("low = high and low <> 0").alias("inner")), "word-pairs")


def _runs(chunk: WordChunk, words: np.ndarray) -> np.ndarray:
    """Three rows: each word with a next one in its piece, that one, and the one after it or 0."""
    breaks = np.zeros(256, bool)
    breaks[list(PIECE_BREAKS)] = True
    piece = np.concatenate(([0], np.cumsum(breaks[chunk.data])))[chunk.starts]
    joined = np.zeros(len(words) + 1, bool)  # whether a word and the next are in one piece
    joined[: len(words) - 1] = (piece[1:] == piece[:-1]) & (chunk.rows[1:] == chunk.rows[:-1])
    at = np.flatnonzero(joined)
    third = np.where(joined[at + 1], words[np.minimum(at + 2, len(words) - 1)], np.uint64(0))
    return np.stack((words[at], words[at + 1], third))


def _edges(runs: list[np.ndarray], common: np.ndarray) -> pa.RecordBatch:
    """Equal runs added up.  The sort key is cut from all three words, so a few equal runs may stay apart."""
    a, b, c = np.concatenate(runs, axis=1)
    key = (a >> np.uint64(44) << np.uint64(44)) | (b >> np.uint64(44) << np.uint64(24)) | (c >> np.uint64(40))
    order = np.argsort(key)
    a, b, c = a[order], b[order], c[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(a)))
    a, b, c = (x[at].view(np.int64) for x in (a, b, c))
    part = np.where(np.isin(a, common) & np.isin(b, common), 1 + c % SPREAD, 0)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, c, part, times)], ["a", "b", "c", "part", "n"])


def cut_score(left: str, right: str) -> Column:
    """floor(1000000 * n * n / (left * right)), exact for counts up to 10^15."""
    n, left, right = (f"cast({c} as decimal(15, 0))" for c in ("n", left, right))
    return F.expr(f"({n} * {n} * 1000000BD) div ({left} * {right})")


def collocations(docs: DataFrame, group: str, least: int = 10, most: int = 2000, covered: int = 50,
                 text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring phrases of each group: group, rank, phrase, a, l, r, n, score.

    Words are runs without white space, A-Z lower-cased; a phrase lies within a
    piece of text between punctuation marks or line ends, and occurs at least
    ``least`` times (``a``) in its group.  It is cut in two where that makes it least
    remarkable; ``l`` and ``r`` are the counts of both parts, ``n`` the words of
    the group, and the score is a * a / (l * r) in millionths.  Two words of which
    at least ``covered`` percent lie in one phrase of three are left out.  NULL
    texts count as empty, each row counts, NULL is a group of its own, and a table
    without phrases gives no rows.
    """
    rows = docs.select(F.col(group).alias("grp"), F.xxhash64(group).alias("salt"), F.col(text).alias("text"))
    words = dictionary(rows, least)
    edges, nodes = phrase_counts(rows, words, least)
    totals = words.groupBy(F.col("grp").alias("of")).agg(F.sum("n").alias("words"))
    words = words.where("word is not null")

    def word(name: str) -> DataFrame:
        """The dictionary for the word in column ``name``, with its count in ``n_<name>``."""
        return words.select(F.col("word").alias(name), F.col("spelling").alias(f"text_{name}"), F.col("n").alias(f"n_{name}"))

    longer = edges.select("a", "b", "n").unionByName(edges.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
    longer = longer.groupBy("a", "b").agg(F.max("n").alias("longer"))
    pairs = nodes.where("not inner").join(longer, ["a", "b"], "left")
    pairs = pairs.where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
    pairs = pairs.join(word("a"), "a").join(word("b"), "b").select(
        "a", F.concat_ws(" ", "text_a", "text_b").alias("phrase"), "n", F.col("n_a").alias("l"), F.col("n_b").alias("r"),
        cut_score("n_a", "n_b").alias("score"),
    )
    triples = edges.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    triples = triples.join(nodes.select("a", "b", F.col("n").alias("n_ab")), ["a", "b"])
    triples = triples.join(nodes.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
    cuts = [F.struct(cut_score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
            for k, (l, r) in enumerate((("n_a", "n_bc"), ("n_ab", "n_c")), 1)]
    triples = triples.select("a", F.concat_ws(" ", "text_a", "text_b", "text_c").alias("phrase"), "n", F.least(*cuts).alias("cut"))
    found = pairs.unionByName(triples.select("a", "phrase", "n", "cut.l", "cut.r", "cut.score"))
    found = found.join(words.select(F.col("word").alias("a"), "grp"), "a")
    order = [F.col("score").desc(), F.col("n").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for keys in (["grp", part], ["grp"]):  # so that no task sorts all phrases of a group
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    found = found.join(totals, F.col("grp").eqNullSafe(F.col("of")))
    return found.select(F.col("grp").alias(group), "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
