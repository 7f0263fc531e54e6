"""Groups of texts whose word shingles overlap almost completely.

Every set of shingles is split by hash into a fixed number of parts, and the
hashes of each part are joined by exclusive or.  A shingle that only one of two
sets has changes one part, so sets that differ in fewer shingles than there are
parts agree on at least one part.  Sets that share a part are candidates.  Short
parity sketches, in which every shingle flips one bit, then rule out most pairs:
they differ in at most as many bits as the sets differ in shingles.  Comparing
the shingles themselves decides.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.llm.components import connected_components
from topicfolio.llm.tasks import group_bounds, map_batches, sent_if_small, whole_groups
from topicfolio.llm.word_hashes import mix, text_shingles
from topicfolio.session import stored

#: Ratio of the largest to the smallest set size in a band.
BAND_RATIO = 1.25
#: Sets compared with each other at a time.
BLOCK = 512


class Bands:
    """Size bands, and how many parts the sketches of a band have.

    A pair belongs to the band of its larger set.  For a similarity of at
    least s, sets of sizes a and b differ in at most (a + b)(1 - s)/(1 + s)
    shingles.  The spare parts beyond that number let a set leave out its
    least telling parts without losing a partner.
    """

    def __init__(self, similarity: Fraction):
        self.similarity = similarity
        self.first = [1]
        self.split: dict[int, tuple[int, int, int]] = {}
        self.known: dict[int, list[int]] = {}

    def _start(self, band: int) -> int:
        while len(self.first) <= band + 1:
            self.first.append(max(self.first[-1] + 1, int(self.first[-1] * BAND_RATIO)))
        return self.first[band]

    def parts(self, band: int) -> tuple[int, int, int]:
        """How many parts sets have, how many of them may be left out, and the fewest shingles of a telling part."""
        if band not in self.split:
            largest = self._start(band + 1) - 1
            differ = int(2 * largest * (1 - self.similarity) / (1 + self.similarity))
            smallest = float(self.similarity) * self._start(band)
            telling = 2 if smallest / (differ + 1) > 5 else 1
            spare = 0
            for _ in range(4 * (differ >= 8)):  # more parts hold fewer shingles each, so more of them tell little
                mean = smallest / (differ + 1 + spare)
                dull = (differ + 1 + spare) * math.exp(-mean) * (1 + mean * (telling == 2))
                spare = math.ceil(dull + 2 * math.sqrt(dull))
            self.split[band] = differ + 1 + spare, spare, telling
        return self.split[band]

    def of(self, size: int) -> list[int]:
        """The bands in which a set of this size can have a partner."""
        if size not in self.known:
            band = 0
            while self._start(band + 1) <= size:
                band += 1
            found = [band]
            while self.similarity * self._start(band + 1) <= size:
                band += 1
                found.append(band)
            self.known[size] = found
        return self.known[size]


@cache
def _bands(similarity: Fraction) -> Bands:
    return Bands(similarity)


def sketch_keys(found: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """One key for each telling part of the set's sketch in each of its bands, and the keys' bands."""
    keys, of_band = [], []
    bands = _bands(similarity)
    for band in bands.of(len(found)):
        parts, spare, telling = bands.parts(band)
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # ascending, as the hashes are
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        words = np.where(np.diff(cuts) > 0, np.bitwise_xor.reduceat(np.append(found, np.uint64(0)), cuts[:-1]), np.uint64(0))
        dull = np.flatnonzero(np.diff(cuts) < telling)
        own = mix(words + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        keys.append(np.delete(own, dull) if len(dull) <= spare else own)
        of_band.append(np.full(len(keys[-1]), band, np.int32))
    return np.concatenate(keys).view(np.int64), np.concatenate(of_band)


def folded_sketch(found: np.ndarray, parts: int) -> bytes:
    """A parity sketch of sixteen bits a part: still never further apart than the sets are."""
    size = 64 * -(-parts // 4)
    return np.packbits(np.bincount((mix(found) % np.uint64(size)).astype(np.int64), minlength=size) & 1 == 1).tobytes()


def set_id(found: np.ndarray) -> int:
    """A 64-bit fingerprint of a set; equal sets have equal ones."""
    return int(mix(mix(found).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(found))).view(np.int64)[0])


def with_sets(docs: DataFrame, text: str, width: int) -> DataFrame:
    """Add ``n_shingles`` and ``set_id`` (NULL for texts without words) to the rows."""

    def measure(batches):
        for batch in batches:
            found = [*text_shingles(batch.column(text), width)]
            sizes = pa.array([len(x) for x in found], pa.int64())
            ids = pa.array([set_id(x) if len(x) else None for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes, ids], [*batch.schema.names, "n_shingles", "set_id"])

    added = [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType())]
    return map_batches(docs, measure, T.StructType([*docs.schema.fields, *added]))


def _keys(texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Rows (key, band, set_id) of all sketches; within a task, equal sets are mostly sketched once."""

    def sketch(batches):
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for found in text_shingles(batch.column(0), width):
                if not len(found) or (one := set_id(found)) in seen:
                    continue
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(one)
                keys, bands = sketch_keys(found, similarity)
                rows.append((keys, bands, np.full(len(keys), one, np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*rows)], ["key", "band", "set_id"])

    return map_batches(texts, sketch, "key long, band int, set_id long")


def _shared_keys(keys: DataFrame) -> DataFrame:
    """Rows (key, band, set_id, hub) of the keys that different sets share; the hub is the smallest set of a key.

    The keys are shuffled once, and both sides of the join read that shuffle; for
    that, both use all columns.
    """
    keys = keys.repartition("key")
    sets = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"), F.max("band").alias("in_band"))
    hubs = sets.where("hub < last").select("key", "hub", "in_band")
    return keys.join(hubs, "key").select("key", F.greatest("band", "in_band").alias("band"), "set_id", "hub").distinct()


def _one_key_of_each_group(shared: DataFrame) -> DataFrame:
    """Rows (key, band, set_id) without the keys whose sets all share another key of the band: they lead to the same pairs."""
    groups = shared.groupBy("band", "key").agg(
        F.count("*").alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("one"), F.bit_xor(F.xxhash64(F.lit(1), "set_id")).alias("two")
    )
    chosen = stored(groups.groupBy("band", "sets", "one", "two").agg(F.min("key").alias("key")).select("key"), "chosen-parts")
    return shared.join(sent_if_small(chosen), "key", "left_semi").select("key", "band", "set_id")


def _sketches(texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Rows (set_id, band, size, sketch): the folded sketch of each set in each of its bands."""

    def sketch(batches):
        bands = _bands(similarity)
        for batch in batches:
            rows = []
            for one, found in zip(batch.column(0).to_pylist(), text_shingles(batch.column(1), width)):
                rows += [(one, k, len(found), folded_sketch(found, bands.parts(k)[0])) for k in bands.of(len(found))]
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["set_id", "band", "size", "sketch"])

    return map_batches(texts.select("set_id", "text"), sketch, "set_id long, band int, size long, sketch binary")


def _close_pairs(apart: DataFrame, similarity: Fraction, nearest: bool) -> DataFrame:
    """Pairs of sets that share a key, lie in different components and have sketches close enough.

    With ``nearest``, only the closest such partner of each set in a block, so that
    every set with such a partner is in some pair.

    The members of a key are dealt into blocks of about ``BLOCK`` sets, and each
    pair of blocks is compared on its own, so no task holds more than two blocks.
    Few keys need more than one block; only these are joined, so that sketches are
    shuffled once.
    """
    sizes = apart.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    large = sent_if_small(stored(sizes.where("blocks > 1"), "large-parts"))
    rows = apart.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       "set_id", "root", "size", "sketch")
    rows = rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    share = (1 - similarity) / (1 + similarity)

    def compare(batches):
        for batch in whole_groups(batches, 3):
            ids, roots, sizes = (np.asarray(batch.column(k)) for k in (3, 4, 5))
            sketches = batch.column(6).to_pylist()
            found = []
            for first, last in zip(*group_bounds(batch, 3)):
                if last - first < 2:
                    continue
                words = np.frombuffer(b"".join(sketches[first:last]), np.uint64).reshape(last - first, -1)
                step = max(1, (1 << 22) // words.size)
                for k in range(0, len(words), step):
                    apart = np.bitwise_count(words[k : k + step, None] ^ words[None]).sum(axis=2, dtype=np.int64)
                    some = slice(first + k, min(first + k + step, last))
                    most = sizes[some, None] + sizes[None, first:last]
                    fits = apart * share.denominator <= most * share.numerator
                    fits &= roots[some, None] != roots[None, first:last]
                    if nearest:
                        a = np.flatnonzero(fits.any(axis=1))
                        b = np.where(fits[a], apart[a], 1 << 40).argmin(axis=1)
                    else:
                        a, b = np.nonzero(fits & (roots[some, None] < roots[None, first:last]))
                    found.append((ids[first + k + a], ids[first + b]))
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found)], ["a", "b"])

    return map_batches(rows, compare, "a long, b long").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough, decided on all their shingles."""
    up, down = similarity.numerator, similarity.denominator

    def compare(batches):
        last, kept = None, None
        for batch in batches:
            ids = batch.column(0).to_pylist()
            good = []
            for k, (a, other) in enumerate(zip(ids, text_shingles(batch.column(3), width))):
                if a != last:
                    last, kept = a, next(text_shingles(batch.column(2).slice(k, 1), width))
                both = len(np.intersect1d(kept, other, assume_unique=True))
                good.append(down * both >= up * (len(kept) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    joined = pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    joined = joined.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    return map_batches(joined.select("a", "b", "text_a", "text_b"), compare, "a long, b long")


def similarity_components(docs: DataFrame, text: str = "text", width: int = 5,
                          similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Which sets of ``width``-word shingles are linked, directly or through others.

    Two sets link when intersection / union reaches ``similarity``.  Returns
    ``set_id`` and ``root`` for every set with a link to a different set; a set
    that is missing here stands alone.

    Of the sets that share a part, each is first compared with the hub of most of
    its parts, which joins most groups with as many comparisons as members.  Sets that still lie
    in different components are then compared by their sketches, first with
    their closest partner, and what remains with every partner close enough.
    A set without a close partner the first time has none later, as components
    only grow, so few texts are left to move.
    """
    texts = docs.select(F.col(text).alias("text"))
    shared = stored(_shared_keys(_keys(texts, width, similarity)), "sets-of-parts")
    members = sent_if_small(stored(shared.select("set_id").distinct(), "candidates"))
    found = with_sets(texts, "text", width).join(members, "set_id", "left_semi")
    found = stored(found.groupBy("set_id").agg(F.first("text").alias("text")), "candidate-texts")

    stars = shared.where("set_id <> hub").groupBy("set_id", "hub").agg(F.count("*").alias("keys"))
    stars = stars.groupBy(F.col("set_id").alias("b")).agg(F.max_by("hub", F.struct("keys", "hub")).alias("a")).select("a", "b")
    links = stored(_verified(stars, found, width, similarity), "links")
    shared = stored(_one_key_of_each_group(shared), "groups-of-sets")
    for nearest in (True, False):
        roots = connected_components(links).withColumnRenamed("node", "set_id")
        placed = shared.join(roots, "set_id", "left").select("key", "band", "set_id", F.coalesce("root", "set_id").alias("root"))
        split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        apart = stored(placed.join(split.select("key"), "key").join(_sketches(found, width, similarity), ["set_id", "band"]), "parts-apart")
        pairs = stored(_close_pairs(apart, similarity, nearest), "close-pairs")
        close = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "close-sets")
        found, shared = (x.join(sent_if_small(close), "set_id", "left_semi") for x in (found, shared))
        links = links.unionByName(stored(_verified(pairs, found, width, similarity), "links"))
    return connected_components(links)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                      similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key among the documents that can be
    reached through links of sufficiently similar shingle sets, the document
    itself included.  A text with fewer than ``width`` words is one shingle.  A
    text that is NULL or has no words has no shingles and links with nothing.
    Repeated rows each get a row; NULL keys are ignored when the smallest key is
    taken.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = stored(with_sets(rows, "text", width).drop("text"), "set-sizes")
    placed = _with_roots(rows, similarity_components(docs, text, width, similarity))
    least = placed.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    return placed.join(least, "root", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("least", "key").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                      similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """The documents without near copies: of each group of linked ones, that with the smallest key.

    Groups are those of :func:`similar_documents`.  Of repeated rows one stays,
    NULL keys count as largest, and texts without words all stay.  The columns
    are those of ``docs``.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    rows = with_sets(rows, "text", width).drop("text")
    placed = _with_roots(rows.select("set_id", "key").where("set_id is not null"),
                         similarity_components(docs, text, width, similarity))
    placed = stored(placed.groupBy("root", "set_id", "key").agg(F.count("*").alias("copies")), "placed-documents")
    first = F.min(F.struct(F.col("key").isNull(), "key", "set_id", "copies"))
    groups = placed.groupBy("root").agg(first.alias("first"), F.sum("copies").alias("all")).where("all > 1")
    chosen = placed.select("root", "set_id").distinct().join(groups, "root")
    chosen = stored(chosen.select("set_id", F.col("first.set_id").alias("chosen_set"), F.col("first.key").alias("chosen"),
                                  F.col("first.copies").alias("copies")), "chosen-documents")
    found = rows.join(sent_if_small(chosen), "set_id", "left")
    is_first = "chosen_set = set_id and chosen <=> key"
    kept = found.where(f"chosen_set is null or {is_first} and copies = 1").select("row")
    if not chosen.where("chosen_set = set_id and copies > 1").isEmpty():
        repeated = found.where(f"{is_first} and copies > 1").groupBy("set_id").agg(F.first("row").alias("row"))
        kept = kept.unionByName(repeated.select("row"))
    return kept.select("row.*")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, the component of the row's set (the set itself if it has no links)."""
    return rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
