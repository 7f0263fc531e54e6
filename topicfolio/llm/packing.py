"""Pack tokenized documents into sequences of a fixed length with little padding.

Documents are cut into pieces no longer than a sequence.  Only the histogram of
piece lengths is packed: lengths are placed longest first, each into the
sequences with the most room, in runs of equal sequences.  A piece then finds
its sequence by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.llm.tasks import map_batches, sent_if_small
from topicfolio.llm.token_ids import word_encoder
from topicfolio.session import stored

SEQUENCE = 2048
#: The id that ends a document.
END = 1
#: Bytes of text tokenized at a time.
CHUNK_BYTES = 4 << 20


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``size``.

    Returns rows (length, first rank, pieces, first sequence, offset): the pieces
    of that length from that rank on lie at ``offset`` of as many sequences in a row.
    """
    runs: list[tuple[int, int, int]] = []  # filled, first sequence, sequences
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if runs and runs[0][0] + length <= size:
                filled, first, many = heapq.heappop(runs)
            else:
                filled, first, many, opened = 0, opened, left, opened + left
            take = min(many, left)
            placed.append((length, rank, take, first, filled))
            heapq.heappush(runs, (filled + length, first, take))
            if many > take:
                heapq.heappush(runs, (filled, first + take, many - take))
            rank, left = rank + take, left - take
    return placed


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """Rows (key, start, doc_tokens, length, ids, block, rank): the documents' token ids in pieces.

    ``docs`` has the columns ``key`` and ``text``.  ``rank`` counts the pieces of
    the same length that the task, named by ``block``, made before.  ``ids`` holds
    32-bit little-endian numbers.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    schema = T.StructType([docs.schema["key"], *T._parse_datatype_string(
        "start long, doc_tokens long, length int, ids binary, block int, rank long").fields])

    def cut(batches):
        from pyspark import TaskContext

        encoder, block = word_encoder(sent.value), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0)) // CHUNK_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for first, last in zip(bounds, bounds[1:]):
                part = batch.slice(first, last - first)
                ids = [np.append(encoder.encode(t.as_py()), np.int32(end)) for t in part.column(1)]
                totals = np.array([len(x) for x in ids], np.int64)
                pieces = -(-totals // size)
                of = np.repeat(np.arange(len(ids)), pieces)
                start = size * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                length = np.minimum(totals[of] - start, size)
                rank = np.empty(len(of), np.int64)
                for k, one in enumerate(length.tolist()):
                    rank[k] = seen[one]
                    seen[one] += 1
                offsets = 4 * np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                flat = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
                columns = [part.column(0).take(pa.array(of)), start, totals[of], length.astype(np.int32),
                           flat, np.full(len(of), block, np.int32), rank]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                                 schema.fieldNames())

    return map_batches(docs, cut, schema)


def packed(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE,
           end: int = END) -> DataFrame:
    """The documents' tokens as pieces of sequences of at most ``size`` tokens.

    Returns a row per piece: the document's ``key``, ``start`` (its tokens before
    the piece), ``doc_tokens`` (all of its tokens, the closing ``end`` included),
    ``length``, ``ids`` (32-bit little-endian numbers), ``sequence_id`` and ``offset`` (where the piece lies in
    the sequence, without gaps from 0).  NULL and empty texts have the closing
    token only; repeated rows are packed each.  ``tokenizer`` is the path of a
    definition whose tokens never span white space.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = stored(token_pieces(rows, tokenizer, size, end), "token-pieces")
    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocks.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "length-ranks")
    counts = {r["length"]: r["pieces"] for r in blocks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = pack_lengths(counts, size)
    columns = "length int, first_rank long, many long, first_sequence long, offset long"
    table = docs.sparkSession.createDataFrame(places, columns)
    ranked = pieces.join(sent_if_small(blocks.drop("pieces")), ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    found = ranked.join(sent_if_small(table), "length").where("rank >= first_rank and rank < first_rank + many")
    return found.select(F.col("key").alias(key), "start", "doc_tokens", F.col("length").cast("long").alias("length"), "ids",
                        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
