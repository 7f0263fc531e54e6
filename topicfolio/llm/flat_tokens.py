"""Count the tokens of documents in flat files of token ids that have no index.

A file is 16-bit ids of one document after another, each closed by a separator
id.  Files are scanned in blocks, wherever these cut a document; a running sum
over a file's blocks then joins the pieces.
"""

from __future__ import annotations

import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.llm.shared_files import open_folder
from topicfolio.llm.tasks import map_batches
from topicfolio.llm.token_ids import word_encoder
from topicfolio.session import stored

#: Ids in a block, and blocks that a task scans once every core has some.
BLOCK = 8 << 20
TASK_BLOCKS = 8


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, separator: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the documents' token ids to flat files; returns rows (path, place, key) of where each one went.

    ``place`` counts a file's documents from 0.  Each task writes a file of its own
    under a new name.  A NULL text is an empty document.  Ids must be below 65536.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def write(batches):
        encoder, (store, root), place = word_encoder(sent.value, plain=True), open_folder(folder), 0
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.u16"
        with store.open_output_stream(path) as out:
            for batch in batches:
                for k in range(0, batch.num_rows, 500):
                    part = batch.slice(k, 500)
                    for text in part.column(1):
                        out.write(np.append(encoder.encode(text.as_py()), separator).astype("<u2").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(part)), pa.array(np.arange(place, place + len(part))), part.column(0)],
                        ["path", "place", "key"])
                    place += len(part)

    return stored(map_batches(rows, write, "path string, place long, key long"), "token-file-documents")


def count_tokens(files: DataFrame, folder: str, separator: int, block: int = BLOCK) -> DataFrame:
    """Rows (path, place, n_tokens): the length of each document in the files, without its separator.

    ``files`` has the files' ``path``.  Ids after the last separator are one more
    document; an empty file has none.
    """

    def blocks(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                n = -(-store.get_file_info(path).size // (2 * block))
                yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array(np.arange(n))], ["path", "block"])

    def scan(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for path, k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(2 * block, 2 * block * k), "<u2")
                ends = np.flatnonzero(ids == separator)
                lengths = np.diff(ends, prepend=-1) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([path]), pa.array([k], pa.int64()), pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([len(ids) - (ends[-1] + 1 if len(ends) else 0)], pa.int64()),
                ], ["path", "block", "lengths", "rest"])

    parts = stored(map_batches(files.select("path").distinct(), blocks, "path string, block long"), "blocks")
    # The number is given because adaptive execution would merge these tiny rows into one task.
    tasks = max(parts.count() // TASK_BLOCKS, parts.sparkSession.sparkContext.defaultParallelism)
    parts = stored(map_batches(parts.repartition(tasks), scan, "path string, block long, lengths array<long>, rest long"), "token-blocks")
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    small = parts.select("path", "block", F.size("lengths").alias("ends"), "rest")
    small = small.withColumn("first_place", F.coalesce(F.sum("ends").over(before), F.lit(0)))
    small = small.withColumn("all_rest", F.coalesce(F.sum("rest").over(before), F.lit(0)))
    # What lies open before a block is what has been left over since the last block with a separator.
    small = small.withColumn("settled", F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("all_rest"))).over(before), F.lit(0)))
    small = small.withColumn("open", F.col("all_rest") - F.col("settled")).withColumn("last", F.lead("block").over(order).isNull())
    whole = parts.join(small.select("path", "block", "first_place", "open"), ["path", "block"])
    whole = whole.select("path", "first_place", "open", F.posexplode("lengths").alias("k", "length"))
    whole = whole.select("path", (F.col("first_place") + F.col("k")).alias("place"),
                         (F.col("length") + F.when(F.col("k") == 0, F.col("open")).otherwise(0)).alias("n_tokens"))
    left = F.col("rest") + F.when(F.col("ends") == 0, F.col("open")).otherwise(0)
    tail = small.where("last").select("path", (F.col("first_place") + F.col("ends")).alias("place"), left.alias("n_tokens"))
    return whole.unionByName(tail.where("n_tokens > 0"))
