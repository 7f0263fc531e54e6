"""Web archives packaged as ZIP files: WARC records and their index, stored without compression of the package.

A reader finds the members through the package's central directory (also in the
ZIP64 form for large packages), reads the index, and then only the byte ranges
of the records it wants.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicfolio.llm.shared_files import open_folder
from topicfolio.llm.tasks import map_batches
from topicfolio.session import stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads below this many bytes are always written whole.
REVISIT_BYTES = 100
#: Bytes of records that a task reads, about.
READ_BYTES = 64 << 20
RECORD = "key long, type string, digest string, refers_to long, n_bytes long, payload binary"


def record_bytes(key: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One gzipped WARC record; with ``refers_to`` a revisit, whose block keeps only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    url = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url or "urn:unknown")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'unknown' if key is None else key}>", f"WARC-Target-URI: {url}",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple:
    """The values of ``RECORD`` from the bytes of one record; a revisit has no payload."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = lambda name: int(x[1]) if (x := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    kind = fields["WARC-Type"]
    return (page("WARC-Record-ID"), kind, fields["WARC-Payload-Digest"].removeprefix("sha256:"), page("WARC-Refers-To"),
            size, payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each page to packages in ``folder``; returns the packages' paths in ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, that with the
    smallest key is written whole, and the others refer to it.  A NULL payload
    counts as empty.  Repeated rows with the smallest key are each written
    whole; a page without a key can refer to another, but none refers to it.
    Each task writes a package of its own under a new name, and only packages
    of finished tasks are returned.
    """
    payload = F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("n_bytes", F.octet_length("payload"))
    first = rows.where(f"n_bytes >= {REVISIT_BYTES}").groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1 and first is not null").select("digest", "first"), "repeated-payloads")
    rows = rows.join(first, "digest", "left")
    refers_to = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.select("key", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "digest",
                       F.col("n_bytes").cast("long").alias("n_bytes"), refers_to.alias("refers_to"))

    def write(batches):
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.wacz"
        lines, at = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as member:
                for batch in batches:
                    for one, url, payload, digest, size, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        data = record_bytes(one, url, payload or b"", digest, size, refers_to)
                        member.write(data)
                        lines.append(json.dumps({"key": one, "digest": digest, "offset": at, "length": len(data)}))
                        at += len(data)
            package.writestr(INDEX, "\n".join(lines))
        yield pa.RecordBatch.from_arrays([pa.array([path] if lines else [], pa.string())], ["path"])

    return stored(map_batches(rows, write, "path string"), "archive-paths")


def member_range(file, name: str) -> tuple[int, int]:
    """Where the stored bytes of a package's member begin, and how many they are."""
    entry = zipfile.ZipFile(file).getinfo(name)  # reads the central directory only
    if entry.compress_type != zipfile.ZIP_STORED:
        raise ValueError(f"{name} is compressed, so its records have no byte ranges of their own")
    file.seek(entry.header_offset)
    name_size, extra_size = struct.unpack("<26xHH", file.read(30))
    return entry.header_offset + 30 + name_size + extra_size, entry.file_size


def record_ranges(archives: DataFrame, folder: str) -> DataFrame:
    """Rows (path, offset, length): where each record lies in its package, from the packages' indexes."""

    def locate(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as file:
                    start, _ = member_range(file, ARCHIVE)
                    at, size = member_range(file, INDEX)
                    file.seek(at)
                    entries = [json.loads(line) for line in file.read(size).splitlines()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(entries)), pa.array([start + e["offset"] for e in entries], pa.int64()),
                    pa.array([e["length"] for e in entries], pa.int64()),
                ], ["path", "offset", "length"])

    return map_batches(archives, locate, "path string, offset long, length long")


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the packages: key, type, digest, refers_to, n_bytes (of the full payload) and payload.

    Neighbouring records are dealt to tasks together, about ``READ_BYTES`` each and
    at least one part for each core, so a large package is read by many tasks.
    """
    ranges = stored(record_ranges(archives, folder), "record-ranges")
    total = ranges.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    # The number is given because adaptive execution would merge these tiny rows into one task.
    parts = max(total // READ_BYTES, ranges.sparkSession.sparkContext.defaultParallelism)
    ranges = ranges.repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")

    def records(paths, offsets, lengths) -> Iterator[tuple]:
        store, _ = open_folder(folder)
        file, opened = None, None
        for path, offset, length in zip(paths, offsets, lengths):
            if path != opened:
                file, opened = store.open_input_file(path), path
            yield parse_record(file.read_at(length, offset))

    def read(batches):
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        names = ["key", "type", "digest", "refers_to", "n_bytes", "payload"]
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                found = zip(*records(*(c.to_pylist() for c in batch.slice(k, 500).columns)))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(found, kinds)], names)

    return map_batches(ranges, read, RECORD)
