"""Pages written to packaged web archives come back whole."""

import hashlib
import io
import random
import zipfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from topicfolio.llm import web_archive
from topicfolio.session import fresh_dir


def test_round_trip(spark):
    rng = random.Random(1)
    big = "<p>é ß 你好</p>" * 20
    rows = [(7, "http://a.example/", big), (3, "http://b.example/", big), (3, "http://b.example/", big), (None, None, big),
            (5, "no url\r\n", None), (6, "http://c.example/", ""), (8, "http://d.example/", "short"), (9, "http://e.example/", "short"),
            (10, "http://f.example/", "WARC/1.1\r\n\r\n" * 40)]
    rows += [(100 + k, f"http://g.example/{k}", "x" * 99 + rng.choice("ab") * rng.randrange(3)) for k in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = fresh_dir(spark, "archives")
    archives = web_archive.write_archives(pages, folder)
    got = web_archive.read_records(archives, folder).collect()
    groups = defaultdict(list)
    for key, _, html in rows:
        groups[(html or "").encode()].append(key)
    want = Counter()
    for payload, keys in groups.items():
        first = min((k for k in keys if k is not None), default=None)
        for key in keys:
            revisit = len(payload) >= 100 and len(keys) > 1 and key != first
            want[key, "revisit" if revisit else "response", hashlib.sha256(payload).hexdigest(), first if revisit else None,
                 len(payload), None if revisit else payload] += 1
    assert Counter((r.key, r.type, r.digest, r.refers_to, r.n_bytes, None if r.payload is None else bytes(r.payload))
                   for r in got) == want
    assert web_archive.read_records(web_archive.write_archives(pages.where("false"), folder), folder).count() == 0


def test_one_package_is_read_by_many_tasks(spark):
    """Also with pages of very different sizes and columns named like the records' own."""
    rows = [(k, f"http://a.example/{k}", f"<p>{k}</p>" * (100_000 if k == 7 else k), "mine", 1) for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, key int").coalesce(1)
    folder = fresh_dir(spark, "archives")
    archives = web_archive.write_archives(pages, folder)
    assert archives.count() == 1
    read = web_archive.read_records(archives, folder).select("key", F.decode("payload", "UTF-8"), F.spark_partition_id()).collect()
    assert {r[0]: r[1] for r in read} == {r[0]: r[2] for r in rows} and len(read) == 200
    assert len({r[2] for r in read}) > 1


def test_members_of_a_large_package_format():
    """A member written with 64-bit sizes is found by its directory entry."""
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        package.writestr("other", b"before")
        with package.open(web_archive.ARCHIVE, "w", force_zip64=True) as member:
            member.write(b"records")
    start, size = web_archive.member_range(file, web_archive.ARCHIVE)
    assert file.getvalue()[start : start + size] == b"records"
