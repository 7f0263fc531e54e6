"""An author's first authorship is found in lists of any length."""

import datetime as dt

from topicfolio import schemas
from topicfolio.operators.attribution import author_slots, maybe_rostered, newest_roster_pairs


def test_first_authorships_of_a_long_list(spark):
    # Authorships made up for the test: each of 5,000 authors twice, some without an ID.
    names = [f"a{k * 7919 % 5000}" for k in range(5000)]
    listed = [({"id": a}, f"{a} at {k}", None) for k, a in enumerate([None, *names, None, *reversed(names)])]
    records = [("w1", None, None, None, None, [*listed, (None, "nobody", None)], None, None), ("w2", None, None, None, None, None, None, None)]
    got = {r.author_openalex_id: (r.position, r.authorship.raw_affiliation_string)
           for r in author_slots(spark.createDataFrame(records, schemas.WORK_RECORD)).collect()}
    assert got == {a: (k, f"{a} at {k - 1}") for k, a in enumerate(names, 2)}


def test_roster_authors_of_the_newest_version(spark):
    # Versions made up for the test; year and day tell them apart.
    def version(work, day, *authors):
        found = [(None if a is None else (a,), f"{a} in slot {k}", None) for k, a in enumerate(authors, 1)]
        return (work, None, None, day, None, found, None, dt.datetime(2024, 1, day))

    records = [
        version("W1", 1, "A1", "A2"), version("W1", 2, "A3", "A2", "A2"), version("W1", 2, "A3", "A2", "A2"),
        version("W2", 3, "A1"), version("W2", 4), version("W3", 1, None, "A1"), version("W3", 1, None, "A1"),
    ]
    counts = spark.createDataFrame([("A1", 1), ("A2", 2)], "openalex_id string, roster_rows long")
    got = newest_roster_pairs(spark.createDataFrame(records, schemas.WORK_RECORD), counts, ["publication_year"])
    rows = sorted((r.work_id, r.publication_year, r.author_openalex_id, r.position, r.authorship.raw_affiliation_string, r.roster_rows)
                  for r in got.collect())
    assert rows == [("W1", 2, "A2", 2, "A2 in slot 2", 2), ("W3", 1, "A1", 2, "A1 in slot 2", 1)]


def test_filter_keeps_every_roster_author_and_few_others(spark):
    ids = spark.range(20_000).selectExpr("concat('A', id) openalex_id")
    roster = ids.where("openalex_id like '%7'")
    kept = {r.openalex_id for r in maybe_rostered(ids.unionByName(spark.sql("select string(null) openalex_id")), roster).collect()}
    wanted = {f"A{k}" for k in range(7, 20_000, 10)}
    assert wanted <= kept and len(kept - wanted) < 100
