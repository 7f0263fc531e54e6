"""Harvest-side jobs agree with plain-Python versions written from their definitions."""

from collections import Counter

import pytest

from tests import brute
from tests.conftest import data_dir, norm, rows_of
from topicfolio.plans import harvest_jobs as H

FOLDERS = ["sf0.001", "odd"]


def _sorted(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return data_dir(data_root, request.param)


def test_dedupe(spark, folder):
    cur = brute.current_records(folder)
    got = {r["id"]: r["updated_date"] for r in H.dedupe_work_records(spark, folder).collect()}
    assert len(got) == len(cur)
    assert all(got[k].replace(tzinfo=None) == v["updated_date"].replace(tzinfo=None) for k, v in cur.items())


def test_record_dates_and_since(spark, folder):
    cur = brute.current_records(folder)
    want = [(k, *brute.dates(r)[0:1], brute.dates(r)[2]) for k, r in cur.items()]
    assert rows_of(H.record_dates(spark, folder)) == _sorted(want)
    since = [w for w in want if brute.kept_since(cur[w[0]])]
    assert rows_of(H.records_since(spark, folder)) == _sorted(since)


def test_roster_ids(spark, folder):
    assert rows_of(H.roster_ids(spark, folder)) == _sorted((i,) for i in brute.roster_ids(folder))


def test_alias_rule_table(spark, folder):
    want = [(r["rule_order"], r["pattern"], r["unit_id"], r["unit_name"], r["priority"], r["valid"], r["rank"])
            for r in brute.rule_table(folder)]
    assert rows_of(H.alias_rule_table(spark, folder)) == _sorted(want)


def test_override_table_and_conflicts(spark, folder):
    ovr, all_rows = brute.overrides(folder)
    assert rows_of(H.override_table(spark, folder)) == _sorted((a, *v) for a, v in ovr.items())
    want = [(a, len(rs), len(set(rs)), *ovr[a][:2]) for a, rs in all_rows.items() if len(set(rs)) >= 2]
    assert rows_of(H.override_conflicts(spark, folder)) == _sorted(want)


def test_roster_works(spark, folder):
    counts = Counter(brute.roster_ids(folder))
    want = []
    for (aid, wid), (pos, a, _) in brute.pairs(folder).items():
        want.extend([(aid, wid, pos, a.get("raw_affiliation_string"))] * counts[aid])
    assert rows_of(H.roster_works(spark, folder)) == _sorted(want)


def test_roster_coverage_and_quarantine(spark, folder):
    ids = brute.roster_ids(folder)
    counts = Counter(ids)
    cur = brute.current_records(folder)
    found = Counter(a for (a, w) in brute.pairs(folder) if brute.kept_since(cur[w]))
    want = [(i, n, found.get(i, 0)) for i, n in counts.items()]
    assert rows_of(H.roster_coverage(spark, folder)) == _sorted(want)
    idset = set(ids)
    want = []
    for k, r in cur.items():
        _, parsed, year = brute.dates(r)
        if parsed is None and r.get("publication_year") is None:
            want.append((k, "no_date"))
        elif not brute.kept_since(r):
            want.append((k, "before_start"))
        if not any(c is not None and c.get("id") and c.get("level") is not None for c in r.get("concepts") or []):
            want.append((k, "no_concepts"))
        authors = {((a or {}).get("author") or {}).get("id") for a in r.get("authorships") or []}
        if not (authors & idset):
            want.append((k, "no_roster_author"))
    assert rows_of(H.record_quarantine(spark, folder)) == _sorted(want)
