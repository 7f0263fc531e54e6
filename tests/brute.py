"""Plain-Python versions of the harvest-side jobs, written row by row from their definitions.

They read the Parquet tables with pyarrow and loop over records in one
process, which is only feasible for small test tables; the Spark jobs are
checked against them.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

START = dt.date(2015, 1, 1)
_DATE = re.compile(
    r"(\d{4})(?:-(\d{2})(?:-(\d{2}))?|(\d{2})(\d{2}))?"
    r"(?:T([01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:\.\d+)?)?|[0-5]\d(?:[0-5]\d(?:\.\d+)?)?)?(?:Z|[+-][01]\d(?::?[0-5]\d)?)?)?"
)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def current_records(folder):
    best = {}
    for r in load(folder, "work_records"):
        k = r["id"]
        if k not in best or r["updated_date"] > best[k]["updated_date"]:
            best[k] = r
    return best


def pub_text(r):
    hv = r.get("host_venue") or {}
    for v in (r.get("publication_date"), r.get("from_publication_date"), hv.get("published_date")):
        if v:
            return v
    return None


def parse_date(text):
    if not text:
        return None
    m = _DATE.fullmatch(text)
    if not m or not text.isascii():
        return None
    y = int(m.group(1))
    mo = int(m.group(2) or m.group(4) or 1)
    d = int(m.group(3) or m.group(5) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def dates(r):
    text = pub_text(r)
    parsed = parse_date(text)
    year = parsed.year if parsed else r.get("publication_year")
    return text, parsed, year


def kept_since(r):
    text, parsed, year = dates(r)
    if parsed is not None:
        return parsed >= START
    return year is not None and year >= START.year


def roster_ids(folder):
    out = []
    for r in load(folder, "roster"):
        v = r["OpenAlexID"]
        if v is None:
            continue
        v = v.strip()
        if v and v != "nan":
            out.append(v)
    return out


def clean(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def rule_table(folder):
    rows = []
    for r in load(folder, "unit_aliases"):
        p = clean(r["pattern"])
        try:
            ok = p is not None and re.compile(p) is not None
        except re.error:
            ok = False
        rows.append(dict(rule_order=r["rule_order"], pattern=p, unit_id=clean(r["unit_id"]),
                         unit_name=clean(r["unit_name"]), priority=r["priority"] or 0, valid=ok, rank=None))
    valid = sorted((r for r in rows if r["valid"]), key=lambda r: (-r["priority"], r["rule_order"]))
    for i, r in enumerate(valid, 1):
        r["rank"] = i
    return rows


def overrides(folder):
    rows = load(folder, "author_overrides")
    out, all_rows = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: r["row_order"]):
        a = clean(r["author_openalex_id"])
        if a is None:
            continue
        rec = (clean(r["unit_id"]), clean(r["unit_name"]), r["row_order"])
        out[a] = rec
        all_rows[a].append(rec[:2])
    return out, all_rows


def pairs(folder, since_only=False):
    """(author, work) -> (position, authorship, record) for distinct roster IDs on current works."""
    ids = set(roster_ids(folder))
    out = {}
    for wid, r in current_records(folder).items():
        if since_only and not kept_since(r):
            continue
        for pos, a in enumerate(r.get("authorships") or [], 1):
            aid = ((a or {}).get("author") or {}).get("id")
            if aid is not None and aid in ids and (aid, wid) not in out:
                out[(aid, wid)] = (pos, a, r)
    return out
