"""Keyword tagging agrees with a plain-Python matcher, on real and hand-made topics."""

import datetime as dt
import re

from tests import brute
from tests.conftest import data_dir
from topicfolio import schemas
from topicfolio.operators.keywords import keyword_tags
from topicfolio.plans import catalog_jobs, harvest_jobs


def words(text):
    return [w for w in re.split(r"[^\w]+|_", text.lower()) if w]


def matches(kw, label_words):
    prefix = kw.strip().endswith("*")
    kw_words = words(re.sub(r"\*\s*$", "", kw))
    n = len(kw_words)
    if n == 0:
        return False
    for i in range(len(label_words) - n + 1):
        gram = label_words[i:i + n]
        if prefix:
            if gram[:-1] == kw_words[:-1] and " ".join(gram).startswith(" ".join(kw_words)):
                return True
        elif gram == kw_words:
            return True
    return False


def brute_tags(folder, concepts):
    """Every work's labels against every keyword."""
    nodes = brute.load(folder, "taxonomy_nodes")
    out, by_work = set(), {}
    for c in concepts:
        by_work.setdefault(c.work_id, []).append(words(c.concept_label))
    for wid, labels in by_work.items():
        for n in nodes:
            inc = sorted({k for k in n["include_keywords"] or [] if k is not None
                          and any(matches(k, lw) for lw in labels)})
            exc = any(matches(k, lw) for k in n["exclude_keywords"] or [] if k is not None for lw in labels)
            if inc and not exc:
                out.add((wid, n["id"], tuple(inc)))
    return out


def test_matches_brute_force(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    got = {(r.work_id, r.topic_id, tuple(r.keywords)) for r in catalog_jobs.keyword_tagging(spark, d).collect()}
    assert got == brute_tags(d, harvest_jobs.work_concepts(spark, d).collect())
    assert len(got) > 0


def test_include_exclude_prefix_and_phrases(spark):
    # Topics and labels made up for the test.
    nodes = spark.createDataFrame([
        ("T1", "Cattle", 2, None, None, ["cow*", "dairy herd"], ["robot*"]),
        ("T2", "Fish", 2, None, None, ["salmon"], None),
    ], schemas.TAXONOMY_NODES)
    recs = spark.createDataFrame([
        ("w1", "2020", None, 2020, None, None, [("C1", 2, "Cowpox in the Dairy Herd")], dt.datetime(2024, 1, 1)),
        ("w2", "2020", None, 2020, None, None, [("C2", 2, "Cow robotics"), ("C3", 2, "Salmon")],
         dt.datetime(2024, 1, 1)),
        ("w3", "2020", None, 2020, None, None, [("C4", 2, "dairy"), ("C5", 2, "herd")], dt.datetime(2024, 1, 1)),
    ], schemas.WORK_RECORD)
    got = {(r.work_id, r.topic_id, tuple(r.keywords)) for r in keyword_tags(recs, nodes).collect()}
    assert got == {("w1", "T1", ("cow*", "dairy herd")), ("w2", "T2", ("salmon",))}
