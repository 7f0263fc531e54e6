"""Benchmark passages against a plain search for every window."""

from collections import Counter

import pytest

from tests.llm.conftest import split_words
from topicfolio.llm import decontamination
from topicfolio.llm.decontamination import benchmark_overlap, without_benchmarks

PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain(docs, items):
    windows = {}
    for key, text in items:
        words = split_words(text, PATTERN)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(key)
    for key, text in docs:
        words, hit, found = split_words(text, PATTERN), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k : k + size])]
        yield key, len(words), len(hit), tuple(sorted(str(x) for x in found if x is not None))


@pytest.mark.parametrize("values", [1 << 14, 8])
def test_overlap_matches_a_plain_search(spark, odd_docs, monkeypatch, values):
    monkeypatch.setattr(decontamination, "FILTER_VALUES", values)
    long_item = " ".join(f"t{k}" for k in range(25))
    items = [(1, long_item), (2, "One-two!"), (10, "lone"), (3, None), (4, "..."), (None, "é ß"), (1, long_item), (5, "a b a b a b a b a b a b")]
    texts = ["x " + long_item.upper().replace(" ", ", "), "t0 " * 9 + long_item[:40], "a lone one two three", "a b " * 9, long_item[30:],
             "t3 t4 t5 t6 t7 t8 t9 t10 t11 t12 t13", "t3 t4 t5 t6 t7 t8 t9 t10 t11 x t12"]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + k, t, "m", 0, 0, "r") for k, t in enumerate(texts)], odd_docs.schema))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_overlap(docs, table).collect())
    want = Counter(plain([(r.doc_id, r.text) for r in docs.collect()], items))
    assert got == want and sum(1 for r in want if r[2]) >= 6
    clean = without_benchmarks(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(n for r, n in want.items() if not r[2])
    assert benchmark_overlap(docs, table.where("false")).where("n_hit > 0").count() == 0
    assert benchmark_overlap(docs.where("false"), table).count() == 0
