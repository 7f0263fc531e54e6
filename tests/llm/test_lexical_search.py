"""Ranked search against scoring every document for every item."""

import math
from collections import Counter

import pytest

from tests.llm.conftest import split_words
from topicfolio.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain(docs, items, most):
    bags = [(key, Counter(split_words(text, TERM))) for key, text in docs]
    bags = [(key, bag) for key, bag in bags if bag]
    held = Counter(term for _, bag in bags for term in bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    for item in dict.fromkeys(key for key, _ in items):
        terms = {t for key, text in items if key == item for t in split_words(text, TERM)}
        scores = []
        for key, bag in bags:
            m = 100 - 50 + 50 * sum(bag.values()) * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in terms if t in bag)
            scores.append((-score, key is not None, key or 0, key))
        for rank, (score, _, _, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1):
            yield item, rank, key, -score


@pytest.mark.parametrize("block_terms, cells", [(200_000, 1 << 23), (10, 64)])
def test_ranks_match_scoring_everything(spark, odd_docs, monkeypatch, block_terms, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    texts = ["alpha beta gamma", "beta, alpha; GAMMA!", "alpha alpha beta", "rare éclair of 2024", "delta " * 40, "alpha " * 3] * 4
    docs = odd_docs.unionByName(spark.createDataFrame([(200 - k, t, "m", 0, 0, "r") for k, t in enumerate(texts)], odd_docs.schema))
    items = [(1, "Alpha gamma?"), (2, "éclair 2024 word3 item7 nowhere"), (3, None), (4, "..."), (None, "delta"), (1, "beta beta"), (5, "old line one")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = Counter(tuple(r) for r in lexical_search.best_documents(docs, table, most=7).collect())
    want = Counter(plain([(r.doc_id, r.text) for r in docs.collect()], items, 7))
    assert got == want and len(want) > 20
    assert lexical_search.best_documents(docs, table.where("false")).count() == 0
    assert lexical_search.best_documents(docs.where("false"), table).count() == 0
