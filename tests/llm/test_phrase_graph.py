"""Phrases against a plain count of all runs of one to three words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.conftest import LOWER
from topicfolio.llm import phrase_graph


def plain(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for group, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group] += len(words)
            for size in (1, 2, 3):
                counts[group].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for group, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in phrases.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], a)
        found = []
        for p, a in phrases.items():
            if len(p) == 3 or 100 * longest[p] < 50 * a:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            yield group, rank, phrase.decode(), -a, l, r, totals[group], -score


@pytest.mark.parametrize("counted, share", [(1 << 21, 0.001), (50, 0.05), (7, 2.0)])
def test_phrases_match_a_plain_count(spark, odd_docs, monkeypatch, counted, share):
    monkeypatch.setattr(phrase_graph, "COUNTED_WORDS", counted)
    monkeypatch.setattr(phrase_graph, "COMMON_SHARE", share)
    draw = random.Random(5)
    words = ["the", "of", "New", "York", "City", "été", "a", "b", "c", "d"]
    texts = [" ".join(draw.choices(words, k=60)) + draw.choice([".", "\n", ", New York City! "]) + "new york\tCity hall " * 3 for _ in range(25)]
    made = [(k, t, draw.choice(["en", "fr", None]), 0, 0, "r") for k, t in enumerate(texts)]
    docs = odd_docs.unionByName(spark.createDataFrame(made, odd_docs.schema))
    for least, most in ((3, 1000), (5, 6)):
        got = Counter(tuple(r) for r in phrase_graph.collocations(docs, "source", least=least, most=most).collect())
        want = Counter(plain([(r.source, r.text) for r in docs.collect()], least, most))
        assert got == want and len(want) > 12
    assert phrase_graph.collocations(docs.where("false"), "source").count() == 0
