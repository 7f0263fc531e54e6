"""Near-copy groups against a comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import split_words
from topicfolio.llm.jaccard_join import _close_pairs, one_of_each_group, similar_documents, sketch_keys
from topicfolio.llm.word_hashes import text_shingles, text_words


def shingle_set(text, width):
    words = split_words(text)
    width = min(width, len(words))
    return frozenset(tuple(words[k : k + width]) for k in range(len(words) - width + 1)) if words else frozenset()


def components(rows, width, similarity):
    sets = [shingle_set(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for k, (key, _) in enumerate(rows):
        if key is not None:
            least[find(k)] = min(least.get(find(k), key), key)
    return Counter((key, len(sets[k]), least.get(find(k), key)) for k, (key, _) in enumerate(rows))


@pytest.mark.parametrize("width,similarity", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_components_match_all_pairs(spark, odd_docs, width, similarity):
    rng = random.Random(5)
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for family in range(8):  # copies with a few changed words, around the threshold
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 14, 40, 150, 600]))]
        for copy in range(12):
            words = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(900)}"
            rows.append((100 + 20 * family + copy, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in similar_documents(docs, width=width, similarity=similarity).collect())
    assert got == components(rows, width, similarity)


def test_close_sets_always_share_a_key():
    rng = np.random.default_rng(3)
    for size in (1, 5, 10, 19, 40, 200, 3000):
        found = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for _ in range(10):
            other = found.copy()
            changed = rng.permutation(size)[: int(size * 0.1 / 1.9)]  # a similarity of 0.9 or just above
            other[changed] = rng.integers(0, 2**63, len(changed), dtype=np.uint64)
            other = np.unique(other)
            both = len(np.intersect1d(found, other))
            if 10 * both >= 9 * (len(found) + len(other) - both):
                keys = [sketch_keys(x, Fraction(9, 10))[0] for x in (found, other)]
                assert len(np.intersect1d(*keys))


def test_empty_upper_parts_leave_the_lower_ones_as_they_are():
    lower = np.arange(1, 10, dtype=np.uint64) << np.uint64(40)
    whole = np.append(lower, np.uint64(2**64 - 1))  # alone in the upper of two parts
    keys = [sketch_keys(x, Fraction(9, 10))[0] for x in (lower, whole)]
    assert len(np.intersect1d(*keys))


def test_every_set_with_a_close_partner_is_in_a_nearest_pair(spark):
    # Sets 2 and 3 are close to 1 only; 4 is far from all, and 5 shares no part with them.
    bits = {1: b"\0" * 8, 2: b"\x07" + b"\0" * 7, 3: b"\0" * 7 + b"\x0f", 4: b"\xff" * 8, 5: b"\0" * 8}
    rows = [(9 if k == 5 else 7, 0, k, k, 20, bytearray(sketch)) for k, sketch in bits.items()]
    apart = spark.createDataFrame(rows, "key long, band int, set_id long, root long, size long, sketch binary")
    got = sorted(tuple(r) for r in _close_pairs(apart, Fraction(4, 5), nearest=True).collect())
    assert got == [(1, 2), (1, 3)]


def test_one_of_each_group_keeps_the_smallest_key(odd_docs):
    kept = one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    got = Counter((r.doc_id, (r.text or "")[:6]) for r in kept.collect())
    # Row 4 stands for its repeat, for the longer copy 5 and for the copy without a key; 6 and 7 are one text.
    assert got == Counter([(1, ""), (2, ""), (3, " \t\n "), (None, ""), (4, "word0 "), (6, "one tw"), (8, "single"),
                           (9, "é ß 你好"), (10, "again "), (11, "xxxxxx")])


def test_empty_table(odd_docs):
    none = odd_docs.where("false")
    assert similar_documents(none).count() == 0 and one_of_each_group(none).count() == 0


def test_word_hashes_follow_the_words():
    texts = ["A b  a\n", None, "", "b", "ab é", " é "]
    got = [x.tolist() for x in text_words(pa.array(texts))]
    assert [len(x) for x in got] == [3, 0, 0, 1, 2, 1]
    assert got[0][0] == got[0][2] and got[0][1] == got[3][0] and got[4][1] == got[5][0]
    assert len({*got[0], *got[4]}) == 4
    assert [len(x) for x in text_shingles(pa.array(texts), 2)] == [2, 0, 0, 1, 1, 1]
