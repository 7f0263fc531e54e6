"""Quality measures against a plain count, and what the rules reject."""

import re
from collections import Counter

from topicfolio.llm.quality_rules import judged, keep_good

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words, seen, repeated = WORDS.findall(text), set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            repeated += line in seen
            seen.add(line)
    runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    inside = {j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_measures_match_a_plain_count(spark, odd_docs):
    mixed = "a b c d e f g h i j # a b c d e f g h i\nz\nz\n\n \n$ c d e f g h i j"
    docs = odd_docs.unionByName(spark.createDataFrame([(50, mixed, "m", 0, 0, "r")], odd_docs.schema))
    got = judged(docs).select("row.doc_id", "row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == docs.count()
    for r in got:
        want = measures(r.text)
        assert tuple(r[2:7]) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_junk_goes_and_prose_stays(spark):
    prose = (
        "The old ferry left the harbour before sunrise and nobody noticed until the gulls came back. Two fishermen "
        "argued about the weather while a boy counted boats. By noon the market had sold every lemon in town, and "
        "the baker closed early because his oven needed a new door."
    )
    texts = {"prose": prose, "symbols": re.sub(r"(\w+)", r"\1%%%", prose), "shouting": prose.upper(), "short": "too short"}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    assert [r.name for r in keep_good(docs).collect()] == ["prose"]
    assert keep_good(docs.where("false")).count() == 0
