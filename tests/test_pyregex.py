"""Alias rules are found by the text they require, with the same result as searching every rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from topicfolio.functions.pyregex import RuleIndex, compiles, required_texts

# Rules and affiliations are made up for the test.
PATTERNS = {
    "(?i)Faculty of Bees": ["faculty of bees"], r"bee|wasps?": ["bee", "wasp"], r"(?i)\bdept\.? of (bees|ants)\b": ["dept"],
    r"(bees)?": [], "ab": [], r"hives{2,3}x": ["hive"], r"[Hh]oney lab": ["oney lab"], r"honey(?:comb|pot) store": [" store"],
    r"a\x41bcd": [], r"colon\[y\]+ site": ["colon[y]"], "(?x) bee  hive": [], r"Śwarm lab|nest": ["warm lab", "nest"],
    r"[^]|(]queen(?#)|()x)bee": ["queen"], r"worker\d+drone": ["worker"], "": [], "a|": [], "{bees": ["bees"],
}


def test_required_texts():
    valid = {p: texts for p, texts in PATTERNS.items() if compiles(p)}
    assert {p: required_texts(p) for p in valid} == valid and len(valid) >= 15


PARTS = ["bee", "ANT", "(?:x|yz)", "(w[)|]s)?", "[a-c]", "[^]x]", r"\b", r"\.", r"\s", "?", "*", "+", "{2}", "{,1}", "|", ".", "^", "k", "s", "i", "é", " "]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=7).map("".join), max_size=8), st.booleans(),
       st.lists(st.sampled_from(["bee", "be", "ant", "x", "yz", "ws", "a", ".", " ", "K", "ſ", "İ", "ı", "K", "É"]), max_size=9).map("".join))
def test_first_rule_equals_searching_all(patterns, any_case, text):
    rules = [(k, "(?i)" + p if any_case else p) for k, p in enumerate(patterns)]
    rules = [(k, p) for k, p in rules if compiles(p)]
    assert RuleIndex(rules).first(text) == next((k for k, p in rules if re.search(p, text)), None)


def test_most_rules_are_never_searched():
    names = [f"{a}{b}{c}{d}" for a in "bdfglmnprt" for b in ("ando", "evil", "orne", "utra", "inga") for c in "bdfglmnprtvwxzcjkqsh" for d in
             ("ax", "ex", "ix", "ox", "ux", "ay", "ey", "oy", "uy", "az", "ez", "iz", "oz", "uz", "ar", "er", "ir", "or", "ur", "an")]
    index = RuleIndex([(k, rf"(?i)\b(school|dept\.?) of {name}\b") for k, name in enumerate(names)])
    found = [index.candidates(f"Dept. of {name.upper()}, North Campus") for name in names[::500]]
    assert len(names) == 20_000 and all(len(c) == 1 for c in found)
    assert [index.first(f"The School of {name}") for name in names[::500]] == list(range(0, 20_000, 500))
