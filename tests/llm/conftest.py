"""Helpers for tests of the text operators. All texts and pages in these tests are made up."""

import os
import re
import string

import pytest

LOWER = {ord(a): a.lower() for a in string.ascii_uppercase}


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL and empty texts, repeated rows, NULL and repeated keys, and columns named like the operators' own."""
    copied = " ".join(f"word{k % 37} item{k}" for k in range(60))
    rows = [
        (1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, copied, "a"), (4, copied, "a"), (5, copied + " more", "b"),
        (None, copied, "b"), (6, "one two", "b"), (7, "ONE\ttwo", None), (8, "single", "c"), (9, "é ß 你好  x", "c"),
        (10, "again and again the same old line of words\n" * 12, "c"), (11, "x" * 30_000, "d"), (None, None, None),
    ]
    return spark.createDataFrame(
        [(i, t, s, 0, 0, "r") for i, t, s in rows],
        "doc_id long, text string, source string, set_id int, words int, row string",
    )


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))
