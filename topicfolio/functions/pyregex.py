"""Alias-rule regex helpers with Python 3 ``re`` semantics.

Alias patterns are curated in Python regular-expression syntax: ``(?P<n>...)``
groups, Unicode-aware ``(?i)``, ``\\s`` and ``\\b``.  Java's engine differs on
all of these, so validity and matching run in Arrow-batched pandas UDFs.
The rule list is a small curated seed: its size is checked before it is
shipped to the executors inside the matching function.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship these helpers to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compiles(pattern: str | None) -> bool:
    if pattern is None:
        return False
    try:
        re.compile(pattern)
    except (re.error, RecursionError, OverflowError, ValueError):
        return False
    return True


@F.pandas_udf(T.BooleanType())
def python_regex_valid(patterns: pd.Series) -> pd.Series:
    """True where the pattern is non-NULL and compiles as a Python regex."""
    return patterns.map(lambda p: compiles(p) if isinstance(p, str) else False).astype(bool)


# Characters that match an ASCII letter when case is ignored, though their lower case is another one.
FOLDED = str.maketrans({"\u017f": "s", "\u0131": "i", "\u0130": "i", "\u212a": "k"})
SHORTEST = 3
_COUNT = re.compile(r"\{\d*,?\d*\}")


def folded(text: str) -> str:
    """A text in which a pattern's required text is found whatever the case."""
    return text.translate(FOLDED).lower()


def _after_class(pattern: str, at: int) -> int:
    """The place after a character class that begins at ``at``."""
    at += 2 if pattern[at + 1] == "^" else 1
    at += pattern[at] == "]"
    while pattern[at] != "]":
        at += 2 if pattern[at] == "\\" else 1
    return at + 1


def _after_group(pattern: str, at: int) -> int:
    """The place after a group that begins at ``at``."""
    if pattern.startswith("(?#", at):
        return pattern.index(")", at) + 1
    at += 1
    while pattern[at] != ")":
        if pattern[at] in "([":
            at = (_after_group if pattern[at] == "(" else _after_class)(pattern, at)
        else:
            at += 2 if pattern[at] == "\\" else 1
    return at + 1


def required_texts(pattern: str) -> list[str]:
    """Texts of which every match of a valid pattern holds at least one, folded; none if that isn't plain.

    Each alternative gives its longest run of ASCII characters outside groups and
    character classes.
    """
    if re.compile(pattern).flags & re.VERBOSE:
        return []
    found, runs, run, at = [], [], "", 0
    while at <= len(pattern):
        c, begun = pattern[at : at + 1], at
        at += 1
        if c == "\\":
            c, at = pattern[at], at + 1
            if c in "xuUN" or c.isdigit():
                return []
            c = "." if c.isalpha() else c
        elif c in ("(", "["):
            at = (_after_group if c == "(" else _after_class)(pattern, begun)
        elif c and c in "*?{":
            run = run[:-1]
            if count := _COUNT.match(pattern, begun):
                at = count.end()
        if c.isascii() and c and (c not in "([*?{+.^$|" or pattern[begun] == "\\" and c != "."):
            run += c
            continue
        runs.append(run)
        run = ""
        if c in ("", "|"):
            found.append(max(runs, key=len))
            runs = []
    return [folded(text) for text in found] if min(map(len, found)) >= SHORTEST else []


class RuleIndex:
    """Ordered regex rules, found by the text that their matches must hold, so that a text only meets rules that can match.

    Each required text is filed under the one of its three-letter pieces that the
    fewest rules have.  Patterns are compiled when they are first searched.
    """

    def __init__(self, rules: Sequence[tuple[int, str]]):
        self.rules = [(int(key), pattern, required_texts(pattern)) for key, pattern in rules]
        pieces = Counter(piece for _, _, texts in self.rules for text in texts for piece in _pieces(text))
        self.always = [k for k, (_, _, texts) in enumerate(self.rules) if not texts]
        self.filed = defaultdict(list)
        for k, (_, _, texts) in enumerate(self.rules):
            for text in texts:
                self.filed[min(_pieces(text), key=lambda piece: (pieces[piece], piece))].append(k)
        self.compiled = {}

    def candidates(self, text: str) -> list[int]:
        """The places of the rules that can match a text, in order."""
        text = folded(text)
        near = {k for piece in _pieces(text) if piece in self.filed for k in self.filed[piece]}
        return sorted([*self.always, *(k for k in near if any(t in text for t in self.rules[k][2]))])

    def first(self, text: str) -> int | None:
        """The key of the first rule whose pattern is found in a text."""
        for k in self.candidates(text):
            key, pattern, _ = self.rules[k]
            if k not in self.compiled:
                self.compiled[k] = re.compile(pattern)
            if self.compiled[k].search(text):
                return key
        return None


def _pieces(text: str) -> set[str]:
    return {text[k : k + SHORTEST] for k in range(len(text) - SHORTEST + 1)}


def first_match(haystack: Column, rules: Sequence[tuple[int, str]]) -> Column:
    """The key of the first rule, in the given order, whose pattern is found in the haystack.

    ``rules`` is an ordered list of ``(key, pattern)``.  Matching is an
    unanchored search over the whole text; NULL or empty text matches nothing.
    Within an Arrow batch each distinct text is searched once.
    """
    index = RuleIndex(rules)

    @F.pandas_udf(T.LongType())
    def _first(texts: pd.Series) -> pd.Series:
        found = {text: index.first(text) if text else None for text in pd.unique(texts.dropna())}
        return texts.map(found).astype("Int64")

    return _first(haystack)
