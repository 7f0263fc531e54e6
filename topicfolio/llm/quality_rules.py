"""Quality rules for texts, run as a cascade: the rule that rejects most for its cost comes first.

Everything is built from DataFrame functions.  A word is a longest run of
characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicfolio.session import stored

SPACES = " \t\n\x0b\f\r"
BREAK = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
#: Words that a repeated window has.
WINDOW = 8
MIN_WORDS = 20
#: Rows from which a rule's cost and the share that it rejects are estimated.
SAMPLE_ROWS = 2000


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BREAK)).otherwise(F.array().cast("array<string>"))


def rules(text: Column, n_words: Column | None = None, n_symbols: Column | None = None) -> dict[str, Column]:
    """By name, when a rule rejects a text; every condition is false for NULL.

    Counts that are at hand already can be given, so they aren't made twice.
    """
    n_words = F.size(words_of(text)) if n_words is None else n_words
    n_symbols = F.regexp_count(text, F.lit(SYMBOLS)) if n_symbols is None else n_symbols
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    lines = _lines(text)
    found = {
        "symbols": n_symbols * 100 > n_words * 40,
        "capitals": (F.length(text) >= 200) & (capitals * 3 > F.length(text)),
        "few letters": letters * 2 < F.length(text),
        "long words": F.length(text) > n_words * 16,
        "repeated lines": (F.size(lines) >= 4) & (F.size(F.array_distinct(lines)) * 2 < F.size(lines)),
    }
    return {name: F.coalesce(rejects, F.lit(False)) for name, rejects in found.items()}


def _lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def cascade_order(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, by rejected rows per second on a sample of ``docs``.

    Only the order depends on the sample, so the verdicts never do.
    """
    total = docs.count()
    part = docs.select(F.col(text).alias("text"))
    if total > sample_rows:
        part = part.sample(sample_rows / total, seed=1)
    part = stored(part, "rule-sample")
    gain = {}
    for name, rejects in rules(F.col("text")).items():
        query = part.agg(F.count_if(rejects))
        query.first()  # the first run also compiles the condition
        began = time.perf_counter()
        rejected = query.first()[0]
        gain[name] = (rejected + 1) / (time.perf_counter() - began)
    return sorted(gain, key=gain.get, reverse=True)


def cascade(checks: dict[str, Column], order: list[str]) -> Column:
    """Whether no rule rejects the text; later rules aren't evaluated once one has."""
    return reduce(lambda later, name: F.when(checks[name], False).otherwise(later), reversed(order), F.lit(True))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``row``, with the counts that the base rules need.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words that lie in a run of eight words found at least
    twice in the text.  A NULL text counts as empty.
    """
    df = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    df = df.withColumn("words", words_of(F.col("text")))
    df = df.select(
        "row", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _lines(F.col("text")).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("runs"),
    )
    df = df.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    for width in (1, 2, 4):  # a run's hash joins those of its two halves
        halves = F.zip_with("runs", F.slice("runs", width + 1, F.size("runs")), lambda a, b: F.xxhash64(a, b))
        df = df.withColumn("runs", halves)
    df = df.withColumn("runs", F.slice("runs", 1, F.greatest(F.size("runs") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.array_sort(F.transform("runs", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    df = df.withColumn("placed", F.when(repeats, placed)).drop("runs")
    twice = F.filter("placed", lambda x, k: (x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]))
    df = df.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["k"]))).drop("placed")
    covered = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, k: F.struct(
            (so_far["n"] + k + WINDOW - F.greatest(k, so_far["end"])).alias("n"), (k + WINDOW).alias("end")
        ),
        lambda x: x["n"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def base_failed() -> Column:
    """Too short, or over 30 % of the words in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` with the counts of :func:`with_measures`, ``base_failed`` and ``kept``.

    ``kept`` is false if a base rule or a rule of the cascade rejects the text.
    Repeated rows are judged alike; an empty table gives an empty one.
    """
    order = cascade_order(docs, text)
    df = with_measures(docs, text).withColumn("base_failed", base_failed())
    return df.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(
        cascade(rules(F.col("text"), F.col("n_words"), F.col("n_symbols")), order)
    )).drop("text")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that every quality rule accepts."""
    # Observing the counts also keeps the optimizer from copying all measures into the filter, many times over.
    found = judged(docs, text).select("row", "kept")
    found = found.observe("quality rules", F.count("*").alias("judged"), F.count_if("kept").alias("kept"))
    return found.where("kept").select("row.*")
