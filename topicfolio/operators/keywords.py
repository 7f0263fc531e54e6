"""Keyword tagging: works tagged with taxonomy topics by include and exclude keywords.

A work's text is the labels of its usable concepts (current version).  Text
and keywords are lower-cased and cut into words at every character that is
not a letter or digit.  A keyword matches when its words occur consecutively
in one label; a keyword ending in ``*`` matches any word that starts with it
(on its last word).  A work is tagged with a topic when at least one of the
topic's include keywords matches and none of its exclude keywords does.

Matching is a pair of equi-joins - on whole word sequences and on word
prefixes - so no work is compared with every keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicfolio.operators.records import work_concepts
from topicfolio.session import stored

_SPLIT = r"[^\p{L}\p{N}]+"


def words_of(c):
    """The words of a text in lower case: runs of letters and digits."""
    return F.filter(F.split(F.lower(c), _SPLIT), lambda w: w != F.lit(""))


def keyword_table(nodes: DataFrame) -> DataFrame:
    """One row per (topic, kind, keyword): kind is include or exclude; ``is_prefix`` for ``word*``."""
    def side(col, kind):
        return nodes.select("id", F.lit(kind).alias("kind"), F.explode(F.col(col)).alias("raw"))

    kws = side("include_keywords", "include").unionByName(side("exclude_keywords", "exclude"))
    kws = kws.where(F.col("raw").isNotNull()).withColumn("is_prefix", F.trim(F.col("raw")).endswith("*"))
    kws = kws.withColumn("words", words_of(F.regexp_replace(F.col("raw"), r"\*\s*$", "")))
    return kws.where(F.size("words") > 0).select(
        F.col("id").alias("topic_id"), "kind", "raw", "is_prefix", F.array_join("words", " ").alias("key"),
        F.size("words").alias("n_words"),
    ).distinct()


def label_grams(concepts: DataFrame, max_words: int) -> DataFrame:
    """Every run of 1..max_words consecutive words of each label, as (work_id, n_words, gram).

    The runs are built inside the label's word array and exploded once, so
    no output row carries the whole array.
    """
    words = concepts.select("work_id", words_of(F.col("concept_label")).alias("w")).where(F.size("w") > 0)
    runs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("w")),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(max_words), F.size("w") - i + 1)),
            lambda n: F.struct(n.alias("n_words"), F.array_join(F.slice("w", i, n), " ").alias("gram")),
        ),
    ))
    return words.select("work_id", F.explode(runs).alias("g")).select("work_id", "g.n_words", "g.gram")


def keyword_hits(grams: DataFrame, kws: DataFrame, prefix_lengths: list[int] | None = None) -> DataFrame:
    """(work_id, topic_id, kind, raw) for every keyword matching some label of the work.

    ``prefix_lengths`` are the distinct lengths of the prefix keywords (a
    few dozen at most); only prefixes of those lengths are generated.
    """
    exact = grams.join(kws.where(~F.col("is_prefix")), (grams["gram"] == kws["key"])
                       & (grams["n_words"] == kws["n_words"]))
    if prefix_lengths is None:
        prefix_lengths = [r[0] for r in kws.where(F.col("is_prefix")).select(F.length("key")).distinct().collect()]
    lengths = F.array(*[F.lit(int(n)) for n in sorted(prefix_lengths)]) if prefix_lengths else F.array().cast(
        "array<int>")
    # A prefix keyword of k characters matches a gram whose first k characters equal it,
    # with the same number of words.
    heads = F.transform(F.filter(lengths, lambda k: k <= F.length("gram")), lambda k: F.substring("gram", 1, k))
    prefixes = grams.select("work_id", "n_words", F.explode(heads).alias("head")).distinct()
    by_prefix = prefixes.join(kws.where(F.col("is_prefix")), (prefixes["head"] == kws["key"])
                              & (prefixes["n_words"] == kws["n_words"]))
    cols = ["work_id", "topic_id", "kind", "raw"]
    return exact.select(*cols).unionByName(by_prefix.select(*cols)).distinct()


def keyword_tags(current: DataFrame, nodes: DataFrame, max_words: int | None = None) -> DataFrame:
    """One row per (work, topic) tagged: topic label and level, and the include keywords that matched."""
    kws = keyword_table(nodes)
    if max_words is None:
        max_words = kws.agg(F.max("n_words")).first()[0] or 1
    # Works share labels, so each distinct label is matched once and its hits go to all of its works.
    concepts = stored(work_concepts(current).select("work_id", "concept_label").distinct(), "work-labels")
    labels = concepts.select(F.col("concept_label").alias("work_id"), "concept_label").distinct()
    hits = keyword_hits(label_grams(labels, max_words), kws).withColumnRenamed("work_id", "concept_label")
    hits = concepts.join(hits, "concept_label").drop("concept_label").distinct()
    return tags_of_hits(hits, nodes)


def tags_of_hits(hits: DataFrame, nodes: DataFrame) -> DataFrame:
    """The topics of each work from its keyword hits: at least one included keyword, and none that is excluded."""
    inc = hits.where(F.col("kind") == "include").groupBy("work_id", "topic_id").agg(
        F.array_sort(F.collect_set("raw")).alias("keywords")
    )
    exc = hits.where(F.col("kind") == "exclude").select("work_id", "topic_id").distinct()
    labels = nodes.select(F.col("id").alias("topic_id"), F.col("label").alias("topic_label"),
                          F.col("level").alias("topic_level"))
    return inc.join(exc, ["work_id", "topic_id"], "left_anti").join(labels, "topic_id", "left").select(
        "work_id", "topic_id", "topic_label", "topic_level", "keywords"
    )
