"""Curated topics of works, found by keywords in titles and abstracts.

Long texts are searched for all keywords at once.  The distinct words of the
texts are counted first, and each keyword's parts are looked up among them, so a
part such as ``robot*`` stands for the words that begin with it.  A text is then
joined with a keyword only where the keyword's rarest part occurs, and the
neighbouring words decide whether the rest is there too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicfolio.operators.keywords import keyword_table, tags_of_hits, words_of
from topicfolio.session import stored


def text_words(texts: DataFrame) -> DataFrame:
    """One row per title and abstract with words: ``work_id``, ``part`` and its ``words`` in order."""
    parts = F.array(*[F.struct(F.lit(name).alias("part"), words_of(F.col(name)).alias("words")) for name in ("title", "abstract")])
    return texts.select("work_id", F.inline(parts)).where(F.size("words") > 0)


def keyword_parts(keywords: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rows (keyword, at, word, works): the words of the texts that can stand at each place of a keyword."""
    last = F.col("is_prefix") & (F.col("at") == F.col("n_words") - 1)
    parts = keywords.select("keyword", "is_prefix", "n_words", F.posexplode(F.split("key", " ")).alias("at", "part"))
    parts = stored(parts.select("keyword", "at", "part", last.alias("open")), "keyword-parts")
    exact = parts.where("not open").join(vocabulary, F.col("part") == F.col("word"))
    lengths = [row[0] for row in parts.where("open").select(F.length("part")).distinct().collect()]  # a few dozen at most
    heads = F.array(*[F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in lengths]).cast("array<string>")
    heads = vocabulary.select("word", "works", F.explode(heads).alias("head"))
    begun = parts.where("open").join(heads, F.col("part") == F.col("head"))
    columns = ["keyword", "at", "word", "works"]
    return exact.select(*columns).unionByName(begun.select(*columns))


def rarest_parts(parts: DataFrame) -> DataFrame:
    """Rows (keyword, at, word) for the one place of each keyword whose words occur least."""
    places = parts.groupBy("keyword", "at").agg(F.sum("works").alias("works"))
    rarest = places.groupBy("keyword").agg(F.min_by("at", F.struct("works", "at")).alias("at"))
    return parts.join(rarest, ["keyword", "at"]).select("keyword", "at", "word")


def keyword_hits(words: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct rows (work_id, topic_id, kind, raw) for the keywords that occur in a title or an abstract.

    ``words`` comes from :func:`text_words`, ``keywords`` from :func:`keyword_table`.
    """
    phrases = keywords.select("key", "is_prefix", "n_words").distinct()
    phrases = stored(phrases.withColumn("keyword", F.monotonically_increasing_id()), "search-phrases")
    places = words.select("work_id", "part", F.posexplode("words").alias("place", "word"))
    vocabulary = stored(places.groupBy("word").agg(F.count("*").alias("works")), "text-vocabulary")
    anchors = stored(rarest_parts(keyword_parts(phrases, vocabulary)), "rarest-parts")
    starts = places.join(anchors, "word").join(phrases, "keyword")
    starts = starts.select("work_id", "part", (F.col("place") - F.col("at")).alias("start"), "key", "is_prefix", "n_words")
    starts = stored(starts.where("start >= 0").distinct(), "keyword-places")
    found = starts.where("n_words = 1")  # the rarest part was the whole keyword
    longer = starts.where("n_words > 1").join(words, ["work_id", "part"])
    there = F.array_join(F.slice("words", F.col("start") + 1, F.col("n_words")), " ")
    longer = longer.where((F.size("words") >= F.col("start") + F.col("n_words"))
                          & F.when(F.col("is_prefix"), there.startswith(F.col("key"))).otherwise(there == F.col("key")))
    columns = ["work_id", "key", "is_prefix"]
    hits = found.select(*columns).unionByName(longer.select(*columns)).distinct()
    return hits.join(keywords, ["key", "is_prefix"]).select("work_id", "topic_id", "kind", "raw").distinct()


def text_topics(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per work and topic: a keyword of the topic occurs in its title or abstract, and no excluded one does.

    ``texts`` has ``work_id``, ``title`` and ``abstract``; a keyword never spans both.
    Keywords follow the rules of :mod:`topicfolio.operators.keywords`.
    """
    keywords = stored(keyword_table(nodes), "keywords")
    return tags_of_hits(keyword_hits(stored(text_words(texts), "text-words"), keywords), nodes)
