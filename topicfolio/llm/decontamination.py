"""Find passages of benchmark items in documents.

An item is cut into windows of ten consecutive words (a shorter item is one
window), and a window into shingles of three words.  A document can only hold a
window if it holds the window's rarest shingle, so only those are joined; the
position of the shingle gives where the window would start, and the window
counts if all of its shingles follow there.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.session import stored

WINDOW = 10
SHINGLE = 3
#: ASCII characters outside words; every other character belongs to a word.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shingles that documents are filtered by before they are joined; beyond that, so many buckets of them.
FILTER_VALUES = 1 << 14


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for NULL."""
    found = F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), BREAK)
    first = F.when(F.get(found, F.lit(0)) == "", 2).otherwise(1)
    last = F.when(F.element_at(found, -1) == "", 1).otherwise(0)
    return F.slice(found, first, F.greatest(F.size(found) - last - first + 1, F.lit(0)))


def _with_shingles(df: DataFrame) -> DataFrame:
    """Add ``s1``, ``s2`` and ``s3``: hashes of all runs of one, two and three of ``words``."""
    df = df.withColumn("s1", F.transform("words", lambda word: F.xxhash64(word)))
    for width in range(2, SHINGLE + 1):
        joined = F.zip_with(f"s{width - 1}", F.slice("s1", width, F.size("s1")), lambda a, b: F.xxhash64(a, b))
        df = df.withColumn(f"s{width}", F.slice(joined, 1, F.greatest(F.size("s1") - (width - 1), F.lit(0))))
    return df


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Rows (item, window, n_words, offset, shingle): the shingles of all windows of all items."""
    df = items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    df = df.where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    df = df.select("item", F.explode(starts).alias("at"), "words")
    df = _with_shingles(df.select("item", F.slice("words", F.col("at") + 1, WINDOW).alias("words")))
    own = F.when(F.size("words") == 1, F.col("s1")).when(F.size("words") == 2, F.col("s2")).otherwise(F.col("s3"))
    df = df.select("item", F.xxhash64("words").alias("window"), F.size("words").alias("n_words"), own.alias("own"))
    return df.distinct().select("item", "window", "n_words", F.posexplode("own").alias("offset", "shingle"))


def text_print() -> list[Column]:
    """128 bits that stand for the text; equal texts are searched once."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("print_a"), F.xxhash64(F.lit(1), text).alias("print_b")]


PRINT = ["print_a", "print_b"]


def _shared_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``docs`` without the text, with ``n_words`` and ``found``, the places of shingles that items may have."""
    wanted = windows.select("shingle", F.least("n_words", F.lit(SHINGLE)).alias("width")).distinct()
    few = wanted.limit(FILTER_VALUES + 1).count() <= FILTER_VALUES

    def value(shingle: str) -> str:
        return shingle if few else f"pmod({shingle}, {FILTER_VALUES})"

    df = _with_shingles(docs.withColumn("words", words_of(F.col("text"))))
    found = []
    for row in wanted.groupBy("width").agg(F.collect_set(F.expr(value("shingle"))).alias("values")).collect():
        values = ", ".join(f"{v}L" for v in row["values"])
        found.append(F.expr(
            f"filter(transform(s{row['width']}, (s, k) -> if({value('s')} in ({values}), struct(k as at, s as shingle), null)),"
            " x -> x is not null)"
        ))
    none = F.array().cast("array<struct<at:int,shingle:bigint>>")
    df = df.select("*", F.size("words").cast("long").alias("n_words"), F.concat(none, *found).alias("found"))
    return df.drop("words", "text", "s1", "s2", "s3")


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (print, item, start, end): where windows of items occur in the texts."""
    places = texts.select(*PRINT, "n_words", F.explode("found").alias("x")).select(*PRINT, "n_words", "x.*")
    counts = places.groupBy("shingle").agg(F.count("*").alias("places"))
    sizes = windows.select("window", "n_words", "offset", "shingle").distinct()
    ranked = sizes.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "shingle", "offset")).alias("rarest"),
        F.first("n_words").alias("length"), F.count("*").alias("shingles"),
    ).where("rarest.places > 0")
    prefix = stored(ranked.select("window", "length", "shingles", "rarest.shingle", "rarest.offset"), "rarest-shingles")
    starts = places.join(prefix, "shingle").withColumn("start", F.col("at") - F.col("offset"))
    starts = starts.where("start >= 0 and start + length <= n_words").select(*PRINT, "window", "length", "shingles", "start")
    expected = starts.join(sizes.select("window", "offset", "shingle"), "window").withColumn("at", F.col("start") + F.col("offset"))
    whole = expected.join(places.drop("n_words"), [*PRINT, "at", "shingle"]).groupBy(*PRINT, "window", "length", "shingles", "start")
    whole = whole.count().where("count = shingles")
    items = windows.select("window", "item").distinct()
    return whole.join(items, "window").select(*PRINT, "item", "start", (F.col("start") + F.col("length")).alias("end"))


def _found_in_texts(marked: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (print, n_hit, n_items, items) of the texts that hold a window."""
    texts = marked.where(F.size("found") > 0).groupBy(*PRINT).agg(
        F.first("n_words").alias("n_words"), F.first("found").alias("found"))
    found = stored(_occurrences(stored(texts, "texts-with-shingles"), windows), "benchmark-passages")
    before = Window.partitionBy(*PRINT).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.select(*PRINT, "start", "end").distinct()
    spans = spans.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    new = F.greatest(F.col("end") - F.greatest("start", "covered"), F.lit(0))
    hits = spans.groupBy(*PRINT).agg(F.sum(new).alias("n_hit"))
    items = found.groupBy(*PRINT).agg(F.array_sort(F.collect_set("item")).alias("items"))
    return hits.join(items, PRINT)


def benchmark_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside occurrences of item windows, and ``items``
    holds the sorted ids, as text, of the items found.  NULL and empty texts have
    no words; repeated rows get the same values; an item without an id counts for
    ``n_hit`` only; without items nothing is found.
    """
    windows = stored(item_windows(items), "item-windows")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select("key", "text", *text_print())
    marked = stored(_shared_shingles(rows, windows), "marked-documents")
    joined = marked.drop("found").join(_found_in_texts(marked, windows), PRINT, "left")
    none = F.array().cast("array<string>")
    return joined.select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.coalesce("items", none).alias("items"))


def without_benchmarks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose texts no window of an item occurs."""
    windows = stored(item_windows(items), "item-windows")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    marked = _shared_shingles(rows.select("text").select("text", *text_print()), windows)
    found = stored(_found_in_texts(stored(marked, "marked-documents"), windows).select(*PRINT), "texts-with-passages")
    return rows.select("row", *text_print()).join(found, PRINT, "left_anti").select("row.*")
