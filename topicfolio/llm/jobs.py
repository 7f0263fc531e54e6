"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio.llm import (
    decontamination, flat_tokens, importance, jaccard_join, lexical_search, licences, line_dedup, packing, phrase_graph,
    quality_rules, toxicity, url_filter, web_archive,
)
from topicfolio.llm.tasks import sent_if_small
from topicfolio.session import fresh_dir, stored
from topicfolio.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out(key: str) -> Column:
    """Whether a document belongs to the fifth whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), width=3, similarity=Fraction(9, 10))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    judged = quality_rules.judged(_table(spark, data_dir, "documents"))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    found = decontamination.benchmark_overlap(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents from a model that never saw the held-out fifth of the labels."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id"))
    model = toxicity.train(*toxicity.labelled_sample(docs, labels))
    scored = toxicity.with_scores(docs.select("doc_id", "text"), model)
    return scored.select(
        "row.doc_id", _held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences, with a checksum of its token ids."""
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.packed(_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


#: Verdicts fixed by hand: a host with its subdomains, and the start of the path.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be crawled, by rule or by what its URL looks like."""
    model = url_filter.train(url_filter.example_urls(spark))
    found = url_filter.judged(_table(spark, data_dir, "pages"), model, URL_RULES)
    return found.select("row.page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back, and describe each page's record."""
    folder = fresh_dir(spark, "web-archives")
    records = web_archive.read_records(web_archive.write_archives(_table(spark, data_dir, "pages"), folder), folder)
    whole = F.col("type") == "response"
    return records.select(
        F.col("key").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("n_bytes")).alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to",
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to flat token files, and count each one's tokens from the files alone."""
    tokenizer, separator = tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 49407
    folder = fresh_dir(spark, "token-files")
    places = flat_tokens.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer, separator)
    counts = flat_tokens.count_tokens(places.select("path"), folder, separator)
    return places.join(counts, ["path", "place"]).select(F.col("key").alias("doc_id"), "n_tokens")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families of the notices in each document."""
    return licences.licence_notices(_table(spark, data_dir, "documents"), licences.templates(spark))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those like the texts labelled as good more often."""
    docs = _table(spark, data_dir, "documents")
    good = stored(_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct(), "good-documents")
    return importance.resampled(docs, docs.join(sent_if_small(good), "doc_id", "left_semi"), share=0.1)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most remarkably often."""
    docs = _table(spark, data_dir, "documents").withColumn("lang", F.coalesce("lang", F.lit("und")))
    return phrase_graph.collocations(docs, group="lang", least=10, most=2000)


def searched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), most=50)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to later documents, and a checksum of what stays."""
    found = line_dedup.without_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
