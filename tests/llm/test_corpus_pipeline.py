"""The corpus pipeline keeps little of the corpus in memory at a time."""

import pyarrow as pa

import corpus_pipeline


def test_python_gets_few_documents_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, None)], "doc_id long, text string")
    try:
        assert corpus_pipeline.one_of_near_copies(spark, docs, "").count() == 2
        sizes = spark.range(5000).coalesce(1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["rows"]) for b in batches), "rows long")
        assert max(r.rows for r in sizes.collect()) <= 500
    finally:
        spark.conf.set(key, before)
