"""Publication records in JSON text: saved service responses, or one record a line.

Text that can't be read is never dropped in silence.  Reading fails at it, or, if
a folder is named for it, sets it aside there unchanged and reports how much.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.schemas import WORK_RECORD
from topicfolio.session import stored

log = logging.getLogger(__name__)

PAGE = T.StructType([T.StructField("results", T.ArrayType(WORK_RECORD))])
_BROKEN = "_unreadable"


def parsed(texts: DataFrame, text: str, schema: T.StructType, rejects: str | None = None) -> DataFrame:
    """The columns of ``texts`` with ``parsed`` in place of ``text``, and whether it was ``unreadable``.

    Text is unreadable if it is NULL, blank, no JSON object, or has fields of other
    types than ``schema``; fields may be missing or NULL.  Without ``rejects`` the
    job fails at such text.  Otherwise ``parsed`` is NULL there, and the rows are
    written to ``rejects`` as they came, overwriting.
    """
    whole = T.StructType([*schema.fields, T.StructField(_BROKEN, T.StringType())])
    rest = [c for c in texts.columns if c != text]
    read = texts.select(*rest, text, F.from_json(text, whole, {"columnNameOfCorruptRecord": _BROKEN}).alias("parsed"))
    broken = F.col("parsed").isNull() | F.col(f"parsed.{_BROKEN}").isNotNull()
    value = F.struct(*[F.col(f"parsed.{f.name}") for f in schema.fields])
    if rejects is None:
        error = F.raise_error(F.concat(F.lit("unreadable text: "), F.coalesce(F.left(text, F.lit(200)), F.lit("NULL"))))
        return read.select(*rest, F.when(broken, error).otherwise(value).alias("parsed"), F.lit(False).alias("unreadable"))
    read = stored(read.select(*rest, F.when(~broken, value).alias("parsed"), broken.alias("unreadable"),
                              F.when(broken, F.col(text)).alias(text)), "parsed-texts")
    unreadable = read.where("unreadable")
    unreadable.select(*texts.columns).write.mode("overwrite").parquet(rejects)
    if count := unreadable.count():
        log.warning("%d unreadable texts set aside in %s", count, rejects)
    return read.drop(text)


def records_of(responses: DataFrame) -> DataFrame:
    """The records in parsed responses; a missing or NULL list has none."""
    return responses.select(F.explode("parsed.results").alias("record")).select("record.*")


def scan_work_records_json(spark: SparkSession, path: str, pages: bool = False, rejects: str | None = None) -> DataFrame:
    """Nested work records from JSON dumps; blank lines are skipped.

    With ``pages=False`` each line is one record; with ``pages=True`` each line is a
    saved service response whose ``results`` list holds the records.
    ``rejects`` takes unreadable lines, at which reading fails otherwise.
    """
    lines = parsed(spark.read.text(path).where(F.trim("value") != ""), "value", PAGE if pages else WORK_RECORD, rejects)
    if pages:
        return records_of(lines)
    return lines.where("not unreadable").select(F.inline(F.array("parsed")))
