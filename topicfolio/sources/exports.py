"""Delimited-text sinks for the dashboard exports and the taxonomy seed.

Files are written with a header and RFC 4180 quoting (a quote inside a value
is doubled), so labels holding commas, quotes or newlines survive a
read-back.  Each export is a folder of part files written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header, RFC 4180 quoting, and no trimming: by default Spark's writer strips
# spaces around values, which would change padded labels.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# NULL is written as an empty field and '' as a quoted empty field ("").  Reading
# with a NUL character as the null marker keeps the two apart: an empty field
# still reads as NULL, while "" reads back as ''.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS)
        .option("multiLine", "true").option("nullValue", READ_NULL_MARKER)
        .csv(path)
    )


def write_counted(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` as delimited text and return its row count, observed during the write itself."""
    obs = Observation(f"rows_{name}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
    return int(obs.get["n"])


EXPORT_COUNTS = T.StructType([
    T.StructField("export_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each mart to ``<out_dir>/<name>`` and return (export_name, row_count) per export."""
    counts = [(name, write_counted(df, f"{out_dir.rstrip('/')}/{name}", name)) for name, df in marts.items()]
    return spark.createDataFrame(counts, EXPORT_COUNTS)
