"""Shared steps of jobs that run Arrow functions on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicfolio.session import ship_package

#: Rows up to which a table of a few numbers a row is sent to all executors (about 100 MB).
SENT_ROWS = 2_000_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table of numbers for a broadcast join if its row count allows; else it is joined by shuffle."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def map_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for functions that need this package on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def group_bounds(batch: pa.RecordBatch, keys: int) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last row of each run of rows with equal values in the first ``keys`` columns."""
    new = np.zeros(max(batch.num_rows - 1, 0), bool)
    for k in range(keys):
        values = np.asarray(batch.column(k))
        new |= values[1:] != values[:-1]
    cuts = np.flatnonzero(new) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [batch.num_rows]))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that no run of equal keys is spread over two batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.concat_batches([*rest, batch])
        last = int(group_bounds(batch, keys)[0][-1])
        if last:
            yield batch.slice(0, last)
        rest = [batch.slice(last)]
    yield from rest
