"""Runs a Python function over the rows of a DataFrame, a bounded number at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows, and bytes beyond which no further row is added.
ROWS, BYTES = 256, 1 << 22


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def bounded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of at most ``ROWS`` rows and about ``BYTES`` bytes; a longer row is a part of its own."""
    sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy()
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = min(start + ROWS, max(start + 1, int(np.searchsorted(ends, before + BYTES, "right"))))
        yield batch.slice(start, end - start)
        start = end


def map_batches(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Map the columns of ``df`` to those of ``schema``.

    ``make()`` runs once in each task and returns the function to apply. That
    function takes one list for each input column and returns one list or array
    for each output column; it sees the rows that ``bounded`` puts together.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in bounded(batch):
                made = apply(*(part.column(i).to_pylist() for i in range(part.num_columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type=field.type) for column, field in zip(made, arrow)], schema=arrow
                )

    return df.mapInArrow(run, schema)
