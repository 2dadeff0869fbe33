"""Utilities for applying Python functions to size-bounded Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

CHUNK_BYTES = 1 << 20

Columns = dict[str, pa.Array | np.ndarray | list]
Value = TypeVar("Value")


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to batches holding about `size` bytes of `column`, and return its output columns.

    Invalid UTF-8 in `column` is converted to the Unicode replacement character first.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column, size):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.withColumn(column, F.make_valid_utf8(column)).mapInArrow(
        process_batches, schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of at most `size` bytes of text plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def broadcast(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a `value` of bounded size, and return a getter that unpickles it once per worker.

    A plain broadcast pickles the value's class by reference, so executors would need this package.
    """
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Value:
        if "value" not in broadcast_var.value:
            broadcast_var.value["value"] = cloudpickle.loads(
                broadcast_var.value["pickled"]
            )
        return broadcast_var.value["value"]

    return get_value
