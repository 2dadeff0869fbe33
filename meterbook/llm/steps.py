"""Intermediate operator results, materialized to shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from meterbook.llm.text import total
from meterbook.scratch import materialize, outcome

# A step is broadcast only if it is within both thresholds.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 24 << 20

_WRITE_CONF = {
    # Without cleanup, shuffle files accumulate across steps until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: several copies of each text batch are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class Step:
    """A materialized DataFrame with its row `count`, uncompressed `size` and other metrics."""

    rows: DataFrame
    count: int
    size: int
    figures: Mapping[str, float | None] = field(default_factory=dict)

    def __add__(self, other: "Step") -> "Step":
        return Step(
            self.rows.union(other.rows),
            self.count + other.count,
            self.size + other.size,
        )

    @property
    def lookup(self) -> DataFrame:
        """The rows as the lookup side of a join, with a broadcast hint if they are small enough."""
        can_broadcast = self.count <= BROADCAST_ROWS and self.size <= BROADCAST_BYTES
        return F.broadcast(self.rows) if can_broadcast else self.rows


def write(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into `spark.checkpoint.dir`, and free the shuffles that led to them."""
    with _override_conf(rows.sparkSession, _WRITE_CONF):
        return materialize(rows, compression="zstd")


def save(rows: DataFrame, **aggregates: Column) -> Step:
    """Materialize `rows`, collecting the row count, size and `aggregates` into `Step.figures`."""
    columns = (F.col(f"`{name.replace('`', '``')}`") for name in rows.columns)
    size = F.sum(
        sum(
            _estimate_bytes(column, f.dataType)
            for column, f in zip(columns, rows.schema)
        )
    )
    aggregates |= {"count": F.count("*"), "size": size}
    metric_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    observation = Observation()
    saved_df = write(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return Step(saved_df, metrics["count"], metrics["size"] or 0, metrics)


def final_step(compute: Callable[..., DataFrame]) -> Callable[..., Step]:
    """Decorate a function to `save` its result and then delete its intermediate steps."""
    return outcome(compute, save)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size. File size is a poor proxy because of compression."""
    if isinstance(dtype, StructType):
        data_bytes = sum(_estimate_bytes(value[f.name], f.dataType) for f in dtype)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        data_bytes = 8 * F.array_size(value).cast("bigint")
    elif isinstance(dtype, ArrayType):
        data_bytes = total(
            F.transform(value, lambda x: _estimate_bytes(x, dtype.elementType))
        )
    elif isinstance(dtype, StringType | BinaryType):
        data_bytes = F.octet_length(value).cast("bigint")
    else:
        return F.lit(8)
    return 8 + F.coalesce(data_bytes, F.lit(0))
