"""Helpers for materializing and caching reused intermediate results."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from meterbook.folders import Folder

Stored = TypeVar("Stored")

# Scratch folders created so far by the innermost active call wrapped with `outcome`.
_CREATED_FOLDERS: ContextVar[list[str]] = ContextVar("made")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`, where it outlives the loss of any executor."""
    context = spark.sparkContext
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if base_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = Folder(spark, base_dir).new_temporary(f"meterbook-{purpose}")
    _CREATED_FOLDERS.get([]).append(folder)
    return folder


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch folder as Parquet and read them back.

    This truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics, so
    that downstream joins broadcast the result exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def outcome(
    compute: Callable[..., DataFrame],
    store: Callable[[DataFrame], Stored] = materialize,
) -> Callable[..., Stored]:
    """Wrap `compute` to save its result with `store`, then delete the scratch folders it created.

    Other scratch folders are kept until the application ends.
    """

    @wraps(compute)
    def wrapper(*args, **kwargs) -> Stored:
        token = _CREATED_FOLDERS.set(created_folders := [])
        try:
            rows = compute(*args, **kwargs)
        finally:
            _CREATED_FOLDERS.reset(token)
        stored = store(rows)
        for folder in created_folders:
            Folder(rows.sparkSession, folder).delete_temporary()
        return stored

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
