"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results that are read multiple times, or that must be stable across task retries, are written there as
Parquet. Unlike cached DataFrames, they survive the loss of the executors that computed them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lotline import settings, storage
from lotline.functions.columns import quoted

# Per-field and per-row overhead in bytes of Spark's row format and hash table, excluding variable-length data.
_FIELD_BYTES = 16
_ROW_BYTES = 32

# Folders allocated by this run. Only these may be deleted.
_owned_folders: set[str] = set()
_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_steps", default=None
)


class Stored(NamedTuple):
    """A materialized intermediate table with its row count and uncompressed size."""

    table: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table fits on a single node and can therefore be broadcast."""
        return self.bytes <= settings.broadcast_bytes(self.table.sparkSession)

    def reshaped(self, df: DataFrame) -> "Stored":
        """Reuse these size statistics for ``df``, which must be a view of the table and no larger than it."""
        return Stored(df, self.rows, self.bytes)


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lotline-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_local_temp_folder().name}"


def allocate_folder(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` and register it as owned by this run."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.add(path)
    return path


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a folder under the scratch root using :func:`allocate_folder`."""
    return allocate_folder(scratch_root(spark), prefix)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run got from :func:`allocate_folder`, or one of its partitions. Reject any other path."""
    parent, _, name = path.rpartition("/")
    if path not in _owned_folders and not (parent in _owned_folders and "=" in name):
        raise ValueError(f"{path} was not made by this run")
    hadoop_path, fs = storage.hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    _owned_folders.discard(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. DataFrames created in the block must not be used afterwards."""
    paths = []
    token = _intermediate_paths.set(paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in _owned_folders.intersection(paths):
            remove_own(spark, path)


def materialize(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed once and its lineage is truncated."""
    return _write_and_reload(
        df, _allocate_intermediate_folder(df.sparkSession), options
    )


def materialize_chain(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``stages`` in sequence, materializing each stage's output and keeping only the final result.

    Once a stage's output is written, its intermediate tables and the previous output are deleted. Shared storage
    therefore holds at most two stage outputs, regardless of the chain's length.
    """
    spark, previous_path = df.sparkSession, None
    for stage in stages:
        path = _allocate_intermediate_folder(spark)
        with temporary_steps(spark):
            df = _write_and_reload(stage(df), path)
        if previous_path:
            remove_own(spark, previous_path)
        previous_path = path
    return df


def materialize_with_stats(df: DataFrame) -> Stored:
    """Like :func:`materialize`, but also collect the row count and estimated size during the write."""
    row_bytes = _sum_bytes(
        [
            _ROW_BYTES,
            *(
                _estimate_value_bytes(quoted(field.name), field.dataType)
                for field in df.schema
            ),
        ]
    )
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(F.lit(row_bytes)).alias("bytes"),
        )
    )
    metrics = observation.get
    return Stored(materialized_df, metrics["rows"], metrics["bytes"] or 0)


def _allocate_intermediate_folder(spark: SparkSession) -> str:
    path = allocate_scratch_folder(spark, "step")
    if (paths := _intermediate_paths.get()) is not None:
        paths.append(path)
    return path


def _write_and_reload(
    df: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes. Return an ``int`` for fixed-width types, otherwise a ``Column``."""
    match data_type:
        case StringType() | BinaryType():
            return F.zeroifnull(F.octet_length(value)) + _FIELD_BYTES
        case StructType():
            return _sum_bytes(
                [
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ]
            )
        case MapType():
            return _estimate_value_bytes(F.to_json(value), StringType())
        case ArrayType(elementType=element_type):
            if isinstance(
                element_bytes := _estimate_value_bytes(value, element_type), int
            ):
                return F.zeroifnull(F.array_size(value)) * element_bytes
            return F.zeroifnull(
                F.aggregate(
                    value,
                    F.lit(0),
                    lambda acc, x: acc + _estimate_value_bytes(x, element_type),
                )
            )
    return _FIELD_BYTES


def _sum_bytes(sizes: list[Column | int]) -> Column | int:
    return sum(sorted(sizes, key=lambda size: isinstance(size, Column)))
