"""Generate surrogate row IDs."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName
from lotline.operators.joins import lookup_join
from lotline.operators.ordered import Running, with_running_aggregates
from lotline.scratch import Stored, materialize
from lotline.tables import literal_table

# Number of low bits in a row ID reserved for the row's index within its file.
_POSITION_BITS = 40
# Broadcast overhead per file, excluding its name.
_BYTES_PER_FILE = 64


def get_relative_file_paths(scan_df: DataFrame) -> tuple[list[str], Column]:
    """Return the input paths and a per-row path column, relative to their common folder and stable if the table moves."""
    paths = [path.split("/") for path in scan_df.inputFiles()]
    depth = max(map(len, paths), default=1) - len(
        os.path.commonprefix([path[:-1] for path in paths])
    )
    return sorted({"/".join(path[-depth:]) for path in paths}), F.substring_index(
        "_metadata.file_path", "/", -depth
    )


def add_file_row_ids(scan_df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique positive ID to each row of a Parquet scan, derived from its file index and row index.

    The IDs are not consecutive. They need no shuffle or materialization and are deterministic for the same files.
    """
    files, file_path = get_relative_file_paths(scan_df)
    file_records = [
        {"_file": file, "_first_id": (i << _POSITION_BITS) + 1}
        for i, file in enumerate(files)
    ]
    size_bytes = sum(len(file) + _BYTES_PER_FILE for file in files)
    first_ids = Stored(
        literal_table(
            scan_df.sparkSession, file_records, "_file string, _first_id bigint"
        ),
        len(files),
        size_bytes,
    )
    indexed_df = scan_df.select(
        "*", file_path.alias("_file"), F.col("_metadata.row_index").alias("_position")
    )
    row_id = (F.col("_first_id") + F.col("_position")).alias(id_col)
    return (
        lookup_join(indexed_df, first_ids, "_file")
        .select(row_id, "*")
        .drop("_file", "_position", "_first_id")
    )


def number_scanned_rows(
    scan_df: DataFrame, max_rows: int, order: Sequence[str], id_col: str
) -> DataFrame:
    """Number rows like :func:`number_rows` without materializing, for a cheap scan of at most ``max_rows`` rows.

    The ``order`` columns must uniquely identify each row and be deterministic across reads.
    """
    counted_df = with_running_aggregates(
        Stored(scan_df, max_rows, 0), [], order, _before=Running(F.sum, F.lit(1))
    )
    return counted_df.select(
        (F.zeroifnull("_before") + 1).alias(id_col), *scan_df.columns
    )


def add_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique positive ID to each row without a shuffle. The IDs are not consecutive and differ between runs.

    The result is materialized so that all downstream tables see the same IDs, even after retries.
    """
    return materialize(
        df.select((F.monotonically_increasing_id() + 1).alias(id_col), "*")
    )


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], id_col: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively from ``start``, sorted by ``order``, like a global ``row_number``.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones. The
    input partition ID acts as a tiebreaker, so even large numbers of identical rows are spread across tasks.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
        .drop("_origin")
    )
    # One row per shuffle partition, regardless of table size.
    partition_stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    offsets_df = partition_stats_df.select(
        "_range", (preceding_rows - F.col("first") + start).alias("_shift")
    )
    return (
        sorted_df.join(F.broadcast(offsets_df), "_range")
        .select((F.col("_serial") + F.col("_shift")).alias(id_col), "*")
        .drop("_range", "_serial", "_shift")
    )
