"""Approximate statistics for cases where exact computation is too expensive or too slow.

These estimates avoid shuffling raw rows: tasks exchange only bounded-size sketches or counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.columns import quoted
from lotline.functions.numbers import ratio
from lotline.operators.joins import lookup_join
from lotline.operators.numbering import get_relative_file_paths
from lotline.operators.partitions import limit_partitions
from lotline.quality.suite import Check, evaluate

# 2^14 registers make a sketch of at most 16 KiB with a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them to support any type and empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``non_null_count`` and its ``distinct_estimate``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted(name)).alias("non_null_count"),
            F.hll_sketch_estimate(distinct_sketch(quoted(name))).alias(
                "distinct_estimate"
            ),
        )
        for name in df.columns
    ]
    return (
        limit_partitions(df)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's exact non-null ``count`` and the named quantiles, accurate to within ``rank_error``."""
    estimates = F.percentile_approx(
        value_column, list(quantiles.values()), round(1 / rank_error)
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        limit_partitions(df)
        .groupBy(*keys)
        .agg(F.count(value_column).alias("count"), *quantile_columns)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values that occur in more than ``min_share`` of all rows, as strings, with their exact ``count``.

    The first pass uses ``1 / min_share`` counters per column to find a superset of the frequent values (Karp,
    Shenker and Papadimitriou, 2003). The second pass counts only those candidates.
    """

    def unpivot_columns(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot([], list(columns), "column_name", "value")

    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    freq_items_df = unpivot_columns(
        limit_partitions(strings_df).freqItems(list(columns), min_share).toDF(*columns)
    )
    candidates_df = freq_items_df.withColumn("value", F.explode("value"))
    return (
        lookup_join(
            unpivot_columns(strings_df),
            candidates_df,
            ["column_name", "value"],
            "left_semi",
        )
        .groupBy("column_name", "value")
        .count()
        .filter(F.col("count") > min_share * df.agg(F.count("*")).scalar())
    )


def daily_sketches(df: DataFrame, day: Column, value_column: str) -> DataFrame:
    """Return one row per ``day`` with its row count (``rows``) and a ``sketch`` of its distinct values."""
    by_day = limit_partitions(df).groupBy(day.alias("day"))
    return by_day.agg(
        F.count("*").alias("rows"), distinct_sketch(F.col(value_column)).alias("sketch")
    )


def merge_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches and row counts for the same day, e.g. to incorporate late-arriving data."""
    return sketches_df.groupBy("day").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_rolling_distinct(
    sketches_df: DataFrame, window_days: Mapping[str, int | None]
) -> DataFrame:
    """Estimate distinct counts over the named trailing windows ending on each day; ``None`` means unbounded."""
    # There is only one row per calendar day, so an unpartitioned window is safe.
    day_window = Window.orderBy(F.unix_date("day"))

    def estimate(days: int | None) -> Column:
        window = day_window.rangeBetween(
            Window.unboundedPreceding if days is None else 1 - days, 0
        )
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return sketches_df.select(
        "day",
        "rows",
        *(estimate(days).alias(name) for name, days in window_days.items())
    )


def sample_rows(scan_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Deterministically sample a Parquet scan, keeping each row with probability ``fraction``.

    Sampling hashes the row's index in its file and the file's path relative to the table. Duplicate rows are
    therefore sampled independently, and the sample does not depend on the table's location or task splits.
    """
    row_hash = F.xxhash64(
        get_relative_file_paths(scan_df)[1], F.col("_metadata.row_index"), F.lit(seed)
    )
    return scan_df.filter(F.pmod(row_hash, F.lit(2**40)) < round(fraction * 2**40))


def estimate_failure_shares(
    scan_df: DataFrame, checks: Sequence[Check], fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the failure rates of row-level checks from a deterministic sample of a Parquet scan."""
    return evaluate(sample_rows(scan_df, fraction, seed), checks).select(
        "check_name",
        "column_name",
        scan_df.agg(F.count("*")).scalar().alias("element_count"),
        F.col("element_count").alias("sample_rows"),
        F.col("unexpected_count").alias("sample_failures"),
        ratio("unexpected_count", "element_count").alias("failure_share"),
    )
