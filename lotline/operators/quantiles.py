"""Exact quantiles per group.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts each
value first, then computes cumulative counts in bounded slices::

    compute_value_ranks(sales, ["city"], "price").groupBy("city").agg(median("price"), quantile("price", 0.9))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName, as_column
from lotline.operators.ordered import Running, with_running_aggregates


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its count (``rows``) and rank within the group.

    Nulls are counted but not ranked. The other functions in this module aggregate the result.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("rows"))
    rank_aggs = {
        "_below": Running(F.sum, non_null_count),
        "_ranked": Running(F.sum, non_null_count, "all"),
    }
    return with_running_aggregates(counts_df, keys, [value_col], **rank_aggs).fillna(
        {"_below": 0}
    )


def quantile(value: ColumnOrName, probability: float) -> Column:
    """Return an aggregate for the quantile as a double, linearly interpolated at position ``probability * (n - 1)``."""
    double_value = as_column(value).cast("double")
    position = (F.col("_ranked") - 1) * float(probability)
    lower = _value_at(double_value, F.floor(position))
    upper = _value_at(double_value, F.ceil(position))
    return lower + (upper - lower) * F.max(
        F.when(double_value.isNotNull(), position - F.floor(position))
    )


def median(value: ColumnOrName) -> Column:
    """Return an aggregate for the middle value, or the mean of the middle two. Decimals remain exact."""
    position = (F.col("_ranked") - 1) / 2
    return (
        _value_at(value, F.floor(position)) + _value_at(value, F.ceil(position))
    ) / 2


def _value_at(value: ColumnOrName, position: Column) -> Column:
    in_rank_range = (F.col("_below") <= position) & (
        position < F.col("_below") + F.col("rows")
    )
    return F.max(F.when(in_rank_range, as_column(value)))
