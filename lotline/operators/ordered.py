"""Running aggregates and sliding windows over ordered groups of any size.

A window function sorts each group in a single task. This module splits oversized groups into contiguous
slices at sampled boundaries. The window runs per slice, and the small amount of state needed from other
slices (partial aggregates or boundary rows) is propagated separately. The boundaries affect only load
balancing, never the result. Tables without oversized groups use a regular window.

``order`` lists the ascending sort columns, which must uniquely identify each row within a group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline import settings
from lotline.functions.columns import ColumnOrName
from lotline.operators.joins import lookup_join
from lotline.operators.ranking import top_n_per_group
from lotline.scratch import Stored, materialize_with_stats

# Caps the sample size and the number of boundaries. More slices per task would not improve load balancing.
_MAX_SLICES_PER_TASK = 8
# Sampled rows between consecutive boundaries, and therefore also the minimum row count between them.
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Running:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over the preceding, following or all rows of a group."""

    function: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    span: Literal["earlier", "later", "all"] = "earlier"

    def over(
        self, keys: Sequence[str], order: Sequence[str], value: ColumnOrName
    ) -> Column:
        # Spark recomputes a shrinking frame for every row, so reverse the sort to aggregate following rows.
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.span == "later" else F.asc, order)
        )
        frame_end = Window.unboundedFollowing if self.span == "all" else -1
        return self.function(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merge(self, slice_value: Column, carry_value: Column) -> Column:
        if self.span == "all":
            return F.coalesce(carry_value, slice_value)
        if self.function is F.sum:
            return F.coalesce(slice_value + carry_value, slice_value, carry_value)
        return {F.min: F.least, F.max: F.greatest}[self.function](
            slice_value, carry_value
        )


def with_running_aggregates(
    df: DataFrame | Stored,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: Running,
) -> DataFrame:
    """Add one column per aggregate, null where there are no values to aggregate (e.g. before a group's first row).

    The input is materialized first unless it is already a ``Stored``.
    """
    sliced_df, split_groups_df = _slice_groups(df, keys, order)
    slice_keys = _slice_keys(keys, split_groups_df)
    result_df = sliced_df.withColumns(
        {
            name: agg.over(slice_keys, order, agg.value)
            for name, agg in aggregates.items()
        }
    )
    if split_groups_df is None:
        return result_df

    carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    carry_df = (
        split_groups_df.groupBy(*slice_keys)
        .agg(*(agg.function(agg.value).alias(name) for name, agg in carry_aggs.items()))
        .withColumns(
            {name: agg.over(keys, ["_slice"], name) for name, agg in carry_aggs.items()}
        )
    )
    return (
        lookup_join(result_df, carry_df, slice_keys, "left", match_nulls=True)
        .withColumns(
            {
                name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .drop("_slice", *carry_aggs)
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    start: int,
    end: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the non-null values from row offset ``start`` to ``end``; offset -1 is the previous row."""
    sliced_df, split_groups_df = _slice_groups(
        df, keys, order, max(_SAMPLES_PER_SLICE, -start, end)
    )
    window = (
        Window.partitionBy(*_slice_keys(keys, split_groups_df))
        .orderBy(*order)
        .rowsBetween(start, end)
    )
    neighbours = F.collect_list(value_col).over(window)
    if split_groups_df is None:
        return sliced_df.withColumn(output_col, neighbours)

    def copy_boundary_rows(
        sort_fn: Callable[[str], Column], count: int, slice_offset: int
    ) -> DataFrame:
        boundary_rows_df = top_n_per_group(
            split_groups_df,
            [*keys, "_slice"],
            [sort_fn(column) for column in order],
            count,
            "_lent",
        )
        return boundary_rows_df.withColumn("_slice", F.col("_slice") + slice_offset)

    overlap_df = copy_boundary_rows(F.desc, -start, 1).unionByName(
        copy_boundary_rows(F.asc, end, -1)
    )
    return (
        sliced_df.unionByName(overlap_df, allowMissingColumns=True)
        .withColumn(output_col, neighbours)
        .filter(F.col("_lent").isNull())
        .drop("_slice", "_lent")
    )


def _slice_keys(keys: Sequence[str], split_groups_df: DataFrame | None) -> list[str]:
    return [*keys] if split_groups_df is None else [*keys, "_slice"]


def _slice_groups(
    df: DataFrame | Stored,
    keys: Sequence[str],
    order: Sequence[str],
    samples_per_slice: int = _SAMPLES_PER_SLICE,
) -> tuple[DataFrame, DataFrame | None]:
    """Return all rows and the rows of split groups, both with ``_slice``, or ``(rows_df, None)`` if none were split."""
    rows_df, row_count, _ = df if isinstance(df, Stored) else materialize_with_stats(df)
    max_slices = _MAX_SLICES_PER_TASK * settings.shuffle_partitions(
        rows_df.sparkSession
    )
    rows_per_slice = max(
        settings.task_rows(rows_df.sparkSession), row_count // max_slices
    )
    if row_count <= rows_per_slice:
        return rows_df, None

    group_hash = F.xxhash64(F.lit(0), *keys).alias("_group")
    boundaries_df, boundary_count, _ = materialize_with_stats(
        rows_df.sample(min(1.0, samples_per_slice / rows_per_slice), seed=0)
        .select(group_hash, *order)
        .withColumn(
            "_sampled",
            F.row_number().over(Window.partitionBy("_group").orderBy(*order)),
        )
        .filter(F.col("_sampled") % samples_per_slice == 0)
        .drop("_sampled")
    )
    if boundary_count == 0:
        return rows_df, None

    # A row's slice index is the number of boundaries before it, found by binary search with one projection per bit.
    sorted_boundaries = boundaries_df.agg(
        F.sort_array(F.collect_list(F.struct("_group", *order)))
    ).scalar()
    sort_key = F.struct("_group", *order)
    slice_idx = F.col("_slice")
    rows_df = rows_df.select("*", group_hash, F.lit(0).alias("_slice"))
    for bit in reversed(range(boundary_count.bit_length())):
        is_past_boundary = F.get(sorted_boundaries, slice_idx + (2**bit - 1)) < sort_key
        rows_df = rows_df.withColumn(
            "_slice", F.when(is_past_boundary, slice_idx + 2**bit).otherwise(slice_idx)
        )
    split_groups_df = rows_df.join(
        F.broadcast(boundaries_df.select("_group")), "_group", "left_semi"
    )
    return rows_df.drop("_group"), split_groups_df.drop("_group")
