"""Sigma clipping: iteratively remove values far from their group's mean until convergence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.cleaning import union_all
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize, materialize_with_stats

# Prevents floating-point error from clipping a group whose values are all equal.
_TOLERANCE = 1e-9


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_column: str, sigmas: float = 3.0
) -> DataFrame:
    """Sigma-clip each group and return its initial ``count`` and final ``kept`` count, ``mean`` and ``deviation``.

    ``passes`` counts the iterations that removed values, and ``deviation`` is the population standard deviation.
    Groups are never collected: each iteration is one aggregation and carries forward only the remaining values
    of the groups that have not converged.
    """

    def is_within_bounds(column: str) -> Column:
        return (
            F.abs(F.col(column) - F.col("mean"))
            <= sigmas * F.col("deviation") + _TOLERANCE
        )

    values = df.select(*keys, F.col(value_column).alias("value")).dropna()
    group_stats = materialize_with_stats(
        _compute_group_stats(values, keys).withColumn("count", F.col("kept"))
    )
    is_converged = is_within_bounds("lowest") & is_within_bounds("highest")
    results = []
    while True:
        passes = F.lit(len(results)).alias("passes")
        results.append(
            group_stats.table.filter(is_converged).select(
                *keys, "count", passes, "kept", "mean", "deviation"
            )
        )
        unconverged = group_stats.reshaped(group_stats.table.filter(~is_converged))
        if unconverged.table.isEmpty():
            return union_all(results)
        inliers = lookup_join(values.select(*keys, "value"), unconverged, keys).filter(
            is_within_bounds("value")
        )
        values = materialize(inliers.select(*keys, "count", "value"))
        group_stats = materialize_with_stats(
            _compute_group_stats(values, [*keys, "count"])
        )


def _compute_group_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("*").alias("kept"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
