"""Adjust partition counts to the cluster size. Neither function shuffles a table that has enough partitions."""

from pyspark.sql import DataFrame

from lotline import settings

_TASKS_PER_CORE = 4


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cores busy. Use before expensive per-row work."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if 2 * scan_df.rdd.getNumPartitions() <= num_cores
        else scan_df
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce partitions before an aggregation with a large buffer, such as a sketch.

    Every task sends its buffer to a single merge task. Limiting the input to a few tasks per core makes the merge
    cost scale with cluster size rather than table size.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            settings.shuffle_partitions(spark),
        )
    )
