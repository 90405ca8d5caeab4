"""Table write and maintenance queries that run against a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.dates import to_utc_date
from lotline.functions.numbers import decimal_sum
from lotline.scratch import remove_own, allocate_scratch_folder
from lotline.sinks.files import DAY_COLUMN, write_days
from lotline.sinks.maintenance import compact_and_expire
from lotline.tables import LOAD_DAY, read_table

__all__ = [
    "write_named_table",
    "compact_and_expire_days",
]


def write_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five listing columns to the ``clean_listing`` table, twice to show that the write is idempotent."""
    listings = read_table(spark, data_dir, "listings")
    output_path = allocate_scratch_folder(spark, "clean_listing")
    columns = ["listing_id", "change_date", "price", "city", "zipcode"]
    file_count = spark.sparkContext.defaultParallelism
    for _ in range(2):
        write_days(
            listings,
            output_path,
            LOAD_DAY,
            columns=columns,
            file_count=file_count,
            table_name="clean_listing",
        )
    return spark.table("clean_listing")


def compact_and_expire_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition updates by arrival date, retain and compact the last week, and report daily totals before and after."""
    output_path = allocate_scratch_folder(spark, "updates")
    updates = read_table(spark, data_dir, "listing_updates").withColumn(
        DAY_COLUMN, to_utc_date("received_at")
    )
    # Repartitioning on a column other than the day leaves many small files in each day partition.
    write_days(
        updates.repartition(max(4, spark.sparkContext.defaultParallelism), "update_id"),
        output_path,
    )

    report = compact_and_expire(
        spark, output_path, keep_days=7, discard=partial(remove_own, spark)
    )
    totals = F.count("*").alias("rows_after"), decimal_sum("price", 0).alias(
        "price_sum_after"
    )
    stats_after = (
        spark.read.schema(updates.schema)
        .parquet(output_path)
        .groupBy(DAY_COLUMN)
        .agg(*totals)
    )
    return (
        report.select(DAY_COLUMN, "outcome", "rows_before")
        .join(stats_after, DAY_COLUMN, "left")
        .fillna(0, "rows_after")
    )
