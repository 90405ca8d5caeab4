"""Publish a daily export only if it passes blocking quality checks; otherwise keep serving the last published day."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import starts_with_zipcode
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize_with_stats
from lotline.sinks.files import DAY_COLUMN, list_partition_days, write_days

PUBLISHED = "published"


def validate_daily_exports(
    exports_df: DataFrame,
    min_volume: Decimal = Decimal("0.7"),
    max_bad_zipcodes: Decimal = Decimal("0.15"),
) -> DataFrame:
    """Return a ``verdict`` and ``served_date`` for each calendar day from the first to the last ``export_date``.

    The verdict is ``missing`` if there are no rows, ``too_small`` if the row count is below ``min_volume`` times that
    of the previous export, ``bad_zipcodes`` if the fraction of rows without a valid zip code exceeds
    ``max_bad_zipcodes``, and ``published`` otherwise.
    """
    day = F.col("export_date")
    row_count = F.col("row_count")
    day_window = Window.orderBy("export_date")
    daily_counts_df = exports_df.groupBy(day).agg(
        F.count("*").alias("rows"),
        F.count_if(starts_with_zipcode("zipcode")).alias("good_zipcodes"),
    )
    # There is only one row per day from here on, so an unpartitioned window is safe.
    days_to_next_export = F.coalesce(
        F.datediff(F.lead(day).over(day_window), day), F.lit(1)
    )
    is_export_day = F.col("offset") == 0
    calendar_df = (
        daily_counts_df.withColumn("span", days_to_next_export)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            F.date_add(day, "offset").alias("export_date"),
            F.when(is_export_day, F.col("rows")).otherwise(0).alias("row_count"),
            F.when(is_export_day, F.col("rows") - F.col("good_zipcodes"))
            .otherwise(0)
            .alias("bad_zipcode_count"),
        )
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_count = F.last(F.when(row_count > 0, row_count), ignorenulls=True).over(
        preceding_window
    )
    verdict = (
        F.when(row_count == 0, "missing")
        .when(row_count < F.col("previous_count") * min_volume, "too_small")
        .when(F.col("bad_zipcode_count") > row_count * max_bad_zipcodes, "bad_zipcodes")
        .otherwise(PUBLISHED)
    )
    return (
        calendar_df.withColumn("previous_count", previous_count)
        .withColumn("verdict", verdict)
        .withColumn(
            "served_date",
            F.max(F.when(F.col("verdict") == PUBLISHED, day)).over(day_window),
        )
    )


def publish_daily_exports(
    exports_df: DataFrame, published_path: str, blocked_path: str, **thresholds: Decimal
) -> DataFrame:
    """Validate all days, then write passing days to ``published_path`` and failing days to ``blocked_path``.

    Blocked rows keep their ``verdict``. A redelivered day replaces its partition in both directories, so it never has
    rows in both at once.
    """
    validation = materialize_with_stats(
        validate_daily_exports(exports_df, **thresholds)
    )
    flagged_df = lookup_join(exports_df, validation, "export_date").select(
        *exports_df.columns, "verdict"
    )
    flagged_df = flagged_df.withColumnRenamed("export_date", DAY_COLUMN)
    is_valid = F.col("verdict") == PUBLISHED
    outputs = {
        published_path: flagged_df.filter(is_valid).drop("verdict"),
        blocked_path: flagged_df.filter(~is_valid),
    }

    output_path = F.when(is_valid, published_path).otherwise(blocked_path)
    path_by_day = dict(
        validation.table.filter(F.col("row_count") > 0)
        .select("export_date", output_path)
        .collect()
    )
    for path, df in outputs.items():
        for day in list_partition_days(exports_df.sparkSession, path):
            if path_by_day.get(day, path) != path:
                write_days(df.limit(0), path, day)
    for path, df in outputs.items():
        write_days(df, path)
    return validation.table
