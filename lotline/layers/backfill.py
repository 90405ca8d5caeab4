"""Resumable backfill of historical exports into the silver layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.layers.silver import clean_listings
from lotline.operators.cleaning import empty_to_null
from lotline.sinks.files import DAY_COLUMN, write_days
from lotline.sinks.versioned import VersionedTable
from lotline.tables import literal_table


def completed_days(spark: SparkSession, silver: str) -> set[date]:
    """Return the days that have already been backfilled."""
    state_table = _get_completed_days_table(spark, silver)
    return (
        {row.day for row in state_table.read().collect()}
        if state_table.exists()
        else set()
    )


def backfill(
    exports_df: DataFrame,
    silver: str,
    reload: Sequence[date] = (),
    days_per_write: int = 31,
) -> list[date]:
    """Load every ``export_date`` that is not yet complete or is listed in ``reload``, and return those days.

    Each Spark job overwrites the partitions for a batch of ``days_per_write`` days, which are marked complete only
    after the write. An interruption therefore loses at most one batch and requires no cleanup.
    """
    spark = exports_df.sparkSession
    daily_counts_df = exports_df.groupBy("export_date").agg(
        F.count_if(F.col("listing_id") > 0)
    )
    valid_counts_by_day = dict(daily_counts_df.collect())
    loaded_days = completed_days(spark, silver)
    if days_to_reload := loaded_days & set(reload) & set(valid_counts_by_day):
        loaded_days -= days_to_reload
        _save_completed_days(spark, silver, loaded_days)

    cleaned_df = clean_listings(empty_to_null(exports_df)).withColumnRenamed(
        "export_date", DAY_COLUMN
    )
    pending_days = sorted(set(valid_counts_by_day) - loaded_days)
    for start in range(0, len(pending_days), days_per_write):
        days = pending_days[start : start + days_per_write]
        write_days(cleaned_df.filter(F.col(DAY_COLUMN).isin(days)), f"{silver}/listing")
        for day in days:
            if not valid_counts_by_day[day]:
                write_days(cleaned_df.limit(0), f"{silver}/listing", day)
        loaded_days.update(days)
        _save_completed_days(spark, silver, loaded_days)
    return pending_days


def _get_completed_days_table(spark: SparkSession, silver: str) -> VersionedTable:
    return VersionedTable(spark, f"{silver}/completed_days", "day date")


def _save_completed_days(spark: SparkSession, silver: str, days: set[date]) -> None:
    _get_completed_days_table(spark, silver).replace(
        literal_table(spark, [{"day": day} for day in sorted(days)], "day date")
    )
