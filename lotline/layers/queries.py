"""Queries that run the silver and gold jobs and the ingestion audits on a data directory.

Each query writes to a new scratch directory and returns the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession

from lotline.layers import audits
from lotline.layers.incremental import get_star_schema_tables, load_updates
from lotline.layers.publishing import publish_daily_exports
from lotline.layers.quarantine import write_listings_by_status
from lotline.layers.silver import (
    RAW_CHECKS,
    RAW_DATASET,
    clean_listings,
    read_silver,
    run_silver,
)
from lotline.operators.cleaning import empty_to_null
from lotline.scratch import allocate_scratch_folder
from lotline.sinks.files import read_day_partition, write_csv, write_days, write_files
from lotline.tables import LOAD_DAY, read_table
from lotline.warehouse.properties import with_history_count
from lotline.warehouse.queries import read_star_tables

__all__ = [
    "silver_listings_job",
    "gold_incremental_job",
    "layer_reconciliation",
    "quarantine_invalid_listings",
    "gated_daily_publish",
    "export_day_changes",
    "late_arrival_report",
    "update_log_integrity",
    "zipcode_city_conflicts",
]


def silver_rows(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Apply the silver transformations to the listings, skipping the CSV round trip."""
    return clean_listings(
        empty_to_null(read_table(spark, data_dir, "listings", spread))
    )


def load_silver(spark: SparkSession, data_dir: str) -> str:
    """Write the cleaned listings to the load day's partition in a new silver directory and return the directory."""
    silver_dir = allocate_scratch_folder(spark, "silver")
    write_days(
        silver_rows(spark, data_dir, spread=True), f"{silver_dir}/listing", LOAD_DAY
    )
    return silver_dir


def silver_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the listings as CSV files, run the silver job end to end and return the written partition."""
    raw_dir = allocate_scratch_folder(spark, "raw")
    silver_dir = allocate_scratch_folder(spark, "silver")
    write_csv(
        read_table(spark, data_dir, "listings", spread=True), f"{raw_dir}/listings.csv"
    )
    run_silver(spark, raw_dir, silver_dir, LOAD_DAY)
    return read_silver(spark, silver_dir)


def gold_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the listing updates to a copy of the five star schema tables and return the properties."""
    gold_dir = allocate_scratch_folder(spark, "gold")
    tables = get_star_schema_tables(spark, gold_dir)
    for name, df in read_star_tables(spark, data_dir).items():
        tables[name].replace(df)
    load_updates(read_table(spark, data_dir, "listing_updates"), gold_dir)
    return with_history_count(
        tables["property"].read(), tables["historique_price"].read()
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per city across the raw layer, the silver layer and the price history."""
    return audits.reconcile_layers(read_table(spark, data_dir, "listings"))


def quarantine_invalid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the listings by validity and return the quarantined rows with their failure reasons."""
    validated_df = write_listings_by_status(
        read_table(spark, data_dir, "listings", spread=True),
        allocate_scratch_folder(spark, "screened"),
    )
    quarantined_df = validated_df.filter("status = 'quarantined'")
    return quarantined_df.select(
        "listing_id", "change_date", "price", "city", "zipcode", "reasons"
    )


def gated_daily_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily exports that pass the blocking checks and return each day's publish status."""
    exports_df = read_table(spark, data_dir, "listing_exports")
    return publish_daily_exports(
        exports_df,
        allocate_scratch_folder(spark, "published"),
        allocate_scratch_folder(spark, "blocked"),
    )


def export_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new, returned, removed and repriced listings of each daily export."""
    return audits.diff_daily_snapshots(read_table(spark, data_dir, "listing_exports"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report update delays and the number of updates that were stale on arrival, per arrival day."""
    return audits.summarize_arrival_delays(
        read_table(spark, data_dir, "listing_updates")
    )


def update_log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing update ids and out-of-order updates per arrival day."""
    return audits.check_log_integrity(read_table(spark, data_dir, "listing_updates"))


def zipcode_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that differ from the most frequent city for their zip code."""
    return audits.find_conflicting_cities(read_table(spark, data_dir, "listings"))
