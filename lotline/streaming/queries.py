"""Queries that run the streaming jobs on the update log in a data directory.

Each query replays the log in several batches, restarting the job between them, and returns the final output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotline.layers.silver import SILVER_SCHEMA, VERSION_KEY
from lotline.quality.queries import ZIPCODE_CHECK, not_null_checks
from lotline.scratch import allocate_scratch_folder
from lotline.sinks.files import DAY_COLUMN
from lotline.sinks.versioned import VersionedTable
from lotline.streaming import jobs
from lotline.streaming.inbox import replay
from lotline.tables import read_table

__all__ = [
    "stream_silver_ingest",
    "stream_drop_resent_versions",
    "stream_current_listing_upsert",
    "stream_quality_windows",
    "stream_price_drop_alerts",
    "stream_warehouse_lookup",
]


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job: Callable, **job_kwargs
) -> str:
    work_dir = allocate_scratch_folder(spark, job.__name__)
    replay(
        read_table(spark, data_dir, "listing_updates"),
        partial(job, path=f"{work_dir}/output", **job_kwargs),
        work_dir,
    )
    return f"{work_dir}/output"


def _read_keyed_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"update_id bigint, {SILVER_SCHEMA}").parquet(path)


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming updates and write them to daily partitions, exactly once across restarts."""
    return _read_keyed_updates(
        spark, _run_streaming_job(spark, data_dir, jobs.ingest_silver)
    ).select(
        "update_id",
        DAY_COLUMN,
        VERSION_KEY,
        "listing_id",
        "transaction_type",
        "item_type",
        "item_subtype",
        "start_date",
        "change_date",
        "price",
        "area",
        "city",
        "zipcode",
    )


def stream_drop_resent_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listing versions, regardless of how often or how late they are resent."""
    versions = _read_keyed_updates(
        spark, _run_streaming_job(spark, data_dir, jobs.drop_resent_versions)
    )
    return versions.select(VERSION_KEY, "listing_id", "update_id")


def stream_current_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming updates into a table holding the current version of each listing."""
    table = jobs.current_listings_table(
        spark, _run_streaming_job(spark, data_dir, jobs.track_current_listings)
    )
    current_columns = (
        f"current.{name}"
        for name in ("update_id", "change_date", "price", "city", "zipcode")
    )
    return table.read().select("listing_id", *current_columns, "update_count")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null and zip code checks over hourly arrival-time windows."""
    checks = [*not_null_checks("listing_id", "price", "city"), ZIPCODE_CHECK]
    return VersionedTable(
        spark,
        _run_streaming_job(
            spark, data_dir, jobs.count_failures_per_window, checks=checks
        ),
    ).read()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an update lowers a listing's last known price by at least 5%."""
    return VersionedTable(
        spark,
        f"{_run_streaming_job(spark, data_dir, jobs.alert_on_price_drops)}/alerts",
    ).read()


def stream_warehouse_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming updates with their stored price and item type id."""
    properties, item_types = (
        read_table(spark, data_dir, name)
        for name in ("stored_property", "stored_item_type")
    )
    output_path = _run_streaming_job(
        spark,
        data_dir,
        jobs.enrich_from_warehouse,
        properties=properties,
        item_types=item_types,
    )
    return VersionedTable(spark, output_path).read()
