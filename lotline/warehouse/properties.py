"""Upsert updates into the property table and cascade property deletes to the price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.dates import real_day
from lotline.layers.silver import UNKNOWN
from lotline.operators.joins import lookup_join, merge_join
from lotline.operators.ranking import first_row_per_group
from lotline.scratch import materialize_with_stats
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import VersionedTable
from lotline.tables import PROPERTY_TYPES

UPDATED_COLUMNS = ["price", "room_count", "city", "zipcode"]
# These columns track the last update applied to a row. They are compared in this order to find the newer update.
_RECENCY_TYPES = {
    "last_change_date": "date",
    "last_received_at": "timestamp",
    "last_update_id": "bigint",
}


def merge_updates(properties: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each listing's latest dated update to the properties and insert new listings.

    Updates older than the last one applied to a row are ignored. The merge is therefore idempotent and
    independent of arrival order and batching.
    """
    valid_updates = updates.filter(F.col("listing_id") > 0).select(
        F.col("listing_id").alias("id_property"),
        real_day("change_date").alias("last_change_date"),
        F.col("received_at").alias("last_received_at"),
        F.col("update_id").alias("last_update_id"),
        *(F.col(name).cast(PROPERTY_TYPES[name]) for name in UPDATED_COLUMNS),
    )
    valid_updates = valid_updates.dropna(subset=["last_change_date"]).fillna(UNKNOWN)
    latest_updates = first_row_per_group(
        valid_updates, ["id_property"], [F.desc(name) for name in _RECENCY_TYPES]
    )

    merge_columns = [*UPDATED_COLUMNS, *_RECENCY_TYPES]
    missing_columns = {
        name: F.lit(None).cast(_RECENCY_TYPES[name])
        for name in _RECENCY_TYPES
        if name not in properties.columns
    }
    changes = latest_updates.select(
        "id_property", F.struct(*merge_columns).alias("update")
    )
    is_newer = F.struct(
        *(F.col(f"update.{name}") for name in _RECENCY_TYPES)
    ) > F.struct(*_RECENCY_TYPES)
    return (
        merge_join(properties.withColumns(missing_columns), changes, "id_property")
        .withColumns(
            {
                name: F.when(is_newer, F.col(f"update.{name}")).otherwise(F.col(name))
                for name in merge_columns
            }
        )
        .drop("update")
    )


def upsert_properties(table: RangeTable, updates: DataFrame) -> None:
    """Upsert updates into the affected id ranges. Readers see the previous version until the write completes."""
    property_ids = updates.filter(F.col("listing_id") > 0).select(
        F.col("listing_id").alias("id_property")
    )
    table.rewrite(property_ids, lambda stored_df: merge_updates(stored_df, updates))


def classify_merge_outcomes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each merged row: inserted, updated, unchanged, or untouched (no update applied)."""
    previous_values = before_df.select(
        "id_property", F.struct(*UPDATED_COLUMNS).alias("earlier")
    )
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("last_change_date").isNull(), "untouched")
        .when(F.col("earlier") == F.struct(*UPDATED_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return (
        after_df.join(previous_values, "id_property", "left")
        .withColumn("outcome", outcome)
        .drop("earlier")
    )


def delete_withdrawn(
    properties: VersionedTable, history: VersionedTable, listed_ids: DataFrame
) -> int:
    """Delete properties whose id is not in the single-column DataFrame ``listed_ids`` and return the number deleted.

    Their history is deleted first, so a failure between the two writes leaves no orphaned rows and a retry can still
    find and delete the properties. History rows that were already orphaned are preserved.
    """
    stored_df = properties.read()
    active_ids = listed_ids.toDF("id_property").distinct()
    withdrawn_ids = materialize_with_stats(
        stored_df.select("id_property").join(active_ids, "id_property", "left_anti")
    )
    if withdrawn_ids.rows:
        history.replace(
            lookup_join(history.read(), withdrawn_ids, "id_property", "left_anti")
        )
        properties.replace(
            lookup_join(stored_df, withdrawn_ids, "id_property", "left_anti")
        )
    return withdrawn_ids.rows


def with_history_count(properties: DataFrame, history: DataFrame) -> DataFrame:
    """Add each property's history row count as ``history_rows``. Aggregating before the join avoids key skew."""
    counts = history.groupBy("id_property").agg(F.count("*").alias("history_rows"))
    return properties.join(counts, "id_property", "left").fillna({"history_rows": 0})
