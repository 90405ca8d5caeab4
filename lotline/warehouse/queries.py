"""Audit and merge queries for the warehouse tables in a data directory.

Each merge runs on a copy of the stored tables in a new scratch folder.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.numbers import total
from lotline.operators.cleaning import stack_tables, union_all
from lotline.scratch import allocate_scratch_folder
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import VersionedTable
from lotline.tables import SCHEMAS, read_table
from lotline.warehouse import prices, properties
from lotline.warehouse.labels import extend_dimensions, find_type_conflicts
from lotline.warehouse.repair import repair_star

__all__ = [
    "star_type_conflicts",
    "property_upsert",
    "price_history_append",
    "property_delete_cascade",
    "warehouse_price_reconciliation",
    "listing_price_periods",
    "warehouse_repair_job",
]

# Maps star schema table names to their names in the data directory.
STORED_NAMES = {
    "transaction_type": "stored_transaction_type",
    "item_type": "stored_item_type",
    "item_sub_type": "stored_item_sub_type",
    "property": "stored_property",
    "historique_price": "stored_price_history",
}


def read_star_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five warehouse tables, keyed by their star schema names."""
    return {
        name: read_table(spark, data_dir, stored_name)
        for name, stored_name in STORED_NAMES.items()
    }


def _read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        stored_name: read_table(spark, data_dir, stored_name)
        for stored_name in STORED_NAMES.values()
    }


def _create_working_copy(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable:
    table = VersionedTable(spark, allocate_scratch_folder(spark, name), SCHEMAS[name])
    table.replace(read_table(spark, data_dir, name))
    return table


def _read_listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        [read_table(spark, data_dir, name) for name in ("listings", "listing_updates")]
    )


def _flag_new_rows(table: VersionedTable, id_column: str) -> DataFrame:
    """Add an ``is_new`` flag marking rows whose id exceeds the working copy's initial maximum id."""
    initial_max_id = table.read(before=1).agg(F.max(id_column)).scalar()
    return table.read().withColumn(
        "is_new", F.coalesce(F.col(id_column) > initial_max_id, F.lit(True))
    )


def star_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the properties whose item type differs from their subtype's parent type."""
    subtypes = read_table(spark, data_dir, "stored_item_sub_type")
    return find_type_conflicts(read_table(spark, data_dir, "stored_property"), subtypes)


def property_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the property table and return each row with its merge outcome."""
    table = RangeTable(
        spark, allocate_scratch_folder(spark, "stored_property"), "id_property"
    )
    table.replace(read_table(spark, data_dir, "stored_property"))
    properties.upsert_properties(table, read_table(spark, data_dir, "listing_updates"))
    merged_df = properties.classify_merge_outcomes(
        read_table(spark, data_dir, "stored_property"), table.read()
    )
    return merged_df.select(
        "id_property", *properties.UPDATED_COLUMNS, "last_change_date", "outcome"
    )


def price_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new price points from the export and the updates, and return the full price history."""
    history = _create_working_copy(spark, data_dir, "stored_price_history")
    prices.append_price_points(history, _read_listing_versions(spark, data_dir))
    return _flag_new_rows(history, "id_historique_price")


def property_delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete properties missing from the source, with their history, and count kept and deleted rows per city."""
    tables = [
        _create_working_copy(spark, data_dir, name)
        for name in ("stored_property", "stored_price_history")
    ]
    before_df = properties.with_history_count(*(table.read() for table in tables))
    properties.delete_withdrawn(
        *tables, _read_listing_versions(spark, data_dir).select("listing_id")
    )
    after_df = properties.with_history_count(*(table.read() for table in tables))

    is_after = F.col("state") == "after"
    return (
        stack_tables("state", before=before_df, after=after_df)
        .groupBy("city")
        .agg(
            F.count_if(is_after).alias("properties_kept"),
            (F.count_if(~is_after) - F.count_if(is_after)).alias("properties_deleted"),
            total("history_rows", is_after).alias("history_kept"),
            (total("history_rows", ~is_after) - total("history_rows", is_after)).alias(
                "history_deleted"
            ),
        )
    )


def warehouse_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties whose price differs from their latest history entry, or that are missing from either table."""
    star_tables = read_star_tables(spark, data_dir)
    return prices.reconcile_prices(
        star_tables["property"], star_tables["historique_price"]
    )


def listing_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export's prices as validity periods, merge the updates into them, and return the periods."""
    periods = RangeTable(
        spark, allocate_scratch_folder(spark, "price_periods"), "listing_id"
    )
    for name in ("listings", "listing_updates"):
        prices.merge_price_periods(periods, read_table(spark, data_dir, name))
    return periods.read().drop("priced_days")


def warehouse_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the warehouse tables that satisfies all constraints and return the row-level repair actions."""
    actions = repair_star(
        read_star_tables(spark, data_dir), allocate_scratch_folder(spark, "repaired")
    )
    return actions.replace(STORED_NAMES, subset=["table_name"])
