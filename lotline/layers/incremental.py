"""Incremental gold load: merge incoming updates into the five star schema tables without a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.layers.gold import SILVER_CHECKS, SILVER_DATASET
from lotline.layers.silver import LABEL_COLUMNS, clean_listings
from lotline.operators.cleaning import conform_types
from lotline.operators.joins import lookup_join, merge_join, filter_by_keys
from lotline.operators.ranking import first_row_per_group
from lotline.quality.events import run_checks
from lotline.scratch import materialize
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import VersionedTable
from lotline.tables import PROPERTY_TYPES, TYPE_IDS
from lotline.warehouse.labels import extend_dimensions
from lotline.warehouse.prices import append_price_points
from lotline.warehouse.schema import DIMENSIONS, STAR_TYPES

_ATTRIBUTE_COLUMNS = [*PROPERTY_TYPES, *TYPE_IDS]


def get_star_schema_tables(
    spark: SparkSession, target: str
) -> dict[str, VersionedTable | RangeTable]:
    """Return the five tables that :func:`load_updates` maintains under ``target``. Initialize them with ``replace``."""
    tables = {name: VersionedTable(spark, f"{target}/{name}") for name in STAR_TYPES}
    return {
        **tables,
        "property": RangeTable(spark, f"{target}/property", "id_property"),
    }


def load_updates(
    updates_df: DataFrame, target: str, log_root: str | None = None
) -> DataFrame:
    """Clean and validate updates, merge them into the star schema at ``target``, and return the check results.

    Existing ids are preserved. A listing's latest dated update overwrites its entire property row, unless the stored
    history has a later change. Parent tables are written before child tables, so foreign keys always resolve. Every
    step is idempotent, so a rerun completes an interrupted load and is a no-op after a successful one.
    """
    tables = get_star_schema_tables(updates_df.sparkSession, target)
    cleaned_df = clean_listings(updates_df)
    check_results_df = run_checks(
        cleaned_df, SILVER_CHECKS, SILVER_DATASET, log_root or f"{target}/quality_logs"
    )
    extend_dimensions(tables, updates_df)
    changes_df = _get_latest_updates(
        cleaned_df, {dim.name: tables[dim.name].read() for dim in DIMENSIONS}
    )
    history = tables["historique_price"]
    tables["property"].rewrite(
        changes_df,
        lambda target_df: _upsert_properties(target_df, changes_df, history.read()),
    )
    append_price_points(history, updates_df)
    return check_results_df


def _get_latest_updates(
    cleaned_df: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Return the latest dated update for each listing as a property row with its ``change_date``."""
    sort_keys = ["change_date", "received_at", "update_id"]
    df = cleaned_df.select(
        F.col("listing_id").alias("id_property"),
        *sort_keys,
        *PROPERTY_TYPES,
        *LABEL_COLUMNS,
    )
    dated_df = conform_types(df, {**PROPERTY_TYPES, "change_date": "date"}).dropna(
        subset=["change_date"]
    )
    latest_df = first_row_per_group(
        dated_df, ["id_property"], [F.desc(name) for name in sort_keys]
    )
    for dim in DIMENSIONS:
        by_label = dimensions[dim.name].groupBy(
            F.col(dim.label).alias(dim.source), *dim.parents
        )
        latest_df = lookup_join(
            latest_df,
            by_label.agg(F.min(dim.id).alias(dim.id)),
            [dim.source, *dim.parents],
        )
    return materialize(
        latest_df.select(
            "id_property", "change_date", F.struct(*_ATTRIBUTE_COLUMNS).alias("update")
        )
    )


def _upsert_properties(
    target_df: DataFrame, changes_df: DataFrame, history: DataFrame
) -> DataFrame:
    matched_history_df = filter_by_keys(history, changes_df, "id_property")
    last_change_df = matched_history_df.groupBy("id_property").agg(
        F.max("change_date").alias("last_change")
    )
    merged_df = merge_join(
        target_df.withColumn("is_stored", F.lit(True)),
        changes_df.join(last_change_df, "id_property", "left"),
        "id_property",
    )
    is_stale = (
        F.col("is_stored") & (F.col("last_change") > F.col("change_date"))
    ).eqNullSafe(True)
    row = F.when(
        F.isnull("update") | is_stale, F.struct(*_ATTRIBUTE_COLUMNS)
    ).otherwise(F.col("update"))
    return merged_df.select("id_property", row.alias("row")).select(
        "id_property", "row.*"
    )
