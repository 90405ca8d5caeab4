"""Append to the price history, maintain validity periods, and reconcile the history with the property table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.dates import real_day
from lotline.operators.dimensions import next_id
from lotline.operators.joins import lookup_join, filter_by_keys
from lotline.operators.numbering import number_rows
from lotline.operators.ranking import first_row_per_group
from lotline.scratch import materialize_with_stats
from lotline.sinks.ranges import RangeTable
from lotline.sinks.versioned import VersionedTable

_PRICE_POINT_COLUMNS = ["id_property", "change_date", "change_price"]


def extract_dated_prices(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``listing_id``, ``day`` and ``price`` from raw rows with a valid id and change date and a non-null price."""
    prices = raw_df.filter((F.col("listing_id") > 0) & F.col("price").isNotNull())
    prices = prices.select(
        "listing_id", real_day("change_date").alias("day"), "price", *extra_columns
    )
    return prices.filter(F.col("day").isNotNull())


def append_price_points(history: VersionedTable, raw_df: DataFrame) -> None:
    """Append new, deduplicated price points from ``raw_df`` to the history, continuing its id sequence without gaps."""
    stored_df = history.read()
    incoming_df = (
        extract_dated_prices(raw_df)
        .toDF(*_PRICE_POINT_COLUMNS)
        .to(stored_df.select(*_PRICE_POINT_COLUMNS).schema)
    )
    # Grouping the union finds new price points in a single shuffle, regardless of the number of duplicates.
    new_points = (
        filter_by_keys(stored_df, incoming_df, "id_property")
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*_PRICE_POINT_COLUMNS)
        .agg(F.count("id_historique_price").alias("stored_rows"))
        .filter(F.col("stored_rows") == 0)
        .select(*_PRICE_POINT_COLUMNS)
    )
    history.append(
        number_rows(
            new_points,
            _PRICE_POINT_COLUMNS,
            "id_historique_price",
            next_id(stored_df, "id_historique_price"),
        )
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Collapse dated prices into SCD Type 2 periods, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Uses the lowest price per day. Each period stores its ``priced_days`` to determine when the old price resumed
    if a late update splits it. With one row per day, each listing's window is bounded by the number of days.
    """
    day_window = Window.partitionBy("listing_id").orderBy("day")
    period_window = Window.partitionBy("listing_id").orderBy("period_no")
    return (
        prices.groupBy("listing_id", "day")
        .agg(F.min("price").alias("price"))
        .withColumn(
            "changed", ~F.col("price").eqNullSafe(F.lag("price").over(day_window))
        )
        .withColumn("period_no", F.count_if("changed").over(day_window).cast("int"))
        .groupBy("listing_id", "period_no", "price")
        .agg(
            F.min("day").alias("valid_from"),
            F.sort_array(F.collect_list("day")).alias("priced_days"),
        )
        .select(
            "listing_id",
            "period_no",
            "valid_from",
            F.lead("valid_from").over(period_window).alias("valid_to"),
            "price",
            F.lag("price").over(period_window).alias("previous_price"),
            "priced_days",
        )
    )


def merge_price_periods(table: RangeTable, raw_df: DataFrame) -> None:
    """Merge the positive prices from ``raw_df`` into a table of price periods.

    Only the listings in ``raw_df`` are recomputed, and only their id ranges are read and written.
    """
    prices = extract_dated_prices(raw_df).filter(F.col("price") > 0)
    if not table.exists():
        table.replace(price_periods(prices))
        return
    affected_ids = materialize_with_stats(prices.select("listing_id").distinct())

    def recompute_periods(periods: DataFrame) -> DataFrame:
        affected_periods = lookup_join(periods, affected_ids, "listing_id", "left_semi")
        stored_prices = affected_periods.select(
            "listing_id", F.explode("priced_days").alias("day"), "price"
        )
        unaffected_periods = lookup_join(
            periods, affected_ids, "listing_id", "left_anti"
        )
        return unaffected_periods.unionByName(
            price_periods(stored_prices.unionByName(prices))
        )

    table.rewrite(affected_ids.table, recompute_periods)


def reconcile_prices(properties: DataFrame, history: DataFrame) -> DataFrame:
    """Find property ids whose price differs from their latest history entry, or that are missing from either table."""
    latest_first = [
        F.desc("change_date"),
        F.desc("id_historique_price"),
        F.desc("change_price"),
    ]
    latest_prices = first_row_per_group(
        history.dropna(subset=_PRICE_POINT_COLUMNS), ["id_property"], latest_first
    )
    finding = (
        F.when(F.col("change_date").isNull(), "no_history")
        .when(F.col("is_stored").isNull(), "no_property")
        .when(~F.col("price").eqNullSafe(F.col("change_price")), "price_differs")
    )
    return (
        properties.select("id_property", "price", F.lit(True).alias("is_stored"))
        .join(latest_prices, "id_property", "full")
        .select(
            "id_property",
            finding.alias("finding"),
            F.col("price").alias("property_price"),
            F.col("change_price").alias("history_price"),
            F.col("change_date").alias("history_date"),
        )
        .filter(F.col("finding").isNotNull())
    )
