"""Listing survival curves (time on market) and property price history across relistings.

Data is aggregated to one row per group and day before sorting, so window partitions are bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.dates import real_day
from lotline.layers.silver import clean_label
from lotline.market.matching import cluster_relistings
from lotline.tables import PROPERTY_TYPES
from lotline.warehouse.prices import extract_dated_prices

# 0.5 plus a tolerance for floating-point error in the cumulative product.
_MEDIAN_SURVIVAL_THRESHOLD = 0.500000001


def estimate_survival_curves(observations: DataFrame, grace_days: int = 7) -> DataFrame:
    """Estimate ``share_online`` at each observed listing duration, per transaction type and item type.

    Uses the Kaplan-Meier estimator. A listing last seen less than ``grace_days`` before the latest export may still
    be online, so it is right-censored. A listing published before it was first observed joins the risk set only at
    that observation (left truncation), since shorter-lived listings from the same period were never observed.
    """
    group_cols = ["transaction_type", "item_type"]
    export_date = F.col("export_date")
    latest_export_date = F.lit(observations.agg(F.max(export_date)).first()[0]).cast(
        "date"
    )
    latest_labels = F.min(
        F.struct(
            -F.unix_date(export_date),
            *(clean_label(name).alias(name) for name in group_cols),
        )
    )
    listings = (
        observations.filter(F.col("listing_id") > 0)
        .groupBy("listing_id")
        .agg(
            F.min(F.least(export_date, real_day("start_date"))).alias("origin"),
            F.min(export_date).alias("first"),
            F.max(export_date).alias("last"),
            *(latest_labels[name].alias(name) for name in group_cols),
        )
    )
    exit_event = F.when(
        F.datediff(latest_export_date, "last") < grace_days, "censored"
    ).otherwise("ended")
    events = [
        F.struct(
            (F.datediff(date_col, "origin") + 1).alias("days_online"),
            F.lit(event).alias("event"),
        )
        for date_col, event in (("first", "entered"), ("last", exit_event))
    ]
    cumulative_window = Window.partitionBy(*group_cols).orderBy("days_online")
    exit_count = F.col("ended_count") + F.col("censored_count")
    median_candidate = F.when(
        F.col("share_online") < _MEDIAN_SURVIVAL_THRESHOLD, F.col("days_online")
    )
    return (
        listings.select(*group_cols, F.inline(F.array(*events)))
        .groupBy(*group_cols, "days_online")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(f"{event}_count")
                for event in ("entered", "ended", "censored")
            )
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("entered_count") - exit_count).over(cumulative_window)
            + exit_count,
        )
        .filter(exit_count > 0)
        .select(*group_cols, "days_online", "at_risk", "ended_count", "censored_count")
        .withColumn(
            "share_online",
            F.product(1 - F.col("ended_count") / F.col("at_risk")).over(
                cumulative_window
            ),
        )
        .withColumn(
            "median_days", F.min(median_candidate).over(Window.partitionBy(*group_cols))
        )
    )


def build_cluster_price_history(raw: DataFrame) -> DataFrame:
    """Build a price history per :func:`cluster_relistings` cluster, with each day's lowest price and its listing."""
    valid_prices = extract_dated_prices(raw).filter(F.col("price") > 0)
    daily_prices = valid_prices.groupBy("listing_id", "day").agg(
        F.min("price").cast(PROPERTY_TYPES["price"]).alias("price")
    )
    clusters = cluster_relistings(raw).toDF("listing_id", "home_id", "listing_count")
    history_window = Window.partitionBy("home_id").orderBy("day")
    listing_changed = F.col("best.listing_id") != F.lag("best.listing_id").over(
        history_window
    )
    return (
        daily_prices.join(clusters, "listing_id")
        .groupBy("home_id", "listing_count", "day")
        .agg(F.min(F.struct("price", "listing_id")).alias("best"))
        .select(
            "home_id",
            F.col("day").alias("change_date"),
            F.row_number().over(history_window).alias("point_no"),
            "best.listing_id",
            F.col("best.price").alias("change_price"),
            F.lag("best.price").over(history_window).alias("previous_price"),
            listing_changed.eqNullSafe(True).alias("listing_changed"),
            "listing_count",
        )
    )
