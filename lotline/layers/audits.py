"""Ingestion audits: row count reconciliation, snapshot diffs, late updates and conflicting locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.dates import real_day, to_utc_date
from lotline.functions.numbers import total
from lotline.functions.text import is_zipcode
from lotline.layers.silver import UNKNOWN
from lotline.operators.joins import lookup_join
from lotline.operators.ordered import Running, with_running_aggregates
from lotline.operators.ranking import first_row_per_group
from lotline.scratch import materialize


def reconcile_layers(raw_df: DataFrame) -> DataFrame:
    """Reconcile raw row counts per city: dropped before silver, excluded from the price history, or loaded into it."""
    has_valid_date = F.col("day").isNotNull()
    has_valid_id = F.col("listing_id") > 0
    city = F.coalesce(F.nullif("city", F.lit("")), F.lit(UNKNOWN)).alias("city")
    listing_counts_df = (
        raw_df.withColumn("day", real_day("change_date"))
        .groupBy(city, "listing_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(has_valid_date).alias("dated"),
            F.count_if(has_valid_date & F.col("price").isNotNull()).alias("priced"),
        )
    )
    return listing_counts_df.groupBy("city").agg(
        total("rows").alias("raw_rows"),
        total("rows", F.col("listing_id").isNull()).alias("dropped_null_id"),
        total("rows", ~has_valid_id).alias("dropped_bad_id"),
        total("rows", has_valid_id).alias("silver_rows"),
        total(F.col("rows") - F.col("dated"), has_valid_id).alias("skipped_bad_date"),
        total(F.col("dated") - F.col("priced"), has_valid_id).alias("skipped_no_price"),
        total("priced", has_valid_id).alias("history_rows"),
        F.count_if(has_valid_id).alias("listing_count"),
    )


def diff_daily_snapshots(exports_df: DataFrame) -> DataFrame:
    """Compare each daily snapshot with the previous one to find new, returned, removed and repriced listings."""
    day, price = F.col("export_date"), F.col("price")
    day_window = Window.orderBy(day)
    listing_window = Window.partitionBy("listing_id").orderBy(day)
    days_df = exports_df.select(day).distinct()
    days_df = days_df.withColumns(
        {
            "day_before": F.lag(day).over(day_window),
            "day_after": F.lead(day).over(day_window),
        }
    )
    # Aggregate to one row per listing and day, so window partitions are bounded by the day count even for skewed keys.
    daily_prices_df = (
        exports_df.filter(F.col("listing_id") > 0)
        .groupBy("listing_id", day)
        .agg(F.min(price).alias("price"))
        .withColumns(
            {
                "last_seen": F.lag(day).over(listing_window),
                "last_price": F.lag(price).over(listing_window),
                "next_seen": F.lead(day).over(listing_window),
            }
        )
    )

    def build_change(date, prev_date, kind, old_price, new_price):
        names = [
            "export_date",
            "previous_date",
            "change_kind",
            "old_price",
            "new_price",
        ]
        return F.struct(
            *(
                col.alias(name)
                for col, name in zip(
                    [date, prev_date, kind, old_price, new_price], names
                )
            )
        )

    in_prev_snapshot = F.col("last_seen") == F.col("day_before")
    change_kind = (
        F.when(F.col("last_seen").isNull(), "new")
        .when(~in_prev_snapshot, "returned")
        .when(~price.eqNullSafe(F.col("last_price")), "repriced")
    )
    removal_kind = F.when(~F.col("next_seen").eqNullSafe(F.col("day_after")), "removed")
    changes = F.array(
        build_change(
            day,
            F.col("day_before"),
            change_kind,
            F.when(in_prev_snapshot, F.col("last_price")),
            price,
        ),
        build_change(F.col("day_after"), day, removal_kind, price, F.lit(None)),
    )
    return (
        lookup_join(daily_prices_df, days_df, "export_date")
        .select("listing_id", F.inline(changes))
        .dropna(subset=["previous_date", "change_kind"])
        .select(
            "export_date",
            "listing_id",
            "previous_date",
            "change_kind",
            "old_price",
            "new_price",
        )
    )


def summarize_arrival_delays(updates_df: DataFrame) -> DataFrame:
    """Summarize delays per arrival date and count updates that arrived after a newer version of their listing."""
    change_date = F.col("change_date")
    df = updates_df.select(
        "listing_id",
        "received_at",
        "update_id",
        real_day(change_date).alias("change_date"),
    )
    df = with_running_aggregates(
        df,
        ["listing_id"],
        ["received_at", "update_id"],
        newest=Running(F.max, change_date),
    )
    delay_days = F.datediff(to_utc_date("received_at"), change_date)
    return df.groupBy(to_utc_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("update_count"),
        F.count_if(change_date.isNull()).alias("undated_count"),
        F.count_if(delay_days > 0).alias("late_count"),
        F.max(delay_days).alias("max_delay_days"),
        F.count_if((F.col("listing_id") > 0) & (F.col("newest") > change_date)).alias(
            "outdated_count"
        ),
    )


def check_log_integrity(updates_df: DataFrame) -> DataFrame:
    """Count missing ids and out-of-order updates per arrival date. Id gaps are attributed to the following update."""
    prev_agg = Running(F.max, F.struct("update_id", "received_at"))
    df = with_running_aggregates(
        updates_df.select("update_id", "received_at"),
        [],
        ["update_id"],
        previous=prev_agg,
    )
    expected_id = F.col("previous.update_id") + 1
    return df.groupBy(to_utc_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("update_count"),
        total(F.col("update_id") - expected_id).alias("missing_count"),
        F.min(F.when(expected_id < F.col("update_id"), expected_id)).alias(
            "first_missing_id"
        ),
        F.count_if(F.col("received_at") < F.col("previous.received_at")).alias(
            "overtaking_count"
        ),
    )


def find_conflicting_cities(raw_df: DataFrame) -> DataFrame:
    """Find cities that differ from a zip code's most common one (``main_city``), after trimming and lowercasing."""
    counts_df = materialize(
        raw_df.filter(
            (F.col("listing_id") > 0) & is_zipcode("zipcode") & (F.trim("city") != "")
        )
        .groupBy("zipcode", F.lower(F.trim("city")).alias("city"))
        .agg(F.count_distinct("listing_id").alias("listing_count"))
    )
    main_city_df = first_row_per_group(
        counts_df, ["zipcode"], [F.desc("listing_count"), "city"]
    ).toDF("zipcode", "main_city", "main_count")
    return lookup_join(counts_df, main_city_df, "zipcode").filter(
        F.col("city") != F.col("main_city")
    )
