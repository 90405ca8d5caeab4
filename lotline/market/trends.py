"""Asking price trends over time.

Prices are aggregated to the daily minimum before any sorting, so a property's window partition holds at most
one row per day, regardless of how many input rows it has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import decimal_sum, ratio, total
from lotline.functions.text import starts_with_zipcode
from lotline.operators.quantiles import median, compute_value_ranks
from lotline.operators.ranking import top_n_per_group
from lotline.scratch import materialize
from lotline.warehouse.prices import extract_dated_prices

# The source uses this sentinel, as well as values up to 1, for a missing price.
PLACEHOLDER_PRICE = 9_999_999_999


def _get_daily_min_prices(price_history: DataFrame) -> DataFrame:
    valid_prices = price_history.filter(F.col("change_price") > 0).dropna(
        subset=["id_property", "change_date"]
    )
    return valid_prices.groupBy("id_property", "change_date").agg(
        F.min("change_price").alias("price")
    )


def compute_monthly_medians(listings: DataFrame) -> DataFrame:
    """Compute the monthly median sale asking price per department, with month-over-month and year-over-year ratios."""
    is_sale = F.col("transaction_type").isin("TRANSACTION_TYPE.SELL", "SELL")
    sales = extract_dated_prices(
        listings.filter(
            is_sale & (F.col("price") > 0) & starts_with_zipcode("zipcode")
        ),
        "zipcode",
    )
    monthly_min_prices = sales.groupBy(
        F.substring("zipcode", 1, 2).alias("department"),
        F.trunc("day", "month").alias("month_start"),
        "listing_id",
    ).agg(F.min("price").alias("price"))
    medians = (
        compute_value_ranks(monthly_min_prices, ["department", "month_start"], "price")
        .groupBy("department", "month_start")
        .agg(
            total("rows").alias("listing_count"),
            median("price").cast("double").alias("median_price"),
        )
    )
    month_window = Window.partitionBy("department").orderBy(
        12 * F.year("month_start") + F.month("month_start")
    )
    return medians.withColumns(
        {
            name: F.col("median_price")
            / F.max("median_price").over(month_window.rangeBetween(-lag, -lag))
            for name, lag in (("month_ratio", 1), ("year_ratio", 12))
        }
    )


def compute_month_end_inventory(
    properties: DataFrame, price_history: DataFrame, max_age_days: int = 180
) -> DataFrame:
    """Compute property count and total value as of each month end, using prices at most ``max_age_days`` old.

    Each price is exploded into the few month ends in its validity interval, which avoids an as-of lookup for
    every property and month. The report ends with the month of the latest price.
    """
    change_date = F.col("change_date")
    next_change_date = F.lead(change_date).over(
        Window.partitionBy("id_property").orderBy(change_date)
    )
    valid_to_exclusive = F.least(
        next_change_date, F.date_add(change_date, max_age_days + 1)
    )
    month_end_count = F.months_between(
        F.trunc(valid_to_exclusive, "month"), F.trunc(change_date, "month")
    ).cast("int")
    inventory = materialize(
        _get_daily_min_prices(price_history)
        .withColumn("months", month_end_count)
        .filter(F.col("months") > 0)
        .join(
            properties.select("id_property", "city", "id_transaction_type"),
            "id_property",
        )
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
        .groupBy(
            F.last_day(F.add_months(change_date, "month")).alias("month_end"),
            "city",
            "id_transaction_type",
        )
        .agg(
            F.count("*").alias("property_count"),
            decimal_sum("price", 2).alias("price_sum"),
            F.max(change_date).alias("latest_change"),
        )
    )
    last_month_end = inventory.agg(F.last_day(F.max("latest_change"))).scalar()
    return inventory.filter(F.col("month_end") <= last_month_end).drop("latest_change")


def find_largest_price_cuts(listings: DataFrame, per_city: int = 10) -> DataFrame:
    """Return the listings in each city with the largest relative drop from their first to their latest price."""
    is_valid_price = (F.col("price") > 1) & (F.col("price") < PLACEHOLDER_PRICE)
    daily_groups = extract_dated_prices(
        listings.filter(is_valid_price & F.col("city").isNotNull()), "city"
    ).groupBy("city", "listing_id", "day")
    first_price = F.col("first_price")
    last_price = F.col("last_price")
    price_cuts = (
        daily_groups.agg(F.min("price").alias("price"))
        .groupBy("city", "listing_id")
        .agg(
            F.min_by("price", "day").alias("first_price"),
            F.max_by("price", "day").alias("last_price"),
            F.datediff(F.max("day"), F.min("day")).alias("days_between"),
        )
        .filter(last_price < first_price)
        .withColumn("cut_share", ratio(first_price - last_price, first_price))
    )
    ranked = top_n_per_group(
        price_cuts, ["city"], [F.desc("cut_share"), "listing_id"], per_city, "cut_rank"
    )
    return ranked.select(
        "city",
        "cut_rank",
        "listing_id",
        first_price,
        last_price,
        "cut_share",
        "days_between",
    )


def summarize_first_cuts_by_cohort(
    properties: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Count properties with a price cut and summarise days to first cut, by start month and transaction type."""
    day_window = Window.partitionBy("id_property").orderBy("change_date")
    days_to_first_cut = F.col("wait")
    price_cuts = (
        _get_daily_min_prices(price_history)
        .withColumns(
            {
                "day_before": F.lag("change_date").over(day_window),
                "price_before": F.lag("price").over(day_window),
            }
        )
        .filter(F.col("price") < F.col("price_before"))
        .select("id_property", "day_before", "change_date")
    )
    # Prices before the start date are ignored, so a cut counts only if the previous price is dated on or after it.
    days_to_cut = F.when(
        F.col("day_before") >= F.col("start_date"),
        F.datediff("change_date", "start_date"),
    )
    cohort_keys = ["start_month", "id_transaction_type"]
    first_cuts = (
        properties.dropna(subset=["start_date"])
        .join(price_cuts, "id_property", "left")
        .groupBy(
            "id_property",
            F.trunc("start_date", "month").alias("start_month"),
            "id_transaction_type",
        )
        .agg(F.min(days_to_cut).alias("wait"))
    )
    return (
        compute_value_ranks(first_cuts, cohort_keys, "wait")
        .groupBy(*cohort_keys)
        .agg(
            total("rows").alias("property_count"),
            total("rows", days_to_first_cut.isNotNull()).alias("cut_count"),
            total("rows", days_to_first_cut <= 30).alias("cut_within_30"),
            total("rows", days_to_first_cut <= 90).alias("cut_within_90"),
            median(days_to_first_cut).alias("median_wait"),
        )
    )
