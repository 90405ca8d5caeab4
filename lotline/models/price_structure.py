"""Price structure models: bounds per market, location, time and type effects, and a repeat-sales index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import ratio
from lotline.functions.text import is_zipcode
from lotline.market.levels import MARKET_KEYS, priced
from lotline.operators.clipping import sigma_clip
from lotline.operators.joins import lookup_join
from lotline.operators.least_squares import (
    fit_factor_effects,
    matrix_term,
    solve_normal_equations,
    target_term,
)
from lotline.scratch import materialize
from lotline.warehouse.labels import filter_by_deal_type


def compute_unit_price_bounds(
    properties: DataFrame, sigmas: float = 3.0, min_properties: int = 5
) -> DataFrame:
    """Compute each market's geometric mean price per square metre and its bounds by sigma clipping log prices."""
    log_prices = priced(properties).withColumn(
        "log_price", F.log(ratio("price", "area"))
    )
    mean = F.col("mean")
    margin = sigmas * F.col("deviation")
    return (
        sigma_clip(log_prices, MARKET_KEYS, "log_price", sigmas)
        .filter(F.col("count") >= min_properties)
        .select(
            *MARKET_KEYS,
            F.col("count").alias("property_count"),
            F.col("kept").alias("kept_count"),
            F.col("passes").alias("rounds"),
            F.exp(mean).alias("typical_price"),
            F.exp(mean - margin).alias("lower_bound"),
            F.exp(mean + margin).alias("upper_bound"),
        )
    )


def estimate_price_effects(
    properties: DataFrame, transaction_types: DataFrame, ridge: float = 1.0
) -> DataFrame:
    """Estimate the ``multiplier`` of each zip code, month and item type on the sale price per square metre.

    Fits an exact ridge regression of the log price on the three factors. Spark aggregates the properties to
    counts per combination of levels and eliminates the zip codes, which leaves one unknown per month and type.
    """
    price, area = F.col("price"), F.col("area")
    sales = (
        filter_by_deal_type(properties, transaction_types, "SELL")
        .filter(
            (area > 0)
            & price.between(10 * area, 100_000 * area)
            & is_zipcode("zipcode")
        )
        .dropna(subset=["start_date", "id_item_type"])
    )
    factors = {
        "zipcode": "zipcode",
        "month": F.substring_index("start_date", "-", 2),
        "item_type": "id_item_type",
    }
    cell_stats = materialize(
        sales.groupBy(
            *(
                F.concat(F.lit(f"{name}:"), level).alias(name)
                for name, level in factors.items()
            )
        ).agg(
            F.count("*").alias("rows"),
            F.sum(F.log(ratio(price, area))).alias("log_prices"),
        )
    )
    overall_mean = cell_stats.agg(F.sum("log_prices") / F.sum("rows")).first()[0]
    centred = cell_stats.withColumn(
        "total", F.col("log_prices") - F.col("rows") * F.lit(overall_mean)
    )
    effects = fit_factor_effects(centred, "zipcode", ["month", "item_type"], ridge)
    effects = effects.withColumn("factor", F.substring_index("level", ":", 1))

    factor_means = effects.groupBy("factor").agg(
        (F.sum(F.col("rows") * F.col("effect")) / F.sum("rows")).alias("mean")
    )
    return lookup_join(effects, factor_means, "factor").select(
        "factor",
        F.substring_index("level", ":", -1).alias("factor_level"),
        F.col("rows").alias("property_count"),
        F.exp(F.col("effect") - F.col("mean")).alias("multiplier"),
    )


def compute_repeat_sales_index(
    price_history: DataFrame, ridge: float = 0.001, max_price_ratio: int = 2
) -> DataFrame:
    """Compute a monthly repeat-sales index (first month = 100) from successive prices of the same property.

    Each property is compared only with itself, so changes in the property mix do not affect the index
    (Bailey, Muth and Nourse, 1963). Changes by a factor above ``max_price_ratio`` are dropped as data errors.
    Spark aggregates the history to one row per pair of months, and the regression has one unknown per month.
    """
    month_window = Window.partitionBy("id_property").orderBy("later")
    prev_month = F.col("earlier")
    month = F.col("later")
    price = F.col("price")
    prev_price = F.col("price_before")
    price_changes = (
        price_history.filter(F.col("change_price") > 0)
        .dropna(subset=["id_property", "change_date"])
        .groupBy("id_property", F.trunc("change_date", "month").alias("later"))
        .agg(F.min("change_price").alias("price"))
        .withColumns(
            {
                "earlier": F.lag(month).over(month_window),
                "price_before": F.lag(price).over(month_window),
            }
        )
        .filter(
            (price <= max_price_ratio * prev_price)
            & (prev_price <= max_price_ratio * price)
        )
        .groupBy(prev_month, month)
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.log(ratio(price, prev_price))).alias("growth"),
        )
    )
    pair_count = F.col("pairs")
    log_growth = F.col("growth")
    terms = [
        matrix_term(prev_month, prev_month, pair_count),
        matrix_term(month, month, pair_count),
        matrix_term(prev_month, month, -pair_count),
        target_term(prev_month, -log_growth),
        target_term(month, log_growth),
    ]
    log_levels = solve_normal_equations(price_changes, terms, ridge).toDF(
        "month_start", "pair_count", "level"
    )
    price_index = 100 * F.exp(
        F.col("level") - F.first("level").over(Window.orderBy("month_start"))
    )
    return log_levels.select(
        "month_start",
        F.col("pair_count").cast("long"),
        price_index.alias("price_index"),
    )
