"""Price statistics by property type and location, and price outlier detection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import decimal_sum, ratio, total
from lotline.operators.joins import lookup_join
from lotline.operators.quantiles import median, compute_value_ranks
from lotline.tables import TYPE_IDS
from lotline.warehouse.labels import filter_by_deal_type
from lotline.warehouse.properties import with_history_count
from lotline.warehouse.schema import DIMENSIONS

# Grouping keys that define a market of competing properties.
MARKET_KEYS = ["city", "id_transaction_type", "id_item_type"]
_NO_LABEL = "(none)"


def priced(properties: DataFrame) -> DataFrame:
    """Filter to properties with a positive price and area, so that price per square metre is defined."""
    return properties.filter((F.col("price") > 0) & (F.col("area") > 0))


def rollup_by_type(
    properties: DataFrame, history: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Roll up property count, mean price and history row count by transaction type, item type and subtype.

    ``depth`` is the number of labels that a row is grouped by. Dimension labels are joined only after the properties
    have been aggregated by their type ids.
    """
    price = F.when(F.col("price") > 0, F.col("price"))
    groups = (
        with_history_count(properties, history)
        .groupBy(*TYPE_IDS)
        .agg(
            F.count("*").alias("properties"),
            F.count(price).alias("prices"),
            decimal_sum(price, 2).alias("price_sum"),
            F.sum("history_rows").alias("history_rows"),
        )
    )
    for dim in DIMENSIONS:
        label_lookup = dimensions[dim.name].select(
            dim.id, F.col(dim.label).alias(dim.source)
        )
        groups = groups.join(label_lookup, dim.id, "left")
    label_cols = [dim.source for dim in DIMENSIONS]
    return (
        groups.fillna(_NO_LABEL, label_cols)
        .rollup(*label_cols)
        .agg(
            (len(label_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("properties").alias("property_count"),
            ratio(F.sum("price_sum"), F.sum("prices")).alias("mean_price"),
            F.sum("history_rows").alias("history_rows"),
        )
        .select("depth", *label_cols, "property_count", "mean_price", "history_rows")
    )


def unit_prices_by_city(
    properties: DataFrame, transaction_types: DataFrame
) -> DataFrame:
    """Compute the exact median sale price and monthly rent per square metre, and the implied gross yield."""
    offers = filter_by_deal_type(priced(properties), transaction_types, "SELL", "RENT")
    offers = offers.withColumn("unit_price", ratio("price", "area"))
    ranks = compute_value_ranks(offers, ["city", "id_item_type", "deal"], "unit_price")
    is_sale = F.col("deal") == "SELL"
    is_rent = F.col("deal") == "RENT"
    return (
        ranks.groupBy("city", "id_item_type")
        .agg(
            total("rows", is_sale).alias("sale_count"),
            total("rows", is_rent).alias("rent_count"),
            median(F.when(is_sale, F.col("unit_price"))).alias("sale_median"),
            median(F.when(is_rent, F.col("unit_price"))).alias("rent_median"),
        )
        .withColumn("gross_yield", 12 * F.col("rent_median") / F.col("sale_median"))
    )


def find_unit_price_outliers(
    properties: DataFrame, factor: int = 3, min_peers: int = 5
) -> DataFrame:
    """Return properties whose price per square metre is over ``factor`` times above or below their market's median."""
    unit_price = F.col("unit_price")
    peer_median = F.col("peer_median")
    offers = priced(properties).dropna(subset=MARKET_KEYS)
    offers = offers.withColumn(
        "unit_price", (F.col("price") / F.col("area")).cast("decimal(18,2)")
    )
    market_stats = (
        compute_value_ranks(offers, MARKET_KEYS, "unit_price")
        .groupBy(*MARKET_KEYS)
        .agg(total("rows").alias("peer_count"), median(unit_price).alias("peer_median"))
        .filter(F.col("peer_count") >= min_peers)
    )
    direction = F.when(unit_price > factor * peer_median, "high").when(
        factor * unit_price < peer_median, "low"
    )
    return (
        lookup_join(offers, market_stats, MARKET_KEYS)
        .withColumn("direction", direction)
        .select(
            "id_property",
            "city",
            unit_price,
            "peer_count",
            peer_median.cast("double"),
            "direction",
        )
        .filter(F.col("direction").isNotNull())
    )
