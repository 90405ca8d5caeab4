"""Match similar listings: comparables, duplicates and relistings.

Each function avoids the naive self-join, so its cost scales with the input and output sizes rather than
quadratically with the number of rows in a city or zip code.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import all_of
from lotline.functions.text import digest, is_zipcode
from lotline.layers.silver import UNKNOWN
from lotline.market.levels import MARKET_KEYS, priced
from lotline.operators.components import connected_components
from lotline.operators.joins import lookup_join, tiled_join
from lotline.operators.ordered import Running, with_neighbours, with_running_aggregates
from lotline.operators.ranking import top_n_per_group
from lotline.scratch import materialize


def summarize_same_start_matches(raw: DataFrame) -> DataFrame:
    """Summarise each listing's matches with all rows that have the same start date and city.

    Pair counts are products of row counts. Price ranges of other listings combine aggregates over lower and higher ids.
    """
    group_cols = ["start_date", "city"]
    row_count = F.col("rows")
    group_row_count = F.col("group_rows")
    listings = (
        raw.filter(F.col("listing_id") > 0)
        .fillna(UNKNOWN, group_cols)
        .groupBy("listing_id", *group_cols)
        .agg(
            F.count("*").alias("rows"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    aggregates = {
        "group_rows": Running(F.sum, row_count, "all"),
        "group_listings": Running(F.sum, F.lit(1), "all"),
        "low_before": Running(F.min, "low", "earlier"),
        "low_after": Running(F.min, "low", "later"),
        "high_before": Running(F.max, "high", "earlier"),
        "high_after": Running(F.max, "high", "later"),
    }
    return with_running_aggregates(
        listings, group_cols, ["listing_id"], **aggregates
    ).select(
        "listing_id",
        *group_cols,
        (row_count * group_row_count).alias("pair_count"),
        (row_count * (group_row_count - row_count)).alias("foreign_pair_count"),
        (F.col("group_listings") - 1).alias("other_listings"),
        F.least("low_before", "low_after").alias("min_other_price"),
        F.greatest("high_before", "high_after").alias("max_other_price"),
    )


def find_nearest_by_area(properties: DataFrame, count: int = 5) -> DataFrame:
    """Find each property's exact ``count`` nearest neighbours by area within its zip code, transaction and item type.

    Ties go to the smaller id, so candidates are limited to the lowest ids of the nearest distinct areas on either
    side. Properties with the same area share a candidate list, with one extra entry to allow for the self-match.
    """
    group_cols = ["zipcode", "id_transaction_type", "id_item_type"]
    offers = priced(properties).filter(is_zipcode("zipcode")).dropna(subset=group_cols)
    offers = offers.select("id_property", *group_cols, "area", "price")
    offers_by_area = (
        top_n_per_group(
            offers, [*group_cols, "area"], ["id_property"], count + 1, "rank"
        )
        .groupBy(*group_cols, "area")
        .agg(
            F.collect_list(F.struct("area", "id_property", "price")).alias(
                "first_offers"
            )
        )
    )

    def to_comparable(offer: Column) -> Column:
        return F.struct(
            F.abs(offer["area"] - F.col("area"))
            .cast("decimal(10,2)")
            .alias("area_gap"),
            offer["id_property"].alias("comparable_id"),
            offer["price"].alias("comparable_price"),
        )

    neighbours = with_neighbours(
        offers_by_area, group_cols, ["area"], "first_offers", -count, count, "nearby"
    )
    sorted_candidates = F.sort_array(F.transform(F.flatten("nearby"), to_comparable))
    candidates = neighbours.select(
        *group_cols, "area", F.slice(sorted_candidates, 1, count + 1).alias("shortlist")
    )
    comparables = F.filter(
        "shortlist", lambda entry: entry["comparable_id"] != F.col("id_property")
    )
    return (
        lookup_join(offers, candidates, [*group_cols, "area"])
        .select(
            "id_property",
            F.posexplode(F.slice(comparables, 1, count)).alias("position", "entry"),
        )
        .select(
            "id_property",
            (F.col("position") + 1).alias("comparable_rank"),
            "entry.comparable_id",
            "entry.area_gap",
            "entry.comparable_price",
        )
    )


def find_duplicate_pairs(
    properties: DataFrame,
    area_factor: Decimal = Decimal("1.03"),
    price_factor: Decimal = Decimal("1.05"),
) -> DataFrame:
    """Find all pairs with the same market, start date and room count whose area and price are within the given factors.

    Offers are bucketed into a logarithmic grid with cells one tolerance wide, and are joined only to the same or
    adjacent cells. Since offers in the same cell match, the number of candidate pairs stays proportional to the
    number of matches.
    """
    blocking_keys = [*MARKET_KEYS, "start_date", "room_count"]
    join_keys = [*blocking_keys, "area_cell", "price_cell"]

    def to_grid_cell(column: str, factor: Decimal) -> Column:
        # Cells are slightly wider than the tolerance, so that rounding cannot put a matching pair two cells apart.
        return F.floor(F.log(column) / (math.log(factor) + 1e-9)).alias(
            f"{column}_cell"
        )

    offers = (
        priced(properties).filter(F.col("city") != UNKNOWN).dropna(subset=blocking_keys)
    )
    offer = F.struct("id_property", "area", "price")
    bucketed_df = offers.select(
        *blocking_keys,
        to_grid_cell("area", area_factor),
        to_grid_cell("price", price_factor),
        offer.alias("host"),
    )
    # Probe only half of the eight neighbouring cells, so that each pair of cells is compared once.
    cell_offsets = F.expr(
        "inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)))"
    ).alias("area_step", "price_step")
    probe_df = bucketed_df.select("*", cell_offsets).select(
        *blocking_keys,
        (F.col("area_cell") + F.col("area_step")).alias("area_cell"),
        (F.col("price_cell") + F.col("price_step")).alias("price_cell"),
        ((F.col("area_step") == 0) & (F.col("price_step") == 0)).alias("at_home"),
        F.col("host").alias("guest"),
    )

    def within_tolerance(column: str, factor: Decimal) -> Column:
        return (
            F.greatest(f"host.{column}", f"guest.{column}")
            <= F.least(f"host.{column}", f"guest.{column}") * factor
        )

    def abs_diff(column: str) -> Column:
        difference = F.abs(F.col(f"host.{column}") - F.col(f"guest.{column}"))
        return difference.cast(properties.schema[column].dataType).alias(
            f"{column}_gap"
        )

    is_canonical_pair = ~F.col("at_home") | (
        F.col("host.id_property") < F.col("guest.id_property")
    )
    return (
        tiled_join(probe_df, bucketed_df, join_keys, "host.id_property")
        .filter(
            is_canonical_pair
            & within_tolerance("area", area_factor)
            & within_tolerance("price", price_factor)
        )
        .select(
            F.least("host.id_property", "guest.id_property").alias("first_id"),
            F.greatest("host.id_property", "guest.id_property").alias("second_id"),
            "city",
            "start_date",
            abs_diff("area"),
            abs_diff("price"),
        )
    )


def cluster_relistings(raw: DataFrame, min_description_length: int = 80) -> DataFrame:
    """Cluster listings that are transitively connected by identical descriptions or measurements.

    ``cluster_id`` is the cluster's smallest listing id. Listings that share a match key are each linked to the
    smallest id among them, which gives the same connected components as linking every pair.
    """

    def build_match_key(*columns: str) -> Column:
        return F.when(
            all_of(F.col(name).isNotNull() for name in columns), digest(*columns)
        )

    description_key = F.when(
        F.length("description_fr") >= min_description_length,
        build_match_key("city", "description_fr"),
    )
    measurement_key = build_match_key(
        "zipcode", "item_type", "area", "room_count", "build_year"
    )
    valid_df = raw.filter(F.col("listing_id") > 0)
    match_keys = valid_df.select(
        "listing_id",
        F.explode(F.array(description_key, measurement_key)).alias("trait"),
    )
    match_keys = materialize(match_keys.dropna().distinct())
    key_stats = match_keys.groupBy("trait").agg(
        F.min("listing_id").alias("a"), F.count("*").alias("listings")
    )
    matched_df = lookup_join(
        match_keys, key_stats.filter(F.col("listings") > 1), "trait"
    )
    edges = matched_df.select("a", F.col("listing_id").alias("b"))

    members = connected_components(edges).withColumnRenamed("node", "listing_id")
    clusters = members.groupBy("component").agg(
        F.min("listing_id").alias("smallest"), F.count("*").alias("size")
    )
    return (
        valid_df.select("listing_id")
        .distinct()
        .join(lookup_join(members, clusters, "component"), "listing_id", "left")
        .select(
            "listing_id",
            F.coalesce("smallest", "listing_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
