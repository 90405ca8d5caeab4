"""Entry points that run the market reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotline.market import levels, lifetimes, matching, trends
from lotline.market.descriptions import check_stated_areas
from lotline.tables import read_table
from lotline.warehouse.queries import read_star_tables

__all__ = [
    "star_rollup",
    "city_price_per_m2",
    "price_outliers",
    "monthly_asking_price_trend",
    "month_end_prices_as_of",
    "top_price_cuts_per_city",
    "time_to_first_price_cut",
    "same_city_start_matches",
    "comparable_properties",
    "duplicate_listing_pairs",
    "relisting_clusters",
    "area_from_description",
    "home_price_history",
    "time_on_market",
]


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up properties, prices and price points by transaction type, item type and subtype, with subtotals."""
    star_tables = read_star_tables(spark, data_dir)
    return levels.rollup_by_type(
        star_tables["property"], star_tables["historique_price"], star_tables
    )


def city_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median sale price and rent per square metre, and the gross yield, by city and item type."""
    properties = read_table(spark, data_dir, "stored_property")
    return levels.unit_prices_by_city(
        properties, read_table(spark, data_dir, "stored_transaction_type")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag properties whose price per square metre is an outlier among similar properties in their city."""
    return levels.find_unit_price_outliers(
        read_table(spark, data_dir, "stored_property")
    )


def monthly_asking_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median sale asking price per department, with month-over-month and year-over-year ratios."""
    return trends.compute_monthly_medians(read_table(spark, data_dir, "listings"))


def month_end_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of the listed inventory at each month end, using prices as of that date."""
    properties = read_table(spark, data_dir, "stored_property")
    return trends.compute_month_end_inventory(
        properties, read_table(spark, data_dir, "stored_price_history")
    )


def top_price_cuts_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings per city with the largest relative price cut since they first appeared."""
    return trends.find_largest_price_cuts(read_table(spark, data_dir, "listings"))


def time_to_first_price_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of properties with a price cut and the time to first cut for each monthly cohort."""
    properties = read_table(spark, data_dir, "stored_property")
    return trends.summarize_first_cuts_by_cohort(
        properties, read_table(spark, data_dir, "stored_price_history")
    )


def same_city_start_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each listing's matches with all rows that have the same start date and city."""
    return matching.summarize_same_start_matches(
        read_table(spark, data_dir, "listings")
    )


def comparable_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each property's five nearest neighbours by area with the same zip code, transaction type and item type."""
    return matching.find_nearest_by_area(read_table(spark, data_dir, "stored_property"))


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate property pairs: the same home listed twice on the same day."""
    return matching.find_duplicate_pairs(read_table(spark, data_dir, "stored_property"))


def relisting_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same home by transitive matches on description or measurements."""
    return matching.cluster_relistings(
        read_table(spark, data_dir, "listings", spread=True)
    )


def area_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract missing areas from the listing description, and flag areas that conflict with it."""
    return check_stated_areas(read_table(spark, data_dir, "listings"))


def home_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one price history per home, spanning relistings under new ids."""
    return lifetimes.build_cluster_price_history(
        read_table(spark, data_dir, "listings", spread=True)
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time on market by transaction type and item type, treating active listings as right-censored."""
    return lifetimes.estimate_survival_curves(
        read_table(spark, data_dir, "listing_sightings")
    )
