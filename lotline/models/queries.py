"""Entry points that fit the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.market.levels import priced
from lotline.models import price_structure
from lotline.models.anomalies import compute_anomaly_scores
from lotline.models.estimates import (
    impute_areas,
    fit_area_model,
    fit_price_model,
    is_held_out,
)
from lotline.models.item_types import fit_item_type_model, get_known_types
from lotline.models.segments import segment_sales
from lotline.operators.joins import lookup_join
from lotline.scratch import allocate_scratch_folder, materialize_with_stats
from lotline.sinks.files import write_files
from lotline.tables import read_table

__all__ = [
    "price_bounds_by_trimming",
    "zipcode_month_price_effects",
    "repeat_price_index",
    "price_estimate_model",
    "area_imputation_model",
    "item_type_classifier",
    "property_segments",
    "listing_anomaly_scores",
]


def _read_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_property")


def price_bounds_by_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive plausible bounds on each market's price per square metre by sigma clipping outliers."""
    return price_structure.compute_unit_price_bounds(_read_properties(spark, data_dir))


def zipcode_month_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of zip code, month and item type on the sale price per square metre."""
    transaction_types = read_table(spark, data_dir, "stored_transaction_type")
    return price_structure.estimate_price_effects(
        _read_properties(spark, data_dir), transaction_types
    )


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly index of asking prices from successive prices of the same property."""
    return price_structure.compute_repeat_sales_index(
        read_table(spark, data_dir, "stored_price_history")
    )


def price_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model on 80% of the properties and predict asking prices for the 20% holdout set."""
    priced_properties = priced(_read_properties(spark, data_dir))
    in_holdout = is_held_out("id_property")
    predictions = fit_price_model(priced_properties.filter(~in_holdout)).estimate(
        priced_properties.filter(in_holdout), "estimated_price"
    )
    return predictions.select("id_property", "price", "estimated_price")


def area_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the properties with missing areas imputed, and return predictions for those and the 20% holdout set."""
    properties = _read_properties(spark, data_dir)
    in_holdout = is_held_out("id_property")
    predictions = fit_area_model(properties.filter(~in_holdout)).estimate(
        properties, "estimated_area"
    )
    write_files(
        impute_areas(predictions), allocate_scratch_folder(spark, "property_with_areas")
    )
    row_role = F.when(F.col("area") > 0, F.when(in_holdout, "held_out")).otherwise(
        "missing"
    )
    return predictions.filter(row_role.isNotNull()).select(
        "id_property", row_role.alias("row_role"), "area", "estimated_area"
    )


def item_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on 80% of the listings and predict item types for holdout and unlabelled listings."""
    listings = read_table(spark, data_dir, "listings", spread=True)
    in_holdout = is_held_out("listing_id")
    model = fit_item_type_model(listings.filter(~in_holdout))
    row_role = F.when(F.col("known_type").isNull(), "unlabelled").when(
        in_holdout, "held_out"
    )
    listing_roles = get_known_types(listings).select(
        "listing_id", row_role.alias("row_role"), "known_type"
    )
    scoring_set = materialize_with_stats(listing_roles.dropna(subset=["row_role"]))
    return scoring_set.table.join(
        model.predict(lookup_join(listings, scoring_set, "listing_id", "left_semi")),
        "listing_id",
    )


def property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the properties for sale into eight segments by price, area and room count."""
    return segment_sales(
        _read_properties(spark, data_dir),
        read_table(spark, data_dir, "stored_transaction_type"),
    )


def listing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the listings by how anomalous their combination of values is."""
    return compute_anomaly_scores(read_table(spark, data_dir, "listings"))
