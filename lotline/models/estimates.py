"""Regression models that estimate a property's price and area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.market.levels import priced
from lotline.market.trends import PLACEHOLDER_PRICE
from lotline.models.regression import FeatureSpec, LogModel, fit_log_model
from lotline.tables import PROPERTY_TYPES

_FLAG_COLUMNS = [
    "has_garden",
    "has_passenger_lift",
    "is_new_construction",
    "has_cellar",
]
_MAX_AREA = 99_999_999.0


def is_held_out(id_column: str) -> Column:
    """Return true for ids divisible by 5, which form the holdout set for model evaluation."""
    return F.col(id_column) % 5 == 0


def _null_if_out_of_range(
    column: str, lower_bound: float, upper_bound: float
) -> Column:
    return F.when(F.col(column).between(lower_bound, upper_bound), F.col(column))


def _build_property_features(**extra_numeric_features: Column) -> FeatureSpec:
    return FeatureSpec(
        numbers={
            **extra_numeric_features,
            "rooms": F.log(_null_if_out_of_range("room_count", 1, 30)),
            "site_area": F.log(_null_if_out_of_range("site_area", 1, 1e7)),
            "floor": _null_if_out_of_range("floor", -5, 60),
            "age": (2000 - _null_if_out_of_range("build_year", 1000, 2100)) / 100,
            "start": F.when(
                F.year("start_date").between(1990, 2100),
                (F.unix_date("start_date") - 20_000) / 365,
            ),
        },
        categories={
            "deal": F.col("id_transaction_type"),
            "type": F.col("id_item_type"),
            "subtype": F.col("id_item_sub_type"),
            "market": F.concat_ws("/", "id_transaction_type", "id_item_type"),
            **{
                flag: F.when(F.col(flag).isin("True", "False"), F.col(flag))
                for flag in _FLAG_COLUMNS
            },
        },
        place=F.trim("city"),
    )


def fit_price_model(properties: DataFrame) -> LogModel:
    """Fit a model that predicts asking price from location, size, type, date and other attributes."""
    return fit_log_model(
        priced(properties),
        "price",
        _build_property_features(area=F.log(_null_if_out_of_range("area", 1, 1e6))),
    )


def fit_area_model(properties: DataFrame) -> LogModel:
    """Fit a model that predicts area, training on the properties with a positive area."""
    features = _build_property_features(
        price=F.log(_null_if_out_of_range("price", 2, PLACEHOLDER_PRICE - 1))
    )
    return fit_log_model(properties.filter(F.col("area") > 0), "area", features)


def impute_areas(predictions: DataFrame) -> DataFrame:
    """Replace null or non-positive areas with ``estimated_area``, and flag them in ``area_is_estimate``."""
    is_missing = F.col("area").isNull() | (F.col("area") <= 0)
    capped_estimate = F.least("estimated_area", F.lit(_MAX_AREA)).cast(
        PROPERTY_TYPES["area"]
    )
    imputed_columns = {
        "area": F.when(is_missing, capped_estimate).otherwise(F.col("area")),
        "area_is_estimate": is_missing,
    }
    return predictions.withColumns(imputed_columns).drop("estimated_area")
