"""Log-linear regression for positive targets, robust to placeholder values and typos in the training data.

The log target is a linear function of the features plus one effect per location. The linear part is fitted by
Spark ML in a single pass. Location cardinality is too high for that, so location effects are shrunken mean
residuals, stored in a lookup table. The two are fitted alternately, downweighting rows with large residuals.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import lookup_join
from lotline.scratch import Stored, materialize_with_stats

_NUM_HASH_FEATURES = 512
# Log-scale residual at which a row's weight is halved.
_OUTLIER_SCALE = 0.5
# Shrink each location effect as if the location had this many extra rows with zero residual.
_PRIOR_ROWS = 1.0
# Natural-log bounds that clamp every prediction to between 0.01 and about ten trillion.
_LOG_RANGE = (-4.6, 30.0)


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input features. Any may be null, and categories or locations unseen in training are allowed."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]
    place: Column

    def extract(self, df: DataFrame) -> DataFrame:
        """Add the ``_features`` and ``_place`` columns. Null numeric features become 0, with a presence indicator."""
        inputs = {
            f"_is_{name}": value.cast("string")
            for name, value in self.categories.items()
        }
        for name, value in self.numbers.items():
            inputs[f"_has_{name}"] = value.isNotNull().cast("double")
            inputs[f"_of_{name}"] = F.coalesce(value.cast("double"), F.lit(0.0))
        hasher = FeatureHasher(
            inputCols=list(inputs),
            outputCol="_features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        return hasher.transform(df.withColumns({**inputs, "_place": self.place})).drop(
            *inputs
        )


@dataclass(frozen=True)
class LogModel:
    """A fitted log-linear model. With no training rows, ``linear`` and ``places`` are None and it predicts 1."""

    features: FeatureSpec
    linear: LinearRegressionModel | None = None
    places: Stored | None = None

    def estimate(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as ``output_column``, rounded to two decimals. It is always finite and positive."""
        log_min, log_max = _LOG_RANGE
        clamped = F.least(
            F.greatest(F.col("_linear") + F.col("_effect"), F.lit(log_min)),
            F.lit(log_max),
        )
        return self.apply(self.features.extract(df)).select(
            *df.columns, F.round(F.exp(clamped), 2).alias(output_column)
        )

    def apply(self, featurized: DataFrame) -> DataFrame:
        """Add the two terms of the log prediction, ``_linear`` and ``_effect``."""
        scored = (
            self.linear.transform(featurized)
            if self.linear
            else featurized.withColumn("_linear", F.lit(0.0))
        )
        if self.places is None:
            return scored.withColumn("_effect", F.lit(0.0))
        return lookup_join(scored, self.places, "_place", "left").fillna(
            {"_effect": 0.0}
        )


def fit_log_model(
    training_data: DataFrame,
    target_column: str,
    features: FeatureSpec,
    num_iterations: int = 2,
) -> LogModel:
    """Fit a model on all rows of ``training_data``. Values in ``target_column`` must be positive."""
    featurized, row_count, _ = materialize_with_stats(
        features.extract(training_data).select(
            "_features", "_place", F.log(target_column).alias("_target")
        )
    )
    model = LogModel(features)
    if row_count == 0:
        return model

    regression = LinearRegression(
        featuresCol="_features",
        predictionCol="_linear",
        weightCol="weight",
        solver="normal",
        regParam=1e-3,
    )
    residual = F.col("_target") - F.col("_linear")
    weight = 1 / (1 + ((residual - F.col("_effect")) / _OUTLIER_SCALE) ** 2)
    for _ in range(num_iterations):
        labelled = model.apply(featurized).withColumns(
            {
                "label": F.col("_target") - F.col("_effect"),
                "weight": weight if model.linear else F.lit(1.0),
            }
        )
        model = LogModel(
            features, regression.fit(labelled.drop("_linear")), model.places
        )
        effect = F.sum(weight * residual) / (F.sum(weight) + _PRIOR_ROWS)
        location_effects = materialize_with_stats(
            model.apply(featurized).groupBy("_place").agg(effect.alias("_effect"))
        )
        model = LogModel(features, model.linear, location_effects)
    return model
