"""Naive Bayes classifier that predicts a listing's item type from its description and attributes."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.layers.silver import UNKNOWN
from lotline.operators.joins import lookup_join
from lotline.operators.partitions import limit_partitions
from lotline.scratch import materialize_with_stats

_NUM_HASH_FEATURES = 2**15
_SIZE_COLUMNS = ["area", "price", "site_area"]
_ATTRIBUTE_COLUMNS = [
    "room_count",
    "floor",
    "balcony_count",
    "terrace_count",
    "has_garden",
    "has_passenger_lift",
    "has_cellar",
]


def get_known_types(listings: DataFrame) -> DataFrame:
    """Return each listing's number of ``versions`` and its ``known_type``, the alphabetically first valid label."""
    label = F.nullif(
        F.regexp_extract("item_type", r"\AITEM_TYPE\.([A-Z]+)\z", 1), F.lit("")
    )
    listing_groups = listings.filter(F.col("listing_id") > 0).groupBy("listing_id")
    return listing_groups.agg(
        F.min(label).alias("known_type"), F.count("*").alias("versions")
    )


def _build_tokens() -> Column:
    """Build tokens from description words of three or more letters, log2-binned sizes and attribute values."""
    word_tokens = F.regexp_extract_all(
        F.coalesce("description_fr", F.lit("")), F.lit(r"\p{L}{3,}"), 0
    )
    size_tokens = [
        F.concat_ws("=", F.lit(name), F.floor(F.log2(F.col(name).try_cast("double"))))
        for name in _SIZE_COLUMNS
    ]
    attribute_tokens = [
        F.concat_ws("=", F.lit(name), name) for name in _ATTRIBUTE_COLUMNS
    ]
    return F.concat(word_tokens, F.array(*size_tokens, *attribute_tokens))


def _vectorize_listings(listings: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(listings.withColumn("tokens", _build_tokens()))


@dataclass(frozen=True)
class ItemTypeModel:
    """The class labels seen in training and the fitted classifier, which is None with fewer than two labels."""

    labels: list[str]
    classifier: NaiveBayesModel | None

    def predict(self, listings: DataFrame) -> DataFrame:
        """Return one ``predicted_type`` per listing by summing class scores across its versions."""
        if self.classifier is None:
            return listings.select(
                "listing_id", F.lit([*self.labels, UNKNOWN][0]).alias("predicted_type")
            ).distinct()
        scored = self.classifier.transform(_vectorize_listings(listings)).withColumn(
            "scores", vector_to_array("scores")
        )
        class_scores = F.array(
            *(F.sum(F.col("scores")[index]) for index in range(len(self.labels)))
        )
        best_position = F.array_position(class_scores, F.array_max(class_scores)).cast(
            "int"
        )
        return scored.groupBy("listing_id").agg(
            F.element_at(F.lit(self.labels), best_position).alias("predicted_type")
        )


def fit_item_type_model(listings: DataFrame, max_types: int = 500) -> ItemTypeModel:
    """Train on all versions of the listings with a known type, giving every listing the same total weight.

    The model stores a row of weights per type, so more than ``max_types`` types raise a ``ValueError``.
    """
    known_types = materialize_with_stats(get_known_types(listings).dropna())
    labels = sorted(
        row.known_type
        for row in known_types.table.select("known_type").distinct().take(max_types + 1)
    )
    if len(labels) > max_types:
        raise ValueError(
            f"There are more than {max_types} item types; clean the labels or raise max_types"
        )
    if len(labels) < 2:
        return ItemTypeModel(labels, None)
    training_data = _vectorize_listings(
        lookup_join(listings, known_types, "listing_id")
    ).withColumns(
        {
            "label": F.array_position(F.lit(labels), F.col("known_type")) - 1,
            "weight": 1 / F.col("versions"),
        }
    )
    naive_bayes = NaiveBayes(
        smoothing=0.01,
        weightCol="weight",
        rawPredictionCol="scores",
        probabilityCol="",
        predictionCol="",
    )
    return ItemTypeModel(labels, naive_bayes.fit(limit_partitions(training_data)))
