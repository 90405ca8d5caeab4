"""Detect contextual anomalies: listings with an unlikely combination of valid values, such as a nine-room studio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import parse_plain_decimal, ratio
from lotline.layers.silver import clean_label
from lotline.operators.joins import lookup_join
from lotline.operators.numbering import number_rows, add_unique_ids
from lotline.operators.ranking import first_row_per_group
from lotline.scratch import materialize

# Maps each scored feature to the context features that it is conditioned on.
_CONTEXT_FEATURES = {
    "price": ["deal", "item_type", "area"],
    "unit_price": ["deal", "item_type", "city"],
    "area": ["item_type", "rooms"],
    "rooms": ["item_type", "item_subtype"],
    "floor": ["item_type"],
    "site_area": ["item_type"],
    "build_year": ["is_new"],
    "department": ["city"],
}


def _build_binned_features() -> dict[str, Column]:
    def to_log2_bin(value: Column) -> Column:
        return F.when(value > 0, F.floor(F.log2(value))).when(value <= 0, -99)

    return {
        "deal": clean_label("transaction_type"),
        "item_type": clean_label("item_type"),
        "item_subtype": clean_label("item_subtype"),
        "city": F.col("city"),
        "is_new": F.col("is_new_construction"),
        "price": to_log2_bin(F.col("price")),
        "unit_price": to_log2_bin(ratio("price", "area")),
        "area": to_log2_bin(F.col("area")),
        "rooms": F.col("room_count"),
        "floor": to_log2_bin(F.col("floor") + 1),
        "site_area": to_log2_bin(F.col("site_area")),
        "build_year": F.floor(F.col("build_year") / 20),
        "department": F.substring("zipcode", 1, 2),
    }


def compute_anomaly_scores(listings: DataFrame) -> DataFrame:
    """Rank all listings by the score of their most anomalous version.

    Features are binned. A feature's score is the log of how much rarer its bin is than that of a typical
    listing with the same context, so a rare context alone does not make a value anomalous. The
    ``anomaly_score`` is the sum of the feature scores, and ``main_reason`` names the highest-scoring feature.
    """
    features = _build_binned_features()
    binned = (
        listings.filter(F.col("listing_id") > 0)
        .withColumn("area", parse_plain_decimal("area", "double"))
        .withColumns(features)
    )
    bin_hashes = [
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in features
    ]
    # Deduplicate versions with identical bins so that a listing cannot inflate the frequency of its own values.
    versions = add_unique_ids(
        binned.select("listing_id", *bin_hashes).distinct(), "version"
    )
    feature_structs = [
        F.struct(
            F.lit(index).alias("trait"),
            F.xxhash64(F.lit(index), *map(F.zeroifnull, context_columns)).alias(
                "context"
            ),
            F.col(name).alias("bin"),
        )
        for index, (name, context_columns) in enumerate(_CONTEXT_FEATURES.items())
    ]
    observations = versions.select(
        "listing_id", "version", F.inline(F.array(*feature_structs))
    )

    bin_count = F.col("rows")
    expected_count = F.col("typical_rows")
    bin_counts = materialize(
        observations.dropna()
        .groupBy("context", "bin")
        .agg(F.count("*").cast("double").alias("rows"))
    )
    expected_counts = bin_counts.groupBy("context").agg(
        (F.sum(bin_count * bin_count) / F.sum(bin_count)).alias("typical_rows")
    )
    rare_bins = lookup_join(bin_counts, expected_counts, "context").filter(
        bin_count < expected_count
    )
    bin_scores = rare_bins.select(
        "context", "bin", F.log(expected_count / bin_count).alias("surprise")
    )

    # The 1e-9 term is only a tie-breaker between features.
    top_feature_index = F.max_by("trait", F.col("surprise") - 1e-9 * F.col("trait"))
    version_scores = (
        lookup_join(observations, bin_scores, ["context", "bin"], "left")
        .groupBy("listing_id", "version")
        .agg(
            F.round(F.sum(F.zeroifnull("surprise")), 6).alias("anomaly_score"),
            F.get(F.lit(list(_CONTEXT_FEATURES)), top_feature_index).alias(
                "main_reason"
            ),
        )
    )
    listing_scores = materialize(
        first_row_per_group(
            version_scores, ["listing_id"], [F.desc("anomaly_score"), "main_reason"]
        ).drop("version")
    )
    return number_rows(
        listing_scores, [F.desc("anomaly_score"), "listing_id"], "anomaly_rank"
    )
