"""Market segmentation by k-means clustering on price, area and room count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.scratch import materialize
from lotline.warehouse.labels import filter_by_deal_type


def segment_sales(
    properties: DataFrame,
    transaction_types: DataFrame,
    num_segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Assign each valid property for sale a ``segment``, numbered from 1 by ascending price, and ``segment_size``."""
    features = {
        "price": F.log("price"),
        "area": F.log("area"),
        "rooms": F.col("room_count").cast("double"),
    }
    sales = materialize(
        filter_by_deal_type(properties, transaction_types, "SELL")
        .filter(
            F.col("price").between(1_000, 100_000_000)
            & (F.col("area") > 0)
            & F.col("room_count").between(1, 30)
        )
        .select("id_property", *(value.alias(name) for name, value in features.items()))
    )
    feature_stats = sales.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in features)
    ).first()
    if feature_stats["price"][0] is None:
        return sales.select(
            "id_property",
            F.lit(1).alias("segment"),
            F.lit(0).cast("long").alias("segment_size"),
        )

    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    feature_vectors = sales.select(
        "id_property", array_to_vector(F.array(*scaled_features)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02).fit(
        feature_vectors
    )

    centroid_prices = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(
        range(len(centroid_prices)), key=centroid_prices.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_price), F.col("prediction")).cast(
        "int"
    )
    cluster_sizes = F.lit(model.summary.clusterSizes).cast("array<bigint>")
    return model.transform(feature_vectors).select(
        "id_property",
        segment.alias("segment"),
        cluster_sizes[F.col("prediction")].alias("segment_size"),
    )
