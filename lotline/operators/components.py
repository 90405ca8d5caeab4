"""Connected components by iterative graph contraction.

In each iteration every node merges into the neighbour with the smallest hash, which shrinks the graph by a
constant factor, even for long paths (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions", 2018). An iteration uses only aggregations and lookup joins, so high-degree nodes do not cause
skew, and its result is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import lookup_join
from lotline.scratch import Stored, materialize_with_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph whose edges are bigint columns ``a`` and ``b``.

    Returns one row per ``node`` that has an edge to another node. Two nodes share a ``component``, the id of one
    of its members, if and only if a path connects them.
    """
    graph = _deduplicate_edges(edges)
    contractions = []
    while graph.rows or not contractions:
        contractions.append(_propagate_labels(graph.table, seed=len(contractions)))
        graph = _deduplicate_edges(
            _relabel(
                _relabel(graph.table, "a", contractions[-1]), "b", contractions[-1]
            )
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize_with_stats(
            _relabel(contraction.table, "component", labels)
        )
    return labels.table


def _deduplicate_edges(edges: DataFrame) -> Stored:
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize_with_stats(
        edges.filter(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()
    )


def _propagate_labels(edges: DataFrame, seed: int) -> Stored:
    def hash_node(column: str):
        return F.xxhash64(column, F.lit(seed))

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("component")
    )
    return materialize_with_stats(
        candidates.groupBy("node").agg(
            F.min_by("component", hash_node("component")).alias("component")
        )
    )


def _relabel(df: DataFrame, column: str, labels: Stored) -> DataFrame:
    label_lookup = labels.reshaped(labels.table.toDF(column, "_label"))
    return (
        lookup_join(df, label_lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
