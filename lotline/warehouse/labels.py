"""Look up, audit and append dimension labels while preserving existing surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.layers.silver import LABEL_COLUMNS, clean_label
from lotline.operators.dimensions import find_new_members
from lotline.operators.joins import lookup_join
from lotline.scratch import materialize
from lotline.sinks.versioned import VersionedTable
from lotline.warehouse.schema import DIMENSIONS


def item_type_ids(item_types: DataFrame) -> DataFrame:
    """Map each ``item_type`` label to its ``id_item_type``, using the smallest id for duplicate labels."""
    by_label = item_types.groupBy(F.col("libelle_item_ty").alias("item_type"))
    return by_label.agg(F.min("id_item_type").alias("id_item_type"))


def filter_by_deal_type(
    properties: DataFrame, transaction_types: DataFrame, *deal_types: str
) -> DataFrame:
    """Filter properties to the given transaction type labels and add the label as ``deal``."""
    labels = transaction_types.select(
        "id_transaction_type", F.col("libelle_transaction_type").alias("deal")
    )
    return lookup_join(
        properties,
        labels.filter(F.col("deal").isin(*deal_types)),
        "id_transaction_type",
    )


def find_type_conflicts(properties: DataFrame, subtypes: DataFrame) -> DataFrame:
    """Find (subtype, item type) id pairs where the subtype has a different parent, which foreign keys do not catch."""
    pair_counts = properties.groupBy("id_item_sub_type", "id_item_type").agg(
        F.count("*").alias("property_count")
    )
    subtype_parents = subtypes.toDF("id_item_sub_type", "item_subtype", "parent_id")
    return pair_counts.join(subtype_parents, "id_item_sub_type").filter(
        F.col("id_item_type") != F.col("parent_id")
    )


def extend_dimensions(tables: Mapping[str, VersionedTable], raw_df: DataFrame) -> None:
    """Append new labels from ``raw_df`` to the three dimension tables, loading parents before children."""
    valid_df = raw_df.filter(F.col("listing_id") > 0)
    labels = materialize(
        valid_df.select(
            *(clean_label(name).alias(name) for name in LABEL_COLUMNS)
        ).distinct()
    )
    for dimension in DIMENSIONS:
        if dimension.parents:
            labels = lookup_join(
                labels, item_type_ids(tables["item_type"].read()), "item_type"
            )
        table = tables[dimension.name]
        incoming_df = labels.select(
            F.col(dimension.source).alias(dimension.label), *dimension.parents
        )
        table.append(find_new_members(table.read(), incoming_df, dimension.id))
