"""Dimension tables: distinct labels with consecutive surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline import settings
from lotline.functions.columns import as_list
from lotline.operators.joins import join_on, lookup_join
from lotline.operators.numbering import number_rows
from lotline.scratch import Stored, materialize_with_stats


def assign_dimension_ids(
    df: DataFrame, columns_by_id: Mapping[str, Sequence[str]]
) -> Stored:
    """Assign surrogate keys for several dimensions in a single scan of ``df``.

    ``columns_by_id`` maps each id column to its label columns. The result has one row per distinct
    combination of all labels. Ids start at 1 and follow label order, nulls first.
    """
    label_columns = dict.fromkeys(
        column for columns in columns_by_id.values() for column in columns
    )
    combinations, row_count, size_bytes = materialize_with_stats(
        df.select(*label_columns).distinct()
    )
    if row_count <= settings.task_rows(df.sparkSession):
        # The measured row count is small enough to rank the labels in a single task.
        ranks = {
            name: F.dense_rank().over(Window.orderBy(*columns)).cast("long")
            for name, columns in columns_by_id.items()
        }
        return Stored(
            combinations.coalesce(1).withColumns(ranks),
            row_count,
            size_bytes + 8 * len(columns_by_id) * row_count,
        )

    keyed = combinations
    for name, columns in columns_by_id.items():
        dimension = number_rows(combinations.select(*columns).distinct(), columns, name)
        keyed = lookup_join(keyed, dimension, columns, match_nulls=True)
    return materialize_with_stats(keyed)


def build_dimension_table(
    df: DataFrame, columns: str | Sequence[str], id_column: str
) -> DataFrame:
    """Return the distinct values of one or more columns, each with a surrogate key."""
    return assign_dimension_ids(df, {id_column: as_list(columns)}).table.select(
        id_column, *as_list(columns)
    )


def next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    return (df.agg(F.max(id_column)).first()[0] or 0) + 1


def find_new_members(
    dimension: DataFrame, labels: DataFrame, id_column: str
) -> DataFrame:
    """Return rows for the ``labels`` missing from ``dimension``, numbered after its maximum id in label order."""
    new_labels = join_on(
        labels.distinct(), dimension, labels.columns, "left_anti", match_nulls=True
    )
    offset_id = F.col(id_column) + (next_id(dimension, id_column) - 1)
    return (
        build_dimension_table(new_labels, labels.columns, id_column)
        .withColumn(id_column, offset_id)
        .to(dimension.schema)
    )
