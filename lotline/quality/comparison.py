"""Compare the keys of two tables using counts instead of a join, so duplicate keys cause no fan-out."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.numbers import total
from lotline.operators.cleaning import union_all


def compare_key_counts(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for each ``key`` in either table, including null."""
    keys_df = left.select(
        F.col(left_key).alias("key"), F.lit(True).alias("on_left")
    ).union(right.select(right_key, F.lit(False)))
    on_left = F.col("on_left")
    return keys_df.groupBy("key").agg(
        F.count_if(on_left).alias("left_rows"), F.count_if(~on_left).alias("right_rows")
    )


def compare_tables(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return a one-row summary of whether the row counts match and every non-null left key exists in ``right``."""
    is_missing = F.col("key").isNotNull() & (F.col("right_rows") == 0)
    return compare_key_counts(left, right, left_key, right_key).agg(
        total("left_rows").alias("left_rows"),
        total("right_rows").alias("right_rows"),
        (total("left_rows") == total("right_rows")).alias("same_row_count"),
        total("left_rows", F.col("key").isNotNull()).alias("considered_count"),
        total("left_rows", is_missing).alias("unexpected_count"),
        F.count_if(is_missing).alias("missing_ids"),
        (F.count_if(is_missing) == 0).alias("contained"),
    )


def compare_named_tables(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    pairs: Sequence[Mapping[str, str]],
) -> DataFrame:
    """Return one comparison row per ``{"left": name, "right": name}`` pair. ``keys`` maps tables to key columns."""

    def compare_pair(left: str, right: str) -> DataFrame:
        summary_df = compare_tables(
            tables[left], tables[right], keys[left], keys[right]
        )
        return summary_df.select(
            F.lit(left).alias("left_table"), F.lit(right).alias("right_table"), "*"
        )

    return union_all([compare_pair(**pair) for pair in pairs])
