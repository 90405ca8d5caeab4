"""Compute value frequencies for multiple columns in a single scan and shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import any_of


def value_counts(
    df: DataFrame, expressions: Mapping[str | int, Column], keep_nulls: bool = False
) -> DataFrame:
    """Count occurrences of each distinct value per labelled expression, returning ``label``, ``value`` and ``rows``.

    Values are grouped in their native type and cast to string after aggregation, once per distinct value.
    """
    values_df = df.select(
        *(expr.alias(f"value_{i}") for i, expr in enumerate(expressions.values()))
    )
    data_types = list(dict.fromkeys(field.dataType for field in values_df.schema))
    typed_cols = [f"slot_{i}" for i in range(len(data_types))]
    entries = [
        F.struct(
            F.lit(label).alias("label"),
            *(
                (
                    F.col(field.name) if field.dataType == data_type else F.lit(None)
                ).alias(name)
                for name, data_type in zip(typed_cols, data_types)
            ),
        )
        for label, field in zip(expressions, values_df.schema)
    ]
    unpivoted_df = values_df.select(F.inline(F.array(*entries)))
    if not keep_nulls:
        unpivoted_df = unpivoted_df.filter(
            any_of(F.col(name).isNotNull() for name in typed_cols)
        )
    value_str = F.coalesce(*(F.col(name).cast("string") for name in typed_cols))
    return (
        unpivoted_df.groupBy("label", *typed_cols)
        .agg(F.count("*").alias("rows"))
        .select("label", value_str.alias("value"), "rows")
    )
