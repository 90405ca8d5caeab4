"""Exact column profiling for exploring a data source and choosing its checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lotline.functions.columns import quoted
from lotline.functions.numbers import decimal_sum, ratio, total
from lotline.functions.text import digest, is_blank, technical_key
from lotline.operators.cleaning import try_cast_column, get_string_columns
from lotline.operators.frequencies import value_counts
from lotline.operators.quantiles import quantile, compute_value_ranks


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and distinct counts, min and max length, and mode as a string."""
    counts_df = value_counts(
        df, {name: quoted(name) for name in df.columns}, keep_nulls=True
    )
    # Add a zero count for every column so that an empty table still produces a profile.
    zeros_df = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("label"), F.lit(0).alias("rows")
    )
    value = F.col("value")
    mode = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("rows")).alias("fewer"), value))
    )
    return (
        counts_df.unionByName(zeros_df, allowMissingColumns=True)
        .groupBy(F.col("label").alias("column_name"))
        .agg(
            total("rows", value.isNull()).alias("null_count"),
            total("rows", is_blank(value)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            (-mode["fewer"]).alias("top_count"),
        )
    )


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return count, min, max, sum, mean, sample standard deviation and named exact quantiles per numeric column."""

    def sum_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        return (
            decimal_sum(name, data_type.scale)
            if isinstance(data_type, DecimalType)
            else F.sum(name)
        )

    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null_count"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
            sum_column(name).cast("double").alias("sum_value"),
            ratio(sum_column(name), F.count(name)).alias("mean_value"),
            F.stddev_samp(name).alias("stddev_value"),
        )
        for name in columns
    ]
    stats_df = df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    values_df = df.select(*(F.col(name).cast("double") for name in columns)).unpivot(
        [], None, "column_name", "value"
    )
    ranks_by_column = compute_value_ranks(values_df, ["column_name"], "value").groupBy(
        "column_name"
    )
    quantiles_df = ranks_by_column.agg(
        *(quantile("value", q).alias(name) for name, q in quantiles.items())
    )
    return stats_df.join(quantiles_df, "column_name", "left")


def schema_conformance(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Report whether each expected column exists, has the expected type and can be cast to it without data loss."""
    actual_types = dict(df.dtypes)

    def check_column(name: str, dtype: str) -> Column:
        lost_count = (
            F.count(quoted(name)) - F.count(try_cast_column(df, name, dtype))
            if name in actual_types
            else None
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("expected_type"),
            F.lit(name in actual_types).alias("present"),
            F.lit(actual_types.get(name) == dtype).alias("type_matches"),
            F.lit(lost_count).cast("long").alias("lost_count"),
        )

    results_df = df.agg(
        F.array(*(check_column(*item) for item in expected_types.items())).alias(
            "findings"
        )
    )
    return results_df.select(F.inline("findings")).withColumn(
        "success", F.col("lost_count").eqNullSafe(0)
    )


def find_key_collisions(
    df: DataFrame, key_columns: Sequence[str], key_name: str
) -> DataFrame:
    """Return technical keys shared by non-identical rows, where merging on the key would lose data.

    ``variant_count`` is the number of distinct rows per key. ``key_input_count`` is the number of distinct key
    column combinations, and exceeds 1 when skipping blank components gives different inputs the same hash.
    """
    hashed_columns = [
        name for name in get_string_columns(df) if name not in key_columns
    ]
    unhashed_columns = [
        quoted(name) for name in df.columns if name not in hashed_columns
    ]
    variants_df = df.groupBy(
        *unhashed_columns, digest(*map(quoted, hashed_columns))
    ).agg(F.count("*").alias("_rows"))
    inputs_df = variants_df.groupBy(*key_columns).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_variants")
    )
    return (
        inputs_df.groupBy(technical_key(key_columns).alias(key_name))
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_variants").alias("variant_count"),
            F.count("*").alias("key_input_count"),
        )
        .filter(F.col("variant_count") > 1)
    )
