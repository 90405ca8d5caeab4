"""Row-level cleaning and key generation. Nothing here shuffles, so it all works on streaming DataFrames too."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import as_list, quoted
from lotline.functions.dates import real_day
from lotline.functions.numbers import parse_plain_decimal
from lotline.functions.text import (
    ENUM_PREFIXES,
    extract_enum_label,
    null_if_blank,
    technical_key,
)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def blank_to_null(
    df: DataFrame, columns: str | Sequence[str] | None = None
) -> DataFrame:
    """Replace empty and all-space strings with null, by default in every string column."""
    column_names = get_string_columns(df) if columns is None else as_list(columns)
    return df.withColumns({name: null_if_blank(quoted(name)) for name in column_names})


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the behaviour of the CSV reader."""
    return df.replace("", None, get_string_columns(df))


def fill_nulls(df: DataFrame, fill_values: Mapping[str, object] | None) -> DataFrame:
    """Replace nulls in each named column with its fill value. Blank strings are left unchanged."""
    return df.fillna(dict(fill_values)) if fill_values else df


def strip_enum_prefixes(
    df: DataFrame, columns: str | Sequence[str], prefixes: Sequence[str] = ENUM_PREFIXES
) -> DataFrame:
    """Keep only the last part of prefixed enum values in the named columns."""
    return df.withColumns(
        {name: extract_enum_label(quoted(name), prefixes) for name in as_list(columns)}
    )


def keep_valid_ids(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose id is null, zero or negative."""
    return df.filter(F.col(column) > 0)


def add_audit_columns(
    df: DataFrame, expressions: Mapping[str, str] | None
) -> DataFrame:
    """Add or replace columns from SQL expressions, in order, so that each can reference the earlier ones."""
    return reduce(
        lambda acc, name: acc.withColumn(name, F.expr(expressions[name])),
        expressions or {},
        df,
    )


def add_technical_keys(
    df: DataFrame,
    keys: Mapping[str, Sequence[str]] | None,
    null_marker: str | None = None,
) -> DataFrame:
    """Prepend one hash key column per entry of ``keys``, which maps key names to source columns."""
    if not keys:
        return df
    hash_keys = [
        technical_key(as_list(columns), null_marker).alias(name)
        for name, columns in keys.items()
    ]
    return df.select(
        *hash_keys, *(quoted(name) for name in df.columns if name not in keys)
    )


def preprocess(
    df: DataFrame,
    audit_columns: Mapping[str, str] | None = None,
    technical_keys: Mapping[str, Sequence[str]] | None = None,
    filter_condition: str | None = None,
) -> DataFrame:
    """Add audit columns, then technical keys, then filter. Each stage is optional."""
    keyed = df.transform(add_audit_columns, audit_columns).transform(
        add_technical_keys, technical_keys
    )
    return keyed.filter(filter_condition) if filter_condition else keyed


def try_cast_column(df: DataFrame, column: str, data_type: str) -> Column:
    """Cast a column to ``data_type``, returning null for values that cannot be cast.

    Date strings must be valid dates in exactly ``yyyy-MM-dd`` format, and decimal strings must use plain notation.
    """
    value = quoted(column)
    if column in get_string_columns(df):
        if data_type == "date":
            return real_day(value)
        if data_type.startswith("decimal"):
            return parse_plain_decimal(value, data_type)
    return value.try_cast(data_type)


def conform_types(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast the named columns. A value that cannot be cast becomes null, or fails the job if ``strict``."""

    def cast_column(name: str) -> Column:
        value = try_cast_column(df, name, types[name])
        if not strict:
            return value
        error_message = F.concat(
            F.lit(f"{name} does not convert to {types[name]}: "),
            quoted(name).cast("string"),
        )
        return F.when(
            quoted(name).isNotNull(), F.coalesce(value, F.raise_error(error_message))
        )

    return df.withColumns(
        {
            name: cast_column(name)
            for name in types
            if (name, types[name]) not in df.dtypes
        }
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def stack_tables(origin_column: str = "origin", **tables: DataFrame) -> DataFrame:
    """Union the named tables, recording each row's source table in ``origin_column``."""
    return union_all(
        [
            table.select(F.lit(name).alias(origin_column), "*")
            for name, table in tables.items()
        ]
    )
