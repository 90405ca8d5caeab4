"""Infer the types of string columns for deliveries that have no schema.

Spark's ``inferSchema`` option also works with any input, but it trims values, guesses timestamps and
reports no column statistics. These rules are strict and check every value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import quoted
from lotline.functions.dates import real_day

_KIND_PATTERNS = {
    "integer": r"\A[+-]?\d++\z",
    "number": r"\A([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN)\z",
    "boolean": r"\A(?i:true|false)\z",
}
# One bit per kind, in order of precedence. A value sets the bit of every kind it matches.
_KIND_BITS = {"integer": 1, "number": 2, "boolean": 4, "date": 8}
_KIND_TYPES = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "date": "date",
    "text": "string",
}


def infer_kinds(df: DataFrame) -> DataFrame:
    """Return a row per column: ``column_position``, ``column_name``, ``kind``, ``filled_count`` and ``max_length``.

    ``kind`` is the first of integer, number, boolean and date to match all non-null values, falling back to text.
    """
    values_df = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("position", "text")
    ).dropna()
    # Add a null placeholder per column so that all-null columns still appear in the result.
    placeholders_df = df.sparkSession.range(len(df.columns)).select(
        F.col("id").cast("int"), F.lit(None)
    )
    common_mask = F.bit_and(_matching_kinds_bitmask(F.col("text")))
    candidate_kinds = [
        F.when(common_mask.bitwiseAND(bit) > 0, kind)
        for kind, bit in _KIND_BITS.items()
    ]
    return (
        values_df.union(placeholders_df)
        .groupBy((F.col("position") + 1).alias("column_position"))
        .agg(
            F.element_at(F.lit(df.columns), F.col("column_position")).alias(
                "column_name"
            ),
            F.coalesce(*candidate_kinds, F.lit("text")).alias("kind"),
            F.count("text").alias("filled_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def apply_kinds(df: DataFrame, kinds_df: DataFrame) -> DataFrame:
    """Cast each column to its inferred type. Long integers use a wider type to avoid losing precision."""
    types = {}
    for column in kinds_df.collect():
        types[column.column_name] = _KIND_TYPES[column.kind]
        if column.kind == "integer" and column.max_length > 18:
            types[column.column_name] = (
                "decimal(38,0)" if column.max_length <= 38 else "string"
            )
    return df.withColumns(
        {name: quoted(name).cast(data_type) for name, data_type in types.items()}
    )


def _matching_kinds_bitmask(text: Column) -> Column:
    return (
        F.when(
            text.rlike(_KIND_PATTERNS["integer"]),
            _KIND_BITS["integer"] | _KIND_BITS["number"],
        )
        .when(text.rlike(_KIND_PATTERNS["number"]), _KIND_BITS["number"])
        .when(text.rlike(_KIND_PATTERNS["boolean"]), _KIND_BITS["boolean"])
        .when(real_day(text).isNotNull(), _KIND_BITS["date"])
        .when(text.isNotNull(), 0)
    )
