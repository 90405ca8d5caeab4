"""A configurable reader for any format that Spark supports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotline import settings
from lotline.functions.columns import as_list

# CSV dialect for listing deliveries: quotes are escaped by doubling, and quoted fields may span lines.
CSV_FIELD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": ""}
CSV_OPTIONS = {
    **CSV_FIELD_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_input(
    spark: SparkSession,
    uri: str | Sequence[str] | None = None,
    format: str = "csv",
    options: Mapping[str, object] | None = None,
    ddl_schema: str | None = None,
    columns: Mapping[str, object] | None = None,
    filter_on: str | None = None,
) -> DataFrame:
    """Read a source, select columns, then filter rows.

    ``uri`` is a path, a list of paths, or ``None`` for sources configured through ``options``, such as ``jdbc``.
    ``ddl_schema`` is applied to CSV files by position, and unparseable fields become null.
    See :func:`select_columns` for ``columns``. ``filter_on`` is a SQL predicate.
    """
    defaults = (
        {"maxColumns": settings.max_csv_fields(spark)}
        if format.lower() == "csv"
        else {}
    )
    reader = spark.read.format(format).options(**defaults).options(**(options or {}))
    if ddl_schema:
        reader = reader.schema(ddl_schema)
    df = select_columns(reader.load(as_list(uri) or None), columns)
    return df.filter(filter_on) if filter_on else df


def select_columns(df: DataFrame, selector: Mapping[str, object] | None) -> DataFrame:
    """Apply ``{"type": "include", "list": SQL expressions}`` or ``{"type": "exclude", "list": names}``."""
    match selector:
        case None:
            return df
        case {"type": "include", "list": expressions}:
            return df.selectExpr(*as_list(expressions))
        case {"type": "exclude", "list": names}:
            return df.drop(*as_list(names))
    raise ValueError(
        f"A column selector needs a list and the type 'include' or 'exclude', not {selector!r}"
    )
