"""Strict number parsing and arithmetic that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName, as_column

PLAIN_DECIMAL_PATTERN = r"\A *+-?\d++(\.\d++)? *+\z"


def parse_plain_decimal(value: ColumnOrName, data_type: str) -> Column:
    """Parse a plain decimal such as ``-45.5``, rounding half up. Return null for other notations or on overflow."""
    text = as_column(value)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(data_type))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return ratio(as_column(numerator) * 100.0, denominator)


def total(counts: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``counts``, optionally filtered by ``where``. Return 0 instead of null if there is nothing to sum."""
    filtered_counts = (
        as_column(counts) if where is None else F.when(where, as_column(counts))
    )
    return F.coalesce(F.sum(filtered_counts), F.lit(0))


def decimal_sum(value: ColumnOrName, scale: int) -> Column:
    """Sum exactly with 38-digit precision. Spark's default precision can overflow beyond ten billion large values."""
    return F.sum(as_column(value).cast(f"decimal(38,{scale})"))


def is_within_bounds(
    value: ColumnOrName,
    min_value=None,
    max_value=None,
    strict_min=False,
    strict_max=False,
) -> Column:
    """Check whether a value is within optional lower and upper bounds. Return null for null input."""
    value = as_column(value)
    in_bounds = F.when(value.isNotNull(), True)
    if min_value is not None:
        in_bounds &= value > min_value if strict_min else value >= min_value
    if max_value is not None:
        in_bounds &= value < max_value if strict_max else value <= max_value
    return in_bounds
