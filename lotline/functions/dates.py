"""Strict date parsing and date helpers that are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName, as_column

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN + r"T\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_BASIC_PREFIX_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
_SECONDS_PER_DAY = 86400

# The Spark datetime pattern for each strftime directive. As in strptime, leading zeros are optional.
_STRFTIME_PATTERNS = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "M",
    "%b": "MMM",
    "%B": "MMMM",
    "%d": "d",
    "%j": "D",
    "%H": "H",
    "%I": "h",
    "%p": "a",
    "%M": "m",
    "%S": "s",
    "%f": "SSSSSS",
    "%z": "[XXX][XX]",
}


def real_day(value: ColumnOrName) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format. Return null for anything else."""
    text = as_column(value)
    return F.when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_iso_timestamp(value: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an offset, in extended or basic format. Return null for anything else."""
    text = F.regexp_replace(
        as_column(value), _ISO_BASIC_PREFIX_PATTERN + r"(\d\d)", "$1-$2-$3T$4:$5:$6"
    )
    text = F.regexp_replace(text, _ISO_BASIC_PREFIX_PATTERN + "(?!:)", "$1-$2-$3T$4:$5")
    with_seconds = F.regexp_replace(
        F.translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(to_utc_date(timestamp), "week")


def to_spark_datetime_pattern(strftime_format: str) -> str:
    """Convert a strftime format such as ``%d/%m/%Y`` to a Spark datetime pattern."""
    tokens = [token for token in re.split(r"(%.)", strftime_format) if token]
    needs_fixed_width = (
        re.search(r"%[mdHIMS]%[YymdHIMS]|%[Yy]%[md]", strftime_format) is not None
    )
    pattern = ""
    for token in tokens:
        if not token.startswith("%"):
            pattern += "'" + token.replace("'", "''") + "'"
        elif token not in _STRFTIME_PATTERNS:
            raise ValueError(
                f"Unsupported directive {token} in date format {strftime_format!r}"
            )
        else:
            # Numeric fields with no separator between them must be fixed-width to parse unambiguously.
            pattern += _STRFTIME_PATTERNS[token] * (
                2 if needs_fixed_width and token[1] in "mdHIMS" else 1
            )
    return pattern
