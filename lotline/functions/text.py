"""String helpers for blank values, enum labels, zip codes and hash keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import ColumnOrName, any_of, as_column

# Prefixes that the source system adds to its enum labels.
ENUM_PREFIXES = ("ITEM_TYPE.", "TRANSACTION_TYPE.")
# Delimiter used to concatenate the parts of a surrogate key before hashing.
KEY_SEPARATOR = "^"
# A valid zip code starts with five digits; a suffix such as CEDEX may follow.
ZIPCODE_PREFIX_PATTERN = r"^\d{5}"


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a value is empty or contains only spaces. Tabs and line breaks do not count as blank."""
    return F.trim(as_column(value).cast("string")) == ""


def null_if_blank(value: ColumnOrName) -> Column:
    """Replace blank values with null. Other values are returned unchanged, without trimming."""
    return F.when(~is_blank(value), as_column(value))


def extract_enum_label(
    value: ColumnOrName, prefixes: Sequence[str] = ENUM_PREFIXES
) -> Column:
    """Shorten ``ITEM_TYPE.HOUSE.VILLA`` to ``VILLA``. A bare prefix and unprefixed values stay."""
    text = as_column(value)
    has_prefix = any_of(
        text.startswith(prefix) & (text != prefix) for prefix in prefixes
    )
    return F.when(has_prefix, F.substring_index(text, ".", -1)).otherwise(text)


def starts_with_zipcode(value: ColumnOrName) -> Column:
    """Check whether the text starts with five ASCII digits."""
    return as_column(value).rlike(ZIPCODE_PREFIX_PATTERN)


def is_zipcode(value: ColumnOrName) -> Column:
    """Check whether the text is exactly five ASCII digits."""
    return as_column(value).rlike(ZIPCODE_PREFIX_PATTERN + r"\z")


def digest(*values: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 hash of the values, so long texts can be compared without shuffling them."""
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def technical_key(
    key_columns: Sequence[ColumnOrName], null_marker: str | None = None
) -> Column:
    """Build a surrogate key from the MD5 hash of the columns, concatenated as strings.

    Null and blank values are skipped along with their separator, so ``(a, null)`` and ``(null, a)`` collide.
    Pass ``null_marker`` as a placeholder for them to avoid this; doing so changes the keys of the affected rows.
    """
    key_parts = [null_if_blank(column).cast("string") for column in key_columns]
    if null_marker is not None:
        key_parts = [F.coalesce(part, F.lit(null_marker)) for part in key_parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *key_parts))
