"""Column expressions for text normalisation and word tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import quoted

# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# ASCII characters that are neither letters nor digits. All non-ASCII characters are treated as word characters.
_ASCII_NON_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_NORMALIZATION_TABLE = (
    string.ascii_uppercase + _ASCII_NON_ALPHANUMERIC,
    string.ascii_lowercase + " " * len(_ASCII_NON_ALPHANUMERIC),
)


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, so the result does not depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    for whitespace_char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def normalized_words(text: Column) -> Column:
    """Lowercase A-Z and split text into words on non-alphanumeric ASCII characters."""
    return F.array_remove(F.split(F.translate(text, *_NORMALIZATION_TABLE), " "), "")


def tokenize_phrase(phrase: str) -> list[str]:
    """Tokenize a configured phrase with the same rules as :func:`normalized_words`."""
    return [
        word
        for word in phrase.translate(str.maketrans(*_NORMALIZATION_TABLE)).split(" ")
        if word
    ]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array, or an empty array if it has no elements."""
    return F.slice(F.sequence(F.lit(0), F.size(array)), 1, F.size(array))
