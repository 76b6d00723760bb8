"""Expressions for normalizing and parsing user-entered text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim, when

# Accepted values for a review's liked flag, lowercased and trimmed.
LIKED_SPELLINGS = ("yes", "true", "1", "liked")
DISLIKED_SPELLINGS = ("no", "false", "0", "not liked")

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}

# The lookbehind keeps matching linear on text with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def clean_text(text: Column) -> Column:
    """Lowercase text and trim surrounding spaces. Tabs and line breaks are preserved."""
    return lower(trim(text))


def strip(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def first_entry(entries: Column) -> Column:
    """Return the first entry of a comma-separated list, without surrounding whitespace."""
    return strip(substring_index(entries, ",", 1))


def parse_liked(text: Column) -> Column:
    """Map recognized 'liked' values to 1, 'not liked' values to 0 and anything else to null."""
    cleaned = clean_text(text)
    return when(cleaned.isin(*LIKED_SPELLINGS), 1).when(
        cleaned.isin(*DISLIKED_SPELLINGS), 0
    )


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``. Empty strings and invalid or non-finite numbers become null.

    Stricter than a cast, which would also accept ``7d``, ``NaN`` or ``0x1p3`` as a double.
    """
    if data_type == "string":
        return when(text != "", text)
    number = text.try_cast(data_type)
    is_valid = text.rlike(_NUMBER_PATTERNS[data_type])
    if data_type == "double":
        is_valid &= F.abs(number) < math.inf
    return when(is_valid, number)
