"""Expressions for decoding and parsing whole CSV files stored in a column.

Spark's CSV reader requires the same encoding and column order for all files. Both vary between
uploads, so uploads are parsed with these expressions instead, which follow RFC 4180.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    startswith,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# An escaped (doubled) quote matches as two adjacent quoted segments. Possessive quantifiers
# prevent backtracking and stack growth on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LINE_PATTERN = r"[^\r\n]++"


def is_utf8(content: Column) -> Column:
    """Return whether the entire content is valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def has_byte_order_mark(content: Column) -> Column:
    """Return whether the content starts with the UTF-8 byte-order mark (BOM)."""
    return startswith(content, lit(_BYTE_ORDER_MARK))


def decode(content: Column) -> Column:
    """Strip any BOM and decode as UTF-8, falling back to Latin-1 if any bytes are invalid."""
    start = when(has_byte_order_mark(content), len(_BYTE_ORDER_MARK) + 1).otherwise(1)
    body = substr(content, start)
    return when(is_utf8(content), body.cast("string")).otherwise(
        F.decode(body, "ISO-8859-1")
    )


def first_record(text: Column) -> Column:
    """Return the raw text of the first record, or null if there is none."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def records(text: Column) -> Column:
    """Split text into raw records, skipping empty lines and preserving quoted line breaks."""
    quoted, plain = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (_RECORD_PATTERN, _LINE_PATTERN)
    )
    return when(text.contains('"'), quoted).otherwise(plain)


def fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
