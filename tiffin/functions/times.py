"""Expressions for order timestamps and calendar attributes, independent of session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    lit,
    make_date,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SATURDAY = 5


def parse_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Parse a timestamp with :func:`parse_time` and return its date."""
    return parse_time(text).cast("date")


def midnight(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), midnight(date(1970, 1, 1))
    )


def date_key(day: Column) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def week_key(timestamp: Column) -> Column:
    """Return the :func:`date_key` of the Monday that starts the timestamp's week."""
    return date_key(trunc(timestamp.cast("date"), "week"))


def date_from_key(key: Column) -> Column:
    """Convert an integer yyyyMMdd key to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def day_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= _SATURDAY
