"""Column helpers for values, numbers and timestamps. Dates are in UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    substring_index,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Epoch seconds at the start of the year 1 and at the end of the year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it multiple times."""
    return transform(array(value), func)[0]


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def finite(number: Column) -> Column:
    """Return `number`, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)


def zero_if_null(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def _null_if_out_of_range(seconds: Column) -> Column:
    return when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_seconds(_null_if_out_of_range(seconds))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside the years 1 to 9999."""
    return date_from_unix_date(
        floor(_null_if_out_of_range(seconds) / SECONDS_PER_DAY).cast("int")
    )


def epoch_month(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC month, `YYYY-MM`; null outside the years 1 to 9999."""
    return substring_index(epoch_day(seconds).cast("string"), "-", 2)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_day(unix_seconds(timestamp))


def join_with_spaces(values: Column) -> Column:
    """Join the non-null elements of an array with spaces; '' if there are none."""
    return concat_ws(" ", values.cast("array<string>"))
