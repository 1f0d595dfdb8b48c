"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# An integer field of an order file: optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def decimal_or_null(text: Column) -> Column:
    """Trim spaces and read a plain decimal number as double; anything else gives null.

    ``try_cast`` alone would also accept forms such as ``1.5d`` or ``NaN``.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def date_of_yyyymmdd(date: Column) -> Column:
    """An integer ``yyyyMMdd`` date as a date; null unless it is a real eight-digit date."""
    return F.when(date.between(10000000, 99999999), F.try_to_date(date.cast("string"), "yyyyMMdd"))


def year_of_yyyymmdd(date: Column) -> Column:
    """Calendar year of an integer ``yyyyMMdd`` date; null unless it is a real eight-digit date."""
    return F.year(date_of_yyyymmdd(date))


def utc_date(timestamp: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def country_of(station_id: Column) -> Column:
    """Country code: the first two characters of the station id, exactly as given."""
    return F.substring(station_id, 1, 2)


def mean_of(total: Column, count: Column) -> Column:
    """Floating-point mean from a sum and a count; null when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def band_from(value: Column, width: int) -> Column:
    """Lower bound of a band: the value truncated toward zero, minus its remainder by ``width``.

    The remainder takes the value's sign, so -199 to 199 fall in the band starting at 0.
    """
    whole = value.try_cast("int")
    return whole - (whole % F.lit(width))


def band_label(lower: Column, upper: Column) -> Column:
    """Band text such as ``0-200`` or ``-200-0``."""
    return F.concat(lower.cast("string"), F.lit("-"), upper.cast("string"))


def drop_last_chars(text: Column, n: int) -> Column:
    """The text without its last ``n`` characters (an order's id from its file name)."""
    return F.left(text, F.greatest(F.char_length(text) - F.lit(n), F.lit(0)))
