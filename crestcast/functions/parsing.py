"""Strict parsers for string fields in feeds and price files. Malformed input returns null.

Spark's casts are too permissive: they accept `2021-6`, ` 12 ` and `1.5d`. Each parser validates
the format first and leaves value checks, such as leap days, to the cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for dates, times with an optional UTC offset, and numbers.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:Z|[+-]\d\d:\d\d)?"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER = r"[+-]?\d++"


def ticker_of(file_path: Column) -> Column:
    """Extract the ticker as the file name up to its first dot, e.g. `BRK` from `v1.2/BRK.B.csv`."""
    return F.substring_index(F.substring_index(file_path, "/", -1), ".", 1)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity.
    return F.when(F.abs(value) < float("inf"), value)


def strict_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as `yyyy-MM-dd`."""
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def strict_timestamp(text: Column) -> Column:
    """Parse a date with an optional time and UTC offset as a timestamp.

    The time is a space or `T` followed by `HH:mm:ss` and defaults to midnight. It may end in `Z`
    or an offset such as `-04:00`; otherwise UTC is assumed.
    """
    default_suffix = (
        F.when(F.octet_length(text) == len("yyyy-MM-dd"), "T00:00:00Z")
        .when(F.octet_length(text) == len("yyyy-MM-dd HH:mm:ss"), "Z")
        .otherwise("")
    )
    timestamp = F.concat(text, default_suffix).try_cast("timestamp_ltz")
    return F.when(_full_match(text, f"{_DATE}(?:[ T]{_TIME})?"), timestamp)


def strict_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return F.when(_full_match(text, _DECIMAL), finite_or_null(text.try_cast("double")))


def strict_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(_full_match(text, _INTEGER), text.try_cast("bigint"))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
