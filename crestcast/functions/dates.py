"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return _epoch_seconds_to_date(F.unix_seconds(timestamp))


def year_month(date: Column) -> Column:
    """Format the date as `yyyy-MM`."""
    return F.substring(date.cast("string"), 1, len("yyyy-MM"))


def next_closing_day(timestamp: Column, time_zone: str, closing_hour: int) -> Column:
    """Return the first calendar day whose close in `time_zone` is strictly after the timestamp."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))
    return _epoch_seconds_to_date(
        local_seconds + (24 - closing_hour) * _SECONDS_PER_HOUR
    )


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))
