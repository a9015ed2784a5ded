"""Time arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

EPOCH = date(1970, 1, 1)


def floor_to(value: Column, width: int) -> Column:
    """Round an integer value down to a multiple of `width`."""
    return value - F.pmod(value, F.lit(width))


def micros_to_utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date((floor_to(micros, DAY) / DAY).cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return micros_to_utc_date(F.unix_micros(timestamp))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def ntz_to_micros(col_name: str) -> Column:
    """Convert a `timestamp_ntz` column holding UTC times to epoch microseconds."""
    return F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col(col_name)
    )


def day_start_micros(day: date) -> int:
    """Return the start of a UTC day in epoch microseconds."""
    return (day - EPOCH).days * DAY
