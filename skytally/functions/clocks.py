"""Column expressions for times of day in hhmm format.

Jobs use local epoch minutes (whole minutes since 1970-01-01), which are cheap to shuffle
and compare, and convert them to timestamps only for output. All values are timezone-naive.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, unix_date, when

from skytally.functions.dates import flight_date, has_valid_date

MINUTES_PER_DAY = 1440

# A westbound flight can arrive at an earlier local time than it departed. An arrival time more
# than this many minutes before the departure time is treated as a next-day arrival.
MAX_CLOCK_SETBACK = 120


def is_valid_clock(col_name: str) -> Column:
    """Return true for hhmm from 0000 to 2400 with minutes below 60, and null for null input."""
    hhmm = col(col_name)
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def minute_of_day(col_name: str) -> Column:
    """Return minutes since midnight, or null for an invalid time. 2400 means end of day."""
    return when(
        is_valid_clock(col_name), expr(f"{col_name} div 100 * 60 + {col_name} % 100")
    )


def hour_of_day(col_name: str) -> Column:
    """Return the hour from 0 to 23, or null for an invalid time. 2400 maps to hour 23."""
    return when(is_valid_clock(col_name), expr(f"int(least({col_name} div 100, 23))"))


def has_schedule() -> Column:
    """Return true where the date and the scheduled departure and arrival times are valid."""
    return (
        has_valid_date() & is_valid_clock("CRSDepTime") & is_valid_clock("CRSArrTime")
    )


def _midnight_epoch_minute() -> Column:
    return unix_date(flight_date()).cast("long") * MINUTES_PER_DAY


def departure_minute() -> Column:
    """Return the scheduled departure in epoch minutes, or null if the date or time is invalid."""
    return _midnight_epoch_minute() + minute_of_day("CRSDepTime")


def arrival_minute() -> Column:
    """Return the scheduled arrival in epoch minutes.

    The result is null if the date or either scheduled time is invalid.
    """
    dep_minute = minute_of_day("CRSDepTime")
    arr_minute = minute_of_day("CRSArrTime")
    day_offset = (arr_minute < dep_minute - MAX_CLOCK_SETBACK).cast("int")
    return _midnight_epoch_minute() + arr_minute + day_offset * MINUTES_PER_DAY


def to_local_timestamp(epoch_minute: Column) -> Column:
    """Convert minutes since 1970-01-01 to a timestamp without time zone."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 MINUTE") * epoch_minute
    )
