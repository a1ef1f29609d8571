"""Calendar dates from the Year, Month and DayofMonth columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    make_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

_MONTH_LENGTH = """
    CASE
        WHEN Month IN (4, 6, 9, 11) THEN 30
        WHEN Month <> 2 THEN 31
        WHEN Year % 4 = 0 AND (Year % 100 <> 0 OR Year % 400 = 0) THEN 29
        ELSE 28
    END
"""


def has_valid_month() -> Column:
    """Return true where Year is not null and Month is between 1 and 12."""
    return col("Year").isNotNull() & col("Month").between(1, 12)


def has_valid_date() -> Column:
    """Return true where the date parts form a valid Gregorian date with a four-digit year.

    The predicates are integer comparisons, so most are pushed down to the Parquet scan.
    """
    return (
        col("Year").between(1000, 9999)
        & col("Month").between(1, 12)
        & col("DayofMonth").between(1, expr(_MONTH_LENGTH))
    )


def flight_date() -> Column:
    """Return the flight date, or null if the date parts do not form a valid date."""
    return when(has_valid_date(), make_date("Year", "Month", "DayofMonth"))


def month_index() -> Column:
    """Combine Year and Month into an index that is consecutive across year boundaries."""
    return col("Year").cast("long") * 12 + col("Month")


def format_iso_date(date: Column | str) -> Column:
    """Format a date as yyyy-MM-dd. Unlike ``date_format``, a cast involves no time zone."""
    return (col(date) if isinstance(date, str) else date).cast("string")


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return weekday(date) + 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
