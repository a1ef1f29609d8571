"""Centred moving average of departure delay.

The mean is weighted by flight and uses a range window in calendar days, so dates without
flights do not widen the window. Flights are aggregated to daily totals before windowing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide, unix_date

from skytally.functions.dates import flight_date, has_valid_date, format_iso_date
from skytally.operators.joins import broadcast_if_small
from skytally.operators.summaries import row_count, value_count, value_sum
from skytally.operators.windows import SlidingSum, with_sliding_sums
from skytally.schemas import DATE_COLUMNS
from skytally.sources.tables import read_flights

DAYS_EACH_SIDE = 5

# Daily aggregates: row count, count of non-null delays, and sum of delays.
DAILY_TOTAL_COLUMNS = ("flights", "delays", "delay_minutes")


def compute_daily_totals(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``DAILY_TOTAL_COLUMNS`` per key and valid ``date``."""
    return (
        flights.filter(has_valid_date())
        .groupBy(*keys, *DATE_COLUMNS)
        .agg(
            row_count(flights).alias("flights"),
            value_count(flights, "DepDelay").alias("delays"),
            value_sum(flights, "DepDelay").alias("delay_minutes"),
        )
        .select(*keys, flight_date().alias("date"), *DAILY_TOTAL_COLUMNS)
    )


def with_moving_average(
    daily_totals: DataFrame, *keys: str, days: int = DAYS_EACH_SIDE
) -> DataFrame:
    """Add each window's ``observations`` count and ``moving_average`` to the daily totals."""
    window_sums = with_sliding_sums(
        daily_totals,
        keys,
        unix_date("date"),
        observations=SlidingSum("delays", -days, days),
        minutes=SlidingSum("delay_minutes", -days, days),
    )
    mean_delay = try_divide("minutes", "observations")
    return window_sums.withColumn("moving_average", mean_delay).drop("minutes")


def moving_average_delay(flights: DataFrame, days: int = DAYS_EACH_SIDE) -> DataFrame:
    """Return the mean delay within ``days`` days either side of each flight date, in date order."""
    daily_averages = with_moving_average(compute_daily_totals(flights), days=days)
    return daily_averages.select(
        format_iso_date("date").alias("date"), "moving_average"
    ).orderBy("date")


def window_range_mean(flights: DataFrame, days: int = DAYS_EACH_SIDE) -> DataFrame:
    """Return every flight that has a valid date, with the moving average for that date.

    The daily averages are joined back to avoid sorting the flight rows.
    """
    daily_averages = with_moving_average(
        compute_daily_totals(flights), days=days
    ).select("date", "moving_average")
    dated_flights = flights.filter(has_valid_date()).select(
        flight_date().alias("date"), "UniqueCarrier", "FlightNum", "Origin", "DepDelay"
    )
    return dated_flights.join(broadcast_if_small(daily_averages), "date", "left")


def run_moving_average_delay(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the centred 11-day moving average of departure delay."""
    return moving_average_delay(read_flights(spark, data_dir), **options)


def run_window_range_mean(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each flight's departure delay with the centred 11-day moving average."""
    return window_range_mean(read_flights(spark, data_dir), **options)
