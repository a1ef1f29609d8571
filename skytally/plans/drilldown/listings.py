"""Row-level drill-downs: input flights and carriers, and columns derived from each flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_date

from skytally.functions.dates import flight_date, format_iso_date
from skytally.functions.status import is_cancelled
from skytally.operators.joins import broadcast_if_small
from skytally.plans.questions.traffic import (
    find_carriers_without_flights,
    filter_flights_by_route,
)
from skytally.schemas import DATE_COLUMNS, ROUTE_COLUMNS
from skytally.sources.tables import read_carriers, read_flights

_SERVICE_COLUMNS = ("UniqueCarrier", "FlightNum", *ROUTE_COLUMNS)


def run_departure_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flight's number and origin airport."""
    return read_flights(spark, data_dir).select(
        "FlightNum", col("Origin").alias("airport")
    )


def run_cancellation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cancelled flights."""
    return read_flights(spark, data_dir).filter(is_cancelled())


def run_route_flights(
    spark: SparkSession, data_dir: str, origin: str = "LAS", dest: str = "JFK"
) -> DataFrame:
    """List flights from ``origin`` to ``dest``."""
    return filter_flights_by_route(read_flights(spark, data_dir), origin, dest)


def run_season_flights(
    spark: SparkSession, data_dir: str, first_month: int = 1, last_month: int = 3
) -> DataFrame:
    """List flights within an inclusive range of months, in any year."""
    return read_flights(spark, data_dir).filter(
        col("Month").between(first_month, last_month)
    )


def run_delayed_flights(
    spark: SparkSession, data_dir: str, min_delay: int = 0
) -> DataFrame:
    """List the flights used in the weather delay regression (``DepDelay >= min_delay``)."""
    return read_flights(spark, data_dir).filter(col("DepDelay") >= min_delay)


def run_flights_without_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights with a null tail number, which are excluded from the per-aircraft counts."""
    return read_flights(spark, data_dir).filter(col("TailNum").isNull())


def run_named_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flights to carrier names, returning one row per flight and matching lookup entry."""
    carriers = broadcast_if_small(read_carriers(spark, data_dir))
    joined_flights = read_flights(spark, data_dir).join(
        carriers, col("UniqueCarrier") == col("Code")
    )
    return joined_flights.select("Code", "Description", *_SERVICE_COLUMNS)


def run_idle_carrier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List carriers that have no flights, including their codes."""
    return find_carriers_without_flights(
        read_flights(spark, data_dir), read_carriers(spark, data_dir)
    )


def run_carrier_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every carrier with each of its flights, or once with null flight columns if it has none.

    An outer join could neither broadcast the carriers nor split a large carrier's skewed
    partition, so matched and unmatched carriers are computed separately and unioned.
    """
    unmatched_carriers = run_idle_carrier_rows(spark, data_dir)
    return run_named_flights(spark, data_dir).unionByName(
        unmatched_carriers, allowMissingColumns=True
    )


def run_dated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights with the year, month and day columns replaced by a single date column."""
    return (
        read_flights(spark, data_dir)
        .withColumn("date", flight_date())
        .drop(*DATE_COLUMNS)
    )


def run_reported_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's raw date parts joined by hyphens, even if the date is invalid."""
    reported_date = concat_ws("-", *DATE_COLUMNS)
    return read_flights(spark, data_dir).select(
        *_SERVICE_COLUMNS, reported_date.alias("reported_date")
    )


def run_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's date as used by the moving average, or null if missing or invalid."""
    return read_flights(spark, data_dir).select(
        *_SERVICE_COLUMNS, flight_date().alias("date")
    )


def run_day_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's ordering key for the moving average, in days since the Unix epoch."""
    epoch_day = unix_date(flight_date())
    return read_flights(spark, data_dir).select(
        *_SERVICE_COLUMNS, epoch_day.alias("day_number")
    )


def run_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's date as an ISO string, matching the moving average output."""
    return read_flights(spark, data_dir).select(
        *_SERVICE_COLUMNS, format_iso_date(flight_date()).alias("date")
    )


def run_flight_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's total taxi time and squared departure delay, to help spot outliers."""
    return read_flights(spark, data_dir).select(
        *_SERVICE_COLUMNS,
        (col("TaxiIn").cast("long") + col("TaxiOut")).alias("taxi"),
        (col("DepDelay").cast("long") * col("DepDelay")).alias("squared_delay"),
    )
