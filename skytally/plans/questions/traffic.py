"""Standard queries on flight counts, carriers and cancellations.

Codes are matched exactly, and rows are not deduplicated. Flights are aggregated before
joining to lookup tables, so the joins process one row per code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from skytally.functions.status import is_cancelled, all_not_null
from skytally.operators.summaries import row_count
from skytally.schemas import SECURITY_CODE
from skytally.sources.tables import read_airports, read_carriers, read_flights


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Count flights per tail number, sorted by count descending.

    Only non-null tail numbers are counted, so nulls appear as a single row with count 0.
    """
    counts = flights.groupBy("TailNum").agg(
        row_count(flights, all_not_null("TailNum")).alias("count")
    )
    return counts.orderBy(desc("count"), "TailNum")


def security_cancellations(flights: DataFrame, code: str = SECURITY_CODE) -> DataFrame:
    """Return the flight number and destination of each flight with the given cancellation code."""
    return flights.filter(col("CancellationCode") == code).select("FlightNum", "Dest")


def find_carriers_without_flights(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the carrier rows with no matching flight. Cancelled flights count as matches."""
    active_codes = flights.select(col("UniqueCarrier").alias("Code")).distinct()
    return carriers.join(active_codes, "Code", "left_anti")


def idle_carriers(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the carrier names from :func:`find_carriers_without_flights`, keeping duplicates."""
    return find_carriers_without_flights(flights, carriers).select("Description")


def filter_flights_by_route(flights: DataFrame, origin: str, dest: str) -> DataFrame:
    """Return the flights from ``origin`` to ``dest``, in that direction only."""
    return flights.filter((col("Origin") == origin) & (col("Dest") == dest))


def route_carriers(
    flights: DataFrame, carriers: DataFrame, origin: str = "LAS", dest: str = "JFK"
) -> DataFrame:
    """Count a route's flights per carrier name, sorted by count descending.

    Codes that share a name are grouped together. Carriers missing from the lookup are dropped.
    """
    return (
        filter_flights_by_route(flights, origin, dest)
        .groupBy(col("UniqueCarrier").alias("Code"))
        .agg(row_count(flights).alias("count"))
        .join(carriers, "Code")
        .groupBy("Description")
        .agg(F.sum("count").alias("Num"))
        .orderBy(desc("Num"), "Description")
    )


def count_departures(flights: DataFrame) -> DataFrame:
    """Count total ``flights`` and ``cancelled`` flights per Origin."""
    return flights.groupBy("Origin").agg(
        row_count(flights).alias("flights"),
        row_count(flights, is_cancelled()).alias("cancelled"),
    )


def cancellation_rate(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the fraction of departures cancelled at each airport in the lookup, highest first.

    Airports with no cancellations are excluded.
    """
    return (
        count_departures(flights)
        .filter(col("cancelled") > 0)
        .join(airports, col("Origin") == col("iata"))
        .select(
            "airport", "city", (col("cancelled") / col("flights")).alias("percentage")
        )
        .orderBy(desc("percentage"), desc("airport"), "city")
    )


def run_flights_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each aircraft's flights."""
    return flights_per_aircraft(read_flights(spark, data_dir))


def run_security_cancellations(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List the flights cancelled for security reasons."""
    return security_cancellations(read_flights(spark, data_dir), **options)


def run_idle_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of carriers with no flights."""
    return idle_carriers(read_flights(spark, data_dir), read_carriers(spark, data_dir))


def run_route_carriers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count flights per carrier on a route (LAS to JFK by default)."""
    return route_carriers(
        read_flights(spark, data_dir), read_carriers(spark, data_dir), **options
    )


def run_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by departure cancellation rate."""
    return cancellation_rate(
        read_flights(spark, data_dir), read_airports(spark, data_dir)
    )
