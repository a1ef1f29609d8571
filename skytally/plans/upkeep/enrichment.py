"""Enrich flights with carrier names, airport names and timestamps derived from HHMM times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from skytally.functions.clocks import (
    arrival_minute,
    departure_minute,
    to_local_timestamp,
)
from skytally.functions.dates import flight_date, format_iso_date
from skytally.operators.joins import broadcast_if_small
from skytally.plans.upkeep.lookups import get_airport_names, get_carrier_names
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_airports, read_carriers, read_flights
from skytally.sources.workspace import resolve_output_dir


def flights_with_names(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add the carrier name and both airports' names and cities, preserving the row count."""
    airport_names = broadcast_if_small(get_airport_names(airports))
    origin_columns = ("origin_airport", "origin_city")
    dest_columns = ("dest_airport", "dest_city")
    return (
        flights.join(
            broadcast_if_small(get_carrier_names(carriers)), "UniqueCarrier", "left"
        )
        .join(airport_names.toDF("Origin", *origin_columns), "Origin", "left")
        .join(airport_names.toDF("Dest", *dest_columns), "Dest", "left")
        .select(*flights.columns, "carrier_name", *origin_columns, *dest_columns)
    )


def flight_timestamps(flights: DataFrame) -> DataFrame:
    """Return each flight's date and scheduled and actual local timestamps, null where unknown.

    Actual timestamps are computed as scheduled time plus delay, because an actual HHMM time does
    not indicate which date it falls on.
    """
    with_times = flights.withColumns(
        {"day": flight_date(), "leaves": departure_minute(), "lands": arrival_minute()}
    )
    departure = col("leaves")
    arrival = col("lands")
    return with_times.select(
        "UniqueCarrier",
        "FlightNum",
        "Origin",
        format_iso_date("day").alias("date"),
        unix_date("day").alias("day_number"),
        to_local_timestamp(departure).alias("scheduled_departure"),
        to_local_timestamp(arrival).alias("scheduled_arrival"),
        to_local_timestamp(departure + col("DepDelay")).alias("actual_departure"),
        to_local_timestamp(arrival + col("ArrDelay")).alias("actual_arrival"),
    )


def run_flights_with_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the flights enriched with carrier and airport names."""
    flights = read_flights(spark, data_dir)
    carriers = read_carriers(spark, data_dir)
    enriched = flights_with_names(flights, carriers, read_airports(spark, data_dir))
    return save_table(
        enriched, f"{resolve_output_dir(spark, output_dir)}/flights_with_names"
    )


def run_flight_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date and timestamps for every flight."""
    return flight_timestamps(read_flights(spark, data_dir))
