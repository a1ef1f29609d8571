"""Passenger impact of cancellations and delays: rebooking wait times and missed connections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, floor, struct, when

from skytally.functions.clocks import (
    MINUTES_PER_DAY,
    arrival_minute,
    departure_minute,
    has_schedule,
    is_valid_clock,
    to_local_timestamp,
)
from skytally.functions.dates import has_valid_date
from skytally.functions.rows import explode_projections
from skytally.functions.status import (
    is_cancelled,
    has_distinct_airports,
    all_not_null,
    was_flown,
)
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table
from skytally.operators.pairs import count_pairs
from skytally.operators.windows import build_hashed_window
from skytally.schemas import ROUTE_COLUMNS
from skytally.sources.tables import read_flights

MIN_LAYOVER_MINUTES = 30
MAX_LAYOVER_MINUTES = 120


def _find_next_departures(scheduled_flights: DataFrame) -> DataFrame:
    """Find ``next_minute`` and ``next_carrier`` for each route and ``minute`` with a cancellation.

    Flights are first aggregated to one row per route and minute. The search runs within each
    day, then falls back to the first departures of later days. This bounds each window by the
    number of minutes in a day or days in the data, regardless of flight volume.
    """
    minute = col("minute")
    carrier = F.min(when(was_flown(), col("UniqueCarrier"))).alias("next_carrier")
    departure = when(bool_or(was_flown()), struct(minute.alias("next_minute"), carrier))
    timeline = as_table(
        scheduled_flights.groupBy(*ROUTE_COLUMNS, minute)
        .agg(departure.alias("departure"), bool_or(is_cancelled()).alias("stranded"))
        .withColumn("day", floor(minute / MINUTES_PER_DAY))
    )

    def find_next_departure(order_column: str, *partition_keys: str) -> Column:
        # Sorting by time descending turns the lookahead into a running minimum.
        window = build_hashed_window(*partition_keys).orderBy(desc(order_column))
        return F.min("departure").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    later_day_departures = (
        timeline.groupBy(*ROUTE_COLUMNS, "day")
        .agg(F.min("departure").alias("departure"))
        .select(
            *ROUTE_COLUMNS,
            "day",
            find_next_departure("day", *ROUTE_COLUMNS).alias("another_day"),
        )
    )
    return (
        timeline.withColumn(
            "same_day", find_next_departure("minute", *ROUTE_COLUMNS, "day")
        )
        .filter("stranded")
        .join(later_day_departures, [*ROUTE_COLUMNS, "day"])
        .withColumn("next", coalesce("same_day", "another_day"))
        .select(*ROUTE_COLUMNS, minute, "next.*")
    )


def rebooking_wait(flights: DataFrame) -> DataFrame:
    """Match each cancelled flight to the next operated departure on its route, with no time limit.

    If several carriers depart in the same minute, the lowest carrier code breaks the tie.
    """
    scheduled_flights = flights.filter(
        all_not_null(*ROUTE_COLUMNS) & has_valid_date() & is_valid_clock("CRSDepTime")
    ).withColumn("minute", departure_minute())
    return (
        scheduled_flights.filter(is_cancelled())
        .join(
            broadcast_if_small(_find_next_departures(scheduled_flights)),
            [*ROUTE_COLUMNS, "minute"],
            "left",
        )
        .select(
            "UniqueCarrier",
            "FlightNum",
            *ROUTE_COLUMNS,
            to_local_timestamp(col("minute")).alias("departure"),
            to_local_timestamp(col("next_minute")).alias("next_departure"),
            (col("next_minute") - col("minute")).alias("wait_minutes"),
            "next_carrier",
        )
    )


def connection_reliability(
    flights: DataFrame,
    min_layover: int = MIN_LAYOVER_MINUTES,
    max_layover: int = MAX_LAYOVER_MINUTES,
) -> DataFrame:
    """Count scheduled ``connections`` and successful ones (``held``) per airport and carrier.

    A connection is an arrival-departure pair with a scheduled layover in the given range. It
    succeeds if both flights operate and at least ``min_layover`` minutes remain after delays.
    Connections grow quadratically with a hub's flights, so the pairs are counted without being
    materialized.
    """
    legs = flights.filter(
        all_not_null("UniqueCarrier") & has_distinct_airports() & has_schedule()
    )
    legs = legs.withColumns(
        {"ready": arrival_minute() + min_layover, "leaves": departure_minute()}
    )

    def build_event(
        is_arrival: bool, airport_column: str, minute_column: str, delay_column: str
    ) -> dict:
        return {
            "airport": col(airport_column),
            "is_opener": is_arrival,
            "planned": col(minute_column),
            "actual": when(was_flown(), col(minute_column) + col(delay_column)),
        }

    arrival = build_event(True, "Dest", "ready", "ArrDelay")
    departure = build_event(False, "Origin", "leaves", "DepDelay")
    events = legs.select("UniqueCarrier", explode_projections(arrival, departure))
    return count_pairs(
        events, ["airport", "UniqueCarrier"], max_layover - min_layover
    ).select(
        "airport",
        "UniqueCarrier",
        col("pairs").alias("connections"),
        col("in_order").alias("held"),
        (col("in_order") / col("pairs")).alias("held_rate"),
    )


def run_rebooking_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rebooking wait time for each cancelled flight."""
    return rebooking_wait(read_flights(spark, data_dir))


def run_connection_reliability(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the connection success rate per airport and carrier."""
    return connection_reliability(read_flights(spark, data_dir), **options)
