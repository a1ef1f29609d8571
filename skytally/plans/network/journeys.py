"""Shortest-path and earliest-arrival searches between airports."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, struct

from skytally.functions.clocks import (
    arrival_minute,
    departure_minute,
    has_schedule,
    to_local_timestamp,
)
from skytally.functions.dates import flight_date
from skytally.functions.status import has_distinct_airports, was_flown
from skytally.operators.graphs.paths import shortest_paths
from skytally.operators.joins import apply_join_hint, size_in_bytes
from skytally.operators.lineage import as_table, materialize, observe_metrics
from skytally.plans.network.structure import build_route_edges
from skytally.plans.routes.passengers import MIN_LAYOVER_MINUTES
from skytally.schemas import ROUTE_COLUMNS
from skytally.sources.tables import read_flights


def compute_fewest_legs(flights: DataFrame) -> DataFrame:
    """Return the shortest path length for each reachable airport pair, by legs and then miles.

    Dates and carriers are ignored. Each route uses its most frequent Distance to guard against
    bad records, with ties broken by the smaller value.
    """
    edges = (
        build_route_edges(flights.filter(col("Distance") > 0), "Distance")
        .groupBy("source", "target")
        .agg(min_by("Distance", struct(-col("weight"), "Distance")).alias("length"))
    )
    return shortest_paths(edges).toDF(*ROUTE_COLUMNS, "legs", "miles")


def earliest_arrival(
    flights: DataFrame, start: str = "LAS", min_layover: int = MIN_LAYOVER_MINUTES
) -> DataFrame:
    """Return the earliest scheduled arrival from ``start`` per date and airport.

    Itineraries use flights operated on that date, with layovers of at least ``min_layover``
    minutes. Ties are broken by fewest legs. All dates are searched together: iteration ``n``
    finds the best arrivals with ``n`` legs, expanding only those improved by the previous
    iteration. The search stops when no arrival improves.
    """
    # Any departure from the start can be the first leg, so flights back to it can be pruned.
    timetable = as_table(
        flights.filter(was_flown() & has_distinct_airports() & has_schedule())
        .filter(col("Dest") != start)
        .groupBy(
            flight_date().alias("date"),
            *ROUTE_COLUMNS,
            departure_minute().alias("leaves")
        )
        .agg(F.min(arrival_minute()).alias("lands"))
    )
    next_legs = timetable.filter(col("Origin") == start)
    best_arrivals = None
    for num_legs in count(1):
        arrivals = next_legs.groupBy("date", col("Dest").alias("airport")).agg(
            F.min("lands").alias("arrival"), lit(num_legs).alias("legs")
        )
        if best_arrivals is not None:
            arrivals = (
                best_arrivals.unionByName(arrivals)
                .groupBy("date", "airport")
                .agg(F.min(struct("arrival", "legs")).alias("best"))
                .select("date", "airport", "best.*")
            )
        is_improved = col("legs") == num_legs
        best_arrivals, num_improved, size_bytes = observe_metrics(
            materialize, arrivals, count_if(is_improved), size_in_bytes(arrivals)
        )
        if not num_improved:
            break
        frontier = best_arrivals.filter(is_improved).select(
            "date", col("airport").alias("Origin"), "arrival"
        )
        next_legs = timetable.join(
            apply_join_hint(frontier, size_bytes), ["date", "Origin"]
        ).filter(col("leaves") >= col("arrival") + min_layover)
    return best_arrivals.withColumn("arrival", to_local_timestamp(col("arrival")))


def run_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs for each reachable airport pair."""
    return compute_fewest_legs(read_flights(spark, data_dir))


def run_earliest_arrival(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the earliest arrival per date and airport, starting from LAS by default."""
    return earliest_arrival(read_flights(spark, data_dir), **options)
