"""Detect implausible distances and air time outliers per route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from skytally.functions.geo import great_circle_miles, is_valid_coordinate
from skytally.functions.status import has_distinct_airports, all_not_null
from skytally.operators.joins import broadcast_if_small
from skytally.operators.quantiles import (
    FREQUENCY,
    build_histogram,
    histogram_median,
    histogram_count_if,
)
from skytally.schemas import FLIGHT_KEY, ROUTE_COLUMNS
from skytally.sources.tables import read_airports, read_flights


def get_airport_coordinates(airports: DataFrame) -> DataFrame:
    """Return the ``position`` of each airport with exactly one distinct valid coordinate pair."""
    return (
        airports.filter(is_valid_coordinate(col("lat"), col("lon")))
        .groupBy("iata")
        .agg(
            struct(F.min("lat").alias("lat"), F.min("lon").alias("lon")).alias(
                "position"
            ),
            ((F.min("lat") == F.max("lat")) & (F.min("lon") == F.max("lon"))).alias(
                "agreed"
            ),
        )
        .filter("agreed")
        .select("iata", "position")
    )


def check_route_distances(
    flights: DataFrame, airports: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare reported and great-circle distances for routes with coordinates for both airports.

    ``off_rows`` counts flights whose Distance has a relative error above ``tolerance``. A few
    mismatches suggest a unit error in those records. If all rows mismatch, the lookup table
    probably has a wrong coordinate.
    """
    coordinates = get_airport_coordinates(airports)
    great_circle = col("great_circle")
    exceeds_tolerance = F.abs(col("Distance") - great_circle) > tolerance * great_circle
    return (
        build_histogram(
            flights.filter(has_distinct_airports()), *ROUTE_COLUMNS, "Distance"
        )
        .join(coordinates.toDF("Origin", "start"), "Origin")
        .join(coordinates.toDF("Dest", "end"), "Dest")
        .withColumn("great_circle", great_circle_miles(col("start"), col("end")))
        .groupBy(*ROUTE_COLUMNS, "great_circle")
        .agg(
            F.sum(FREQUENCY).alias("flights"),
            histogram_median("Distance").alias("median_distance"),
            histogram_count_if(exceeds_tolerance).alias("off_rows"),
        )
    )


def air_time_outliers(
    flights: DataFrame, spreads: float = 6, min_flights: int = 10
) -> DataFrame:
    """Return flights whose AirTime is more than ``spreads`` MADs from their route's median.

    The median absolute deviation (MAD) has a lower bound of one minute. Routes with fewer
    than ``min_flights`` non-null air times are skipped.
    """
    valid_flights = flights.filter(all_not_null(*ROUTE_COLUMNS, "AirTime"))
    deviation = F.abs(col("AirTime") - col("route_median"))
    route_stats = (
        build_histogram(valid_flights, *ROUTE_COLUMNS, "AirTime")
        .withColumn(
            "route_median",
            histogram_median("AirTime").over(Window.partitionBy(*ROUTE_COLUMNS)),
        )
        .groupBy(*ROUTE_COLUMNS, "route_median")
        .agg(
            greatest(histogram_median(deviation), lit(1.0)).alias("route_spread"),
            F.sum(FREQUENCY).alias("flights"),
        )
        .filter(col("flights") >= min_flights)
    )
    return (
        valid_flights.join(broadcast_if_small(route_stats), list(ROUTE_COLUMNS))
        .filter(deviation > spreads * col("route_spread"))
        .select(*FLIGHT_KEY, "Dest", "AirTime", "route_median", "route_spread")
    )


def run_route_distance_check(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Validate reported distances against airport coordinates."""
    flights = read_flights(spark, data_dir)
    airports = read_airports(spark, data_dir)
    return check_route_distances(flights, airports, **options)


def run_air_time_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find flights whose air time is an outlier for their route."""
    return air_time_outliers(read_flights(spark, data_dir), **options)
