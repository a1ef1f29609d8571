"""Standard queries on taxi time.

Both metrics attribute TaxiIn to Origin and TaxiOut to Dest. This reverses the usual meaning
of the columns, but matches how the two metrics are defined.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, try_divide, when

from skytally.functions.rows import explode_projections
from skytally.operators.summaries import value_count, value_sum
from skytally.schemas import ROUTE_COLUMNS
from skytally.sources.tables import read_flights

_TAXI_COLUMN_BY_ENDPOINT = {"Origin": "TaxiIn", "Dest": "TaxiOut"}


def _aggregate_taxi_by_endpoint(flights: DataFrame) -> DataFrame:
    """Return one row per route endpoint, with its total taxi ``minutes`` and ``observations``."""
    route_totals = flights.groupBy(*ROUTE_COLUMNS).agg(
        *(
            value_sum(flights, name).alias(f"{name}_sum")
            for name in _TAXI_COLUMN_BY_ENDPOINT.values()
        ),
        *(
            value_count(flights, name).alias(f"{name}_count")
            for name in _TAXI_COLUMN_BY_ENDPOINT.values()
        ),
    )
    endpoint_projections = [
        {
            "airport": col(endpoint),
            "is_origin": endpoint == "Origin",
            "minutes": col(f"{name}_sum"),
            "observations": col(f"{name}_count"),
        }
        for endpoint, name in _TAXI_COLUMN_BY_ENDPOINT.items()
    ]
    return route_totals.select(explode_projections(*endpoint_projections))


def _mean_minutes(condition: Column) -> Column:
    return try_divide(
        F.sum(when(condition, col("minutes"))),
        F.sum(when(condition, col("observations"))),
    )


def taxi_time_pooled(flights: DataFrame) -> DataFrame:
    """Compute the pooled mean of taxi-in and taxi-out times per airport code, shortest first."""
    airport_means = (
        _aggregate_taxi_by_endpoint(flights)
        .groupBy("airport")
        .agg(_mean_minutes(lit(True)).alias("taxi"))
    )
    return airport_means.orderBy("taxi", "airport")


def taxi_time_summed(flights: DataFrame) -> DataFrame:
    """Sum the mean taxi-in and mean taxi-out times per airport code, shortest first.

    Only codes that appear as both Origin and Dest are included.
    """
    is_origin = col("is_origin")
    return (
        _aggregate_taxi_by_endpoint(flights)
        .filter(col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            (_mean_minutes(is_origin) + _mean_minutes(~is_origin)).alias("taxi"),
            (bool_or(is_origin) & bool_or(~is_origin)).alias("seen_at_both_ends"),
        )
        .filter("seen_at_both_ends")
        .select("airport", "taxi")
        .orderBy("taxi", "airport")
    )


def run_taxi_time_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled mean taxi time for each airport."""
    return taxi_time_pooled(read_flights(spark, data_dir))


def run_taxi_time_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each airport's average taxi-in time to its average taxi-out time."""
    return taxi_time_summed(read_flights(spark, data_dir))
