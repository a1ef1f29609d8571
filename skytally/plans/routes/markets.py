"""Carrier market share, year-over-year traffic and schedule padding per route."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    rank,
    when,
)

from skytally.functions.rows import explode_projections
from skytally.functions.status import all_not_null
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import materialize
from skytally.operators.quantiles import (
    FREQUENCY,
    build_histogram,
    histogram_median,
    histogram_count_if,
)
from skytally.schemas import ROUTE_COLUMNS
from skytally.sources.tables import read_flights


def compute_route_market_shares(flights: DataFrame) -> DataFrame:
    """Compute each carrier's share of flights and rank on each route.

    ``concentration`` is the Herfindahl-Hirschman index: the sum of the route's squared shares,
    which is 1 for a monopoly.
    """
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    return (
        flights.filter(all_not_null(*ROUTE_COLUMNS, "UniqueCarrier"))
        .groupBy(*ROUTE_COLUMNS, "UniqueCarrier")
        .agg(count("*").alias("flights"))
        .withColumn("share", col("flights") / F.sum("flights").over(route_window))
        .withColumn("rank", rank().over(route_window.orderBy(desc("flights"))))
        .withColumn(
            "concentration", F.sum(col("share") * col("share")).over(route_window)
        )
    )


def compute_route_year_over_year(flights: DataFrame) -> DataFrame:
    """Compare each route's flight count and mean arrival delay with the previous year.

    A year is included only if the data also contains the previous year. ``status`` indicates
    whether the route was opened, closed or kept. Partial years are not annualized.
    """
    yearly_stats = materialize(
        flights.filter(all_not_null(*ROUTE_COLUMNS, "Year"))
        .groupBy(*ROUTE_COLUMNS, col("Year").cast("long").alias("flown_in"))
        .agg(count("*").alias("count"), avg("ArrDelay").alias("mean"))
    )
    comparison_rows = yearly_stats.select(
        "*",
        explode_projections(
            {"Year": col("flown_in"), "is_current": True},
            {"Year": col("flown_in") + 1, "is_current": False},
        ),
    )
    is_current = col("is_current")
    is_previous = ~col("is_current")
    years = comparison_rows.groupBy("Year").agg(
        (bool_or(is_current) & bool_or(is_previous)).alias("compared")
    )

    def max_if(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    status = (
        when(col("previous_flights") == 0, "opened")
        .when(col("flights") == 0, "closed")
        .otherwise("kept")
    )
    return (
        comparison_rows.join(
            broadcast_if_small(years.filter("compared")), "Year", "left_semi"
        )
        .groupBy(col("Year").cast("int").alias("Year"), *ROUTE_COLUMNS)
        .agg(
            coalesce(max_if(is_current, "count"), lit(0)).alias("flights"),
            coalesce(max_if(is_previous, "count"), lit(0)).alias("previous_flights"),
            max_if(is_current, "mean").alias("mean_delay"),
            max_if(is_previous, "mean").alias("previous_mean_delay"),
        )
        .withColumn("status", status)
    )


def route_schedule_padding(flights: DataFrame, safe_percent: int = 80) -> DataFrame:
    """Compare the median scheduled and actual durations per carrier and route.

    ``overrun_rate`` is the fraction of flights that exceeded their scheduled duration.
    ``safe_minutes`` is the discrete ``safe_percent`` percentile of actual duration: the shortest
    schedule that at least that percentage of flights would have met.
    """
    keys = ("UniqueCarrier", *ROUTE_COLUMNS)
    scheduled = col("CRSElapsedTime")
    actual = col("ActualElapsedTime")
    valid_flights = flights.filter(all_not_null(*keys) & (scheduled > 0) & (actual > 0))

    cumulative_window = Window.partitionBy(*keys).orderBy(actual)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum(FREQUENCY).over(cumulative_window)
    total_count = F.sum(FREQUENCY).over(unbounded_window)
    return (
        build_histogram(valid_flights, *keys, "CRSElapsedTime", "ActualElapsedTime")
        .withColumn("is_safe", 100 * cumulative_count >= safe_percent * total_count)
        .groupBy(*keys)
        .agg(
            F.sum(FREQUENCY).alias("flights"),
            histogram_median(scheduled).alias("scheduled_median"),
            histogram_median(actual).alias("actual_median"),
            (histogram_median(scheduled) - histogram_median(actual)).alias("padding"),
            (histogram_count_if(actual > scheduled) / F.sum(FREQUENCY)).alias(
                "overrun_rate"
            ),
            F.min(when(col("is_safe"), actual)).alias("safe_minutes"),
        )
    )


def run_route_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carrier market shares for each route."""
    return compute_route_market_shares(read_flights(spark, data_dir))


def run_route_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's traffic and delays year over year."""
    return compute_route_year_over_year(read_flights(spark, data_dir))


def run_route_schedule_padding(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Measure schedule padding per carrier and route."""
    return route_schedule_padding(read_flights(spark, data_dir), **options)
