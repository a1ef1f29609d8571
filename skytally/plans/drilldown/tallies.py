"""Intermediate counts, means and sums underlying the standard queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from skytally.functions.status import all_not_null
from skytally.plans.questions.statistics import (
    compute_exact_percentile,
    compute_weather_delay_points,
)
from skytally.plans.questions.traffic import count_departures
from skytally.sources.tables import read_airports, read_flights


def run_departures_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights from each origin."""
    return count_departures(read_flights(spark, data_dir)).drop("cancelled")


def run_busiest_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort origins by flight count, descending."""
    return run_departures_by_origin(spark, data_dir).orderBy(desc("flights"), "Origin")


def run_tail_reports_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights from each origin that have a non-null tail number."""
    by_origin = read_flights(spark, data_dir).groupBy("Origin")
    return by_origin.agg(count("TailNum").alias("with_tail"))


def run_cancellations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations per origin, excluding origins with none."""
    counts = count_departures(read_flights(spark, data_dir))
    return counts.filter(col("cancelled") > 0).drop("flights")


def run_most_cancelled_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort origins by cancellation count and then airport code, both descending."""
    counts = run_cancellations_by_origin(spark, data_dir)
    return counts.orderBy(desc("cancelled"), desc("Origin"))


def run_cancellation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and cancellations for origins with cancellations; one scan avoids a join."""
    counts = count_departures(
        read_flights(spark, data_dir).filter(all_not_null("Origin"))
    )
    return counts.filter(col("cancelled") > 0)


def run_named_cancellation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts used to compute each cancellation rate, with airport name and city."""
    airport_names = read_airports(spark, data_dir).select(
        col("iata").alias("Origin"), "airport", "city"
    )
    return run_cancellation_counts(spark, data_dir).join(airport_names, "Origin")


def run_cancellation_rate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate per origin code, including codes not in the airport lookup."""
    rate = col("cancelled") / col("flights")
    return run_cancellation_counts(spark, data_dir).select(
        "Origin", rate.alias("percentage")
    )


def run_taxi_in_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi-in time per origin, one component of each airport's total taxi time."""
    by_origin = read_flights(spark, data_dir).groupBy(col("Origin").alias("airport"))
    return by_origin.agg(avg("TaxiIn").alias("taxi"))


def run_quickest_taxi_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort airports by mean taxi-in time, ascending with nulls first."""
    return run_taxi_in_by_origin(spark, data_dir).orderBy("taxi", "airport")


def run_record_weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum weather delay across all flights, regardless of month."""
    return read_flights(spark, data_dir).agg(F.max("WeatherDelay").alias("longest"))


def run_long_haul_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th percentile of distance, for comparison with the median."""
    return compute_exact_percentile(
        read_flights(spark, data_dir), "Distance", 0.95
    ).toDF("p95")


def run_delay_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum departure delay, and its product with weather delay, over all flights."""
    delay_product = col("DepDelay").cast("long") * col("WeatherDelay")
    # Sum as decimals to keep the result exact and avoid overflow.
    sum_of_products = F.sum(delay_product.cast("decimal(28)"))
    return read_flights(spark, data_dir).agg(
        F.sum("DepDelay").alias("delay_minutes"),
        sum_of_products.alias("delay_times_weather"),
    )


def run_regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data points in the weather delay regression and sum their mean weather delays."""
    points = compute_weather_delay_points(read_flights(spark, data_dir))
    return points.agg(count("*").alias("points"), F.sum("y").alias("weather_minutes"))
