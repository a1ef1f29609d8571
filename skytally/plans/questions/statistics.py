"""Standard queries that return a single row, with null values if there is no data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regr_intercept, regr_slope

from skytally.operators.quantiles import build_histogram, histogram_percentile
from skytally.operators.summaries import value_mean
from skytally.sources.tables import read_flights

# Output column name for scalar results.
ANSWER_COLUMN = "_c0"


def max_weather_delay(
    flights: DataFrame, first_month: int = 1, last_month: int = 3
) -> DataFrame:
    """Return the maximum weather delay in an inclusive month range, across all years."""
    flights_in_range = flights.filter(col("Month").between(first_month, last_month))
    return flights_in_range.agg(F.max("WeatherDelay").alias(ANSWER_COLUMN))


def compute_exact_percentile(
    flights: DataFrame, column: str, fraction: float
) -> DataFrame:
    """Compute the exact, interpolated percentile of a column's non-null values."""
    return build_histogram(flights, column).agg(
        histogram_percentile(column, fraction).alias(ANSWER_COLUMN)
    )


def median_distance(flights: DataFrame) -> DataFrame:
    """Compute the exact median of Distance."""
    return compute_exact_percentile(flights, "Distance", 0.5)


def carrier_delay_p95(flights: DataFrame, fraction: float = 0.95) -> DataFrame:
    """Compute the exact 95th percentile of CarrierDelay. Nulls are ignored, not treated as 0."""
    return compute_exact_percentile(flights, "CarrierDelay", fraction)


def compute_weather_delay_points(
    flights: DataFrame, *keys: str, min_delay: int = 0
) -> DataFrame:
    """Compute the mean weather delay ``y`` per key and departure delay ``x``.

    ``y`` is 0 for groups whose weather delays are all null. The default is applied after
    averaging, so nulls never lower a mean.
    """
    return (
        flights.filter(col("DepDelay") >= min_delay)
        .groupBy(*keys, col("DepDelay").alias("x"))
        .agg(coalesce(value_mean(flights, "WeatherDelay"), lit(0.0)).alias("y"))
    )


def delay_regression(flights: DataFrame, min_delay: int = 0) -> DataFrame:
    """Fit a least-squares line to the output of :func:`compute_weather_delay_points`.

    The intercept and slope are null if there are fewer than two points.
    """
    return compute_weather_delay_points(flights, min_delay=min_delay).agg(
        regr_intercept("y", "x").alias("intercept"), regr_slope("y", "x").alias("slope")
    )


def run_max_weather_delay(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the maximum weather delay in the first quarter."""
    return max_weather_delay(read_flights(spark, data_dir), **options)


def run_median_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median flight distance."""
    return median_distance(read_flights(spark, data_dir))


def run_carrier_delay_p95(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the 95th percentile of carrier-caused delay."""
    return carrier_delay_p95(read_flights(spark, data_dir), **options)


def run_delay_regression(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fit a linear regression of mean weather delay on departure delay."""
    return delay_regression(read_flights(spark, data_dir), **options)
