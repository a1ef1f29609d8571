"""Delay distributions and causes per carrier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from skytally.functions.rows import sums, total_of
from skytally.functions.status import all_not_null
from skytally.operators.quantiles import (
    build_histogram,
    histogram_percentile,
    histogram_count_if,
)
from skytally.plans.questions.statistics import compute_weather_delay_points
from skytally.schemas import DELAY_CAUSE_COLUMNS, MONTH_COLUMNS
from skytally.sources.tables import read_flights

DELAY_MEASURES = ("DepDelay", "ArrDelay", "CarrierDelay")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def compute_delay_cause_rollup(flights: DataFrame) -> DataFrame:
    """Sum delay minutes by cause per carrier and month, with month, year and grand totals.

    ``level`` distinguishes subtotals from groups whose key is null in the source data. Flights
    are pre-aggregated at the finest grain before the rollup.
    """
    group_cols = (*MONTH_COLUMNS, "UniqueCarrier")
    delay_cols = {
        f"{cause}_minutes": column for cause, column in DELAY_CAUSE_COLUMNS.items()
    }
    carrier_month_totals = flights.groupBy(*group_cols).agg(
        count("*").alias("flights"),
        *(total_of(column).alias(name) for name, column in delay_cols.items()),
    )
    rollup_level = (
        when(grouping("Year") == 1, "total")
        .when(grouping("Month") == 1, "year")
        .when(grouping("UniqueCarrier") == 1, "month")
        .otherwise("carrier")
    )
    weather_share = try_divide("weather_minutes", sum(col(name) for name in delay_cols))
    return (
        carrier_month_totals.rollup(*group_cols)
        .agg(rollup_level.alias("level"), *sums("flights", *delay_cols))
        .select(
            "level",
            *group_cols,
            "flights",
            *delay_cols,
            weather_share.alias("weather_share"),
        )
    )


def compute_carrier_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute exact ``PERCENTILES`` of ``DELAY_MEASURES`` per carrier; null if no values exist."""
    unpivoted_delays = flights.unpivot(
        "UniqueCarrier", list(DELAY_MEASURES), "measure", "minutes"
    )
    return (
        build_histogram(unpivoted_delays, "UniqueCarrier", "measure", "minutes")
        .groupBy("UniqueCarrier", "measure")
        .agg(
            histogram_count_if(all_not_null("minutes")).alias("observations"),
            histogram_percentile("minutes", list(PERCENTILES.values())).alias("found"),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("found")
    )


def fit_carrier_delay_regression(flights: DataFrame, min_delay: int = 0) -> DataFrame:
    """Fit a linear regression of mean weather delay on departure delay, per carrier and year.

    The fit requires at least two points; ``r_squared`` is also null if weather delay is constant.
    """
    group_cols = ("UniqueCarrier", "Year")
    points = compute_weather_delay_points(
        flights.filter(all_not_null(*group_cols)), *group_cols, min_delay=min_delay
    )
    return points.groupBy(*group_cols).agg(
        count("*").alias("points"),
        regr_intercept("y", "x").alias("intercept"),
        regr_slope("y", "x").alias("slope"),
        when(F.min("y") < F.max("y"), regr_r2("y", "x")).alias("r_squared"),
    )


def run_delay_cause_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delay minutes by cause, with subtotals."""
    return compute_delay_cause_rollup(read_flights(spark, data_dir))


def run_carrier_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of each carrier's delays."""
    return compute_carrier_delay_percentiles(read_flights(spark, data_dir))


def run_carrier_delay_regression(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Regress mean weather delay on departure delay for each carrier and year."""
    return fit_carrier_delay_regression(read_flights(spark, data_dir), **options)
