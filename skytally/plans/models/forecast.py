"""Forecast each carrier's mean departure delay one day ahead.

Delays are autocorrelated, both per carrier and network-wide, and vary by weekday and month.
A ridge regression combines these features. It is fitted once, on the days before the first
forecast, and features only use delays from before the date being predicted.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lag,
    lit,
    sqrt,
    unix_date,
    when,
)

from skytally.functions.dates import iso_weekday
from skytally.functions.rows import explode_projections, sums
from skytally.functions.status import all_not_null
from skytally.operators.lineage import materialize, observe_metrics
from skytally.operators.windows import SlidingSum, with_sliding_sums
from skytally.plans.models.holdout import CUTOFF_DATE
from skytally.plans.questions.moving_average import compute_daily_totals
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights
from skytally.sources.workspace import resolve_output_dir

_LOOKBACK_DAYS = (1, 3, 7, 28)
# Prior weight, in flights, that shrinks rolling means towards the overall mean when volume is low.
_ORDINARY_FLIGHTS = 10
_REG_PARAM = 0.5


def _with_recent_excess_delay(
    totals: DataFrame, keys: list[str], prior_mean: float, output_col: str
) -> DataFrame:
    """Add an array of the smoothed mean delay in excess of ``prior_mean`` per lookback window."""
    window_sums = {
        f"{column}_{days}": SlidingSum(column, -days, -1)
        for days in _LOOKBACK_DAYS
        for column in ("flights", "delay_minutes")
    }
    excess_delays = []
    for days in _LOOKBACK_DAYS:
        flights = col(f"flights_{days}")
        minutes = col(f"delay_minutes_{days}")
        smoothed_excess = (minutes - prior_mean * flights) / (
            flights + _ORDINARY_FLIGHTS
        )
        excess_delays.append(coalesce(smoothed_excess, lit(0.0)))
    windowed_df = with_sliding_sums(totals, keys, unix_date("date"), **window_sums)
    return windowed_df.select(*totals.columns, array(*excess_delays).alias(output_col))


def _build_carrier_daily_features(totals: DataFrame, prior_mean: float) -> DataFrame:
    """Build the ``actual`` mean, ``features`` and ``baseline`` forecast per carrier and date."""
    network_df = totals.groupBy("date").agg(*sums("flights", "delay_minutes"))
    network_df = _with_recent_excess_delay(
        network_df, [], prior_mean, "everyone"
    ).select("date", "everyone")
    calendar_features = array(
        *(iso_weekday("date") == weekday for weekday in range(1, 8)),
        *(F.month("date") == month for month in range(1, 13)),
    )
    features = concat("own", "everyone", calendar_features.cast("array<double>"))
    actual = col("delay_minutes") / col("flights")
    baseline = lag(actual, 1, 0.0).over(
        Window.partitionBy("UniqueCarrier").orderBy("date")
    )
    return (
        _with_recent_excess_delay(totals, ["UniqueCarrier"], prior_mean, "own")
        .join(network_df, "date")
        .withColumns(
            {
                "actual": actual,
                "features": array_to_vector(features),
                "baseline": baseline,
            }
        )
        .select("UniqueCarrier", "date", "flights", "actual", "features", "baseline")
    )


def compute_daily_forecasts(flights: DataFrame, start: date = CUTOFF_DATE) -> DataFrame:
    """Return the ``actual`` and ``forecast`` mean delay per carrier and date from ``start`` on.

    ``baseline`` is the carrier's previous daily mean, or 0 if there is none. It is also used
    as the forecast when there is no training data before ``start``.
    """
    is_train = col("date") < start
    totals = compute_daily_totals(
        flights.filter(all_not_null("UniqueCarrier", "DepDelay")), "UniqueCarrier"
    )
    train_sums = (
        F.sum(when(is_train, col(name))) for name in ("flights", "delay_minutes")
    )
    totals, train_flights, train_minutes = observe_metrics(
        materialize, totals, *train_sums
    )

    daily_df = materialize(
        _build_carrier_daily_features(
            totals, train_minutes / train_flights if train_flights else 0.0
        )
    )
    if train_flights:
        regression = LinearRegression(
            labelCol="actual",
            weightCol="flights",
            predictionCol="forecast",
            regParam=_REG_PARAM,
        )
        daily_df = regression.fit(daily_df.filter(is_train)).transform(daily_df)
    else:
        daily_df = daily_df.withColumn("forecast", col("baseline"))
    return daily_df.filter(~is_train).select(
        "UniqueCarrier", "date", "flights", "actual", "forecast", "baseline"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and the baseline, weighted by flight count."""
    prediction_cols = ("forecast", "baseline")
    weight = col("flights")
    rmse_exprs = (
        sqrt(F.sum(weight * (col(name) - col("actual")) ** 2) / F.sum(weight)).alias(
            name
        )
        for name in prediction_cols
    )
    metric_rows = explode_projections(
        *({"predictor": name, "rmse": col(name)} for name in prediction_cols)
    )
    return forecasts.agg(*rmse_exprs, *sums("flights")).select(metric_rows, "flights")


def forecast_daily_delay(
    flights: DataFrame, output_dir: str, start: date = CUTOFF_DATE
) -> DataFrame:
    """Return :func:`compute_daily_forecasts` results, saving ``predictions`` and ``quality``."""
    forecasts = save_table(
        compute_daily_forecasts(flights, start), f"{output_dir}/predictions"
    )
    save_table(evaluate_forecasts(forecasts), f"{output_dir}/quality")
    return forecasts.drop("baseline")


def run_forecast_daily_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Forecast each carrier's daily delay one day ahead, from July 2008 onwards."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/daily_delay"
    return forecast_daily_delay(read_flights(spark, data_dir), job_dir, **options)
