"""Predict the gate-to-gate duration of scheduled flights."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    rint,
    when,
)

from skytally.functions.clocks import hour_of_day
from skytally.functions.rows import clamp, explode_projections
from skytally.functions.status import all_not_null
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import materialize
from skytally.operators.quantiles import FREQUENCY, build_histogram, histogram_median
from skytally.plans.models.holdout import CUTOFF_DATE, split_train_test
from skytally.schemas import FLIGHT_KEY, ROUTE_COLUMNS
from skytally.sources.parquet_table import save_table
from skytally.sources.saved_models import load_model, save_model
from skytally.sources.tables import read_flights
from skytally.sources.workspace import resolve_output_dir

_TARGET_COLUMN = "ActualElapsedTime"
# Weight of the distance regression prior, in flights. Stabilises estimates for low-volume routes.
_LINEAR_PRIOR_WEIGHT = 2
# Cap distances at this multiple of the longest known route; larger values are unreliable.
_NEW_ROUTE_REACH = 1.5
# Fallback prediction when there is no training data.
_DEFAULT_MINUTES = 120.0


def _valid_distance() -> Column:
    return when(col("Distance") > 0, col("Distance"))


@dataclass(frozen=True)
class DistanceLine:
    """Linear regression of minutes on miles, falling back to ``median`` for null distances."""

    median: float
    intercept: float
    per_mile: float
    max_miles: float

    @classmethod
    def fit(cls, routes: DataFrame, median: float) -> "DistanceLine":
        """Regress the routes' median minutes on their median miles, weighted by flight count."""
        miles, minutes = col("miles"), col("minutes")

        def weighted_mean(value: Column) -> Column:
            return F.sum(value * col(FREQUENCY)) / F.sum(FREQUENCY)

        means = map(weighted_mean, (miles, minutes, miles * miles, miles * minutes))
        summary = routes.filter(all_not_null("miles")).agg(
            *means, F.min(miles), F.max(miles)
        )
        x, y, xx, xy, min_distance, max_distance = summary.first()
        if min_distance == max_distance:
            return cls(median, median, 0.0, 0.0)
        slope = (xy - x * y) / (xx - x * x)
        return cls(median, y - slope * x, slope, _NEW_ROUTE_REACH * max_distance)

    def at(self, miles: Column) -> Column:
        prediction = self.intercept + self.per_mile * clamp(miles, 0.0, self.max_miles)
        return coalesce(prediction, lit(self.median))


@dataclass(frozen=True)
class DurationModel:
    """Per-route duration estimates, with hourly offsets and a distance regression for new routes.

    All estimates use medians, so they are robust to outliers in time or distance. Predictions
    for known routes do not depend on the flight's own Distance.
    """

    routes: DataFrame
    line: DistanceLine
    hour_minutes: list[float]

    @classmethod
    def train(cls, flights: DataFrame) -> "DurationModel":
        """Train in a single pass over flights that have an actual elapsed time."""
        features_df = flights.withColumns(
            {"hour": hour_of_day("CRSDepTime"), "miles": _valid_distance()}
        )
        histogram = materialize(
            build_histogram(
                features_df, *ROUTE_COLUMNS, "hour", "miles", _TARGET_COLUMN
            )
        )
        route_medians = materialize(
            histogram.filter(all_not_null(*ROUTE_COLUMNS))
            .groupBy(*ROUTE_COLUMNS)
            .agg(
                histogram_median("miles").alias("miles"),
                histogram_median(_TARGET_COLUMN).alias("minutes"),
                F.sum(FREQUENCY).alias(FREQUENCY),
            )
        )
        median = histogram.agg(histogram_median(_TARGET_COLUMN)).first()[0]
        line = DistanceLine.fit(route_medians, median or _DEFAULT_MINUTES)

        route_weight = col(FREQUENCY) / (col(FREQUENCY) + _LINEAR_PRIOR_WEIGHT)
        base_minutes = route_weight * col("minutes") + (1 - route_weight) * line.at(
            col("miles")
        )
        routes = route_medians.select(
            *ROUTE_COLUMNS, base_minutes.alias("usual_minutes")
        )

        residual = rint(col(_TARGET_COLUMN) - col("usual_minutes"))
        hourly_df = (
            histogram.join(routes, list(ROUTE_COLUMNS))
            .groupBy("hour")
            .agg(histogram_median(residual))
        )
        hour_offsets = dict(hourly_df.collect())
        return cls(routes, line, [hour_offsets.get(hour, 0.0) for hour in range(24)])

    def score(self, flights: DataFrame) -> DataFrame:
        """Add each flight's ``predicted_minutes``, which is always at least 1."""
        base_minutes = coalesce("usual_minutes", self.line.at(_valid_distance()))
        hour_offset = get(lit(self.hour_minutes), hour_of_day("CRSDepTime"))
        prediction = greatest(base_minutes + coalesce(hour_offset, lit(0.0)), lit(1.0))
        joined_df = flights.join(
            broadcast_if_small(self.routes), list(ROUTE_COLUMNS), "left"
        )
        return joined_df.select(*flights.columns, prediction.alias("predicted_minutes"))

    def save(self, path: str) -> None:
        params = {"line": asdict(self.line), "hour_minutes": self.hour_minutes}
        save_model(path, params, self.routes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        params, routes = load_model(spark, path)
        return cls(routes, DistanceLine(**params["line"]), params["hour_minutes"])


def evaluate_duration_model(scored_df: DataFrame, median: float) -> DataFrame:
    """Compute the mean absolute error of the model and of a constant ``median`` baseline."""
    predictions = {"model": col("predicted_minutes"), "constant": lit(median)}
    mae_exprs = (
        avg(F.abs(col(_TARGET_COLUMN) - pred)).alias(name)
        for name, pred in predictions.items()
    )
    metric_rows = explode_projections(
        *({"predictor": name, "mae": col(name)} for name in predictions)
    )
    return scored_df.agg(*mae_exprs, count("*").alias("flights")).select(
        metric_rows, "flights"
    )


def predict_elapsed_time(
    flights: DataFrame, output_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Train on flights before ``cutoff`` and return the test set with ``predicted_minutes``.

    Saves the ``model``, ``predictions`` and ``quality`` metrics under ``output_dir``.
    """
    train_df, test_df = split_train_test(
        flights.filter(col(_TARGET_COLUMN) > 0), cutoff
    )
    model = DurationModel.train(train_df)
    model.save(f"{output_dir}/model")
    scored_df = model.score(test_df).select(
        *FLIGHT_KEY, "Dest", _TARGET_COLUMN, "predicted_minutes"
    )
    scored_df = save_table(scored_df, f"{output_dir}/predictions")
    save_table(
        evaluate_duration_model(scored_df, model.line.median), f"{output_dir}/quality"
    )
    return scored_df


def run_predict_elapsed_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict the gate-to-gate time of each flight from July 2008 onwards."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/elapsed_time"
    return predict_elapsed_time(read_flights(spark, data_dir), job_dir, **options)
