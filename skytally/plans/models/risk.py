"""Predict late arrival and cancellation probabilities using only schedule features."""

from dataclasses import dataclass, replace
from datetime import date
from math import log

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    lit,
    log2,
    rint,
    try_divide,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from skytally.functions.clocks import hour_of_day
from skytally.functions.dates import flight_date, iso_weekday
from skytally.functions.rows import clamp, explode_projections, sums, total_of
from skytally.functions.status import arrived_late, all_not_null
from skytally.operators.joins import broadcast_if_small, apply_join_hint, size_in_bytes
from skytally.operators.lineage import materialize, observe_metrics
from skytally.plans.models.convergence import warn_if_not_converged
from skytally.plans.models.holdout import CUTOFF_DATE, split_train_test
from skytally.schemas import DATE_COLUMNS, FLIGHT_KEY
from skytally.sources.parquet_table import save_table
from skytally.sources.saved_models import load_model, save_model
from skytally.sources.tables import create_empty_df, read_flights
from skytally.sources.workspace import resolve_output_dir

# Heuristic for estimating flight duration. Slack is the scheduled duration minus this estimate.
_GROUND_MINUTES = 35
_MILES_PER_MINUTE = 8
_MAX_SLACK_MINUTES = 40
_SLACK_STEP = 2

# Minimum flight count and positive label rate for a day to be flagged as a shutdown.
_SHUTDOWN_FLIGHTS = 20
_SHUTDOWN_SHARE = 0.75
# Scale up the shutdown indicator so that regularization does not suppress its effect.
_SHUTDOWN_VALUE = 10.0

_NUM_HASH_FEATURES = 2**15
# L2 penalty on the summed loss. It has less effect on carriers and airports with more flights.
_REG_STRENGTH = 30.0
MAX_ITERATIONS = 150
_TOLERANCE = 1e-5
# Rank scores within bins to avoid a global sort in a single task.
_SCORE_BINS = 10_000

_EFFECTS_SCHEMA = "category string, value string, effect double"


def schedule_categories() -> dict[str, Column]:
    """Return the categorical schedule features as string columns, null where unknown."""
    categories = {
        "carrier": col("UniqueCarrier"),
        "leaves_from": col("Origin"),
        "flies_to": col("Dest"),
        # Seasons start in December. A month feature would overfit to one year's storms.
        "season": expr("Month % 12 div 3"),
        "weekday": iso_weekday(flight_date()),
        "hour": hour_of_day("CRSDepTime"),
        "haul": floor(log2("Distance")),
    }
    return {name: value.cast("string") for name, value in categories.items()}


def schedule_slack() -> Column:
    """Return scheduled minus estimated minutes, clamped and bucketed, or 0 if unknown."""
    estimated_minutes = _GROUND_MINUTES + col("Distance") / _MILES_PER_MINUTE
    slack = clamp(
        col("CRSElapsedTime") - estimated_minutes,
        -_MAX_SLACK_MINUTES,
        _MAX_SLACK_MINUTES,
    )
    return coalesce(rint(slack / _SLACK_STEP) * _SLACK_STEP, lit(0.0))


def _hash_features(df: DataFrame, *input_cols: str) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(df)


def _build_weighted_examples(flights: DataFrame, label: str) -> DataFrame:
    """Aggregate flights with identical features and label into examples weighted by ``count``.

    This gives the same fit, but each iteration scans only the distinct examples.
    """
    features = {**schedule_categories(), "slack": schedule_slack(), "label": col(label)}
    group_cols = (value.alias(name) for name, value in features.items())
    return flights.groupBy(*group_cols, "shutdown").count()


def _fit_logistic_regression(
    examples: DataFrame, max_iterations: int
) -> tuple[float, float, DataFrame]:
    """Fit a logistic regression and return its intercept, slack coefficient and effects table."""
    spark = examples.sparkSession
    categories = list(schedule_categories())
    examples, total, positives = observe_metrics(
        materialize, examples, total_of("count"), total_of(col("count") * col("label"))
    )
    if positives in (0, total):
        # With only one class, fall back to an intercept-only model with Laplace smoothing.
        log_odds = log((positives + 1) / (total - positives + 1))
        return (
            log_odds,
            0.0,
            create_empty_df(spark, StructType.fromDDL(_EFFECTS_SCHEMA)),
        )

    model = LogisticRegression(
        weightCol="count",
        regParam=_REG_STRENGTH / total,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    ).fit(_hash_features(examples, *categories, "slack", "shutdown"))
    warn_if_not_converged(
        "logistic regression", model.summary.totalIterations, max_iterations
    )
    coefficients = model.coefficients.toArray()

    # Hash each category value separately to find the index of its coefficient.
    category_values = examples.groupingSets(
        [[name] for name in categories], *categories
    ).count()
    bucket = unwrap_udt("features")["indices"][0].alias("bucket")
    (nonzero_indices,) = coefficients.nonzero()
    bucket_effects = pa.table(
        {"bucket": nonzero_indices, "effect": coefficients[nonzero_indices]}
    )
    effects = (
        _hash_features(category_values.dropna("all", subset=categories), *categories)
        .unpivot([bucket], categories, "category", "value")
        .filter(all_not_null("value"))
        .join(spark.createDataFrame(bucket_effects), "bucket")
        .select("category", "value", "effect")
    )
    unit_slack = _hash_features(
        spark.range(1).select(lit(1.0).alias("slack")), "slack"
    ).first()
    return (
        model.intercept,
        float(unit_slack["features"].dot(coefficients)),
        materialize(effects),
    )


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression stored as interpretable coefficients and scored with joins.

    A flight's log-odds are the ``intercept``, plus ``per_slack_minute`` times its slack, plus
    the ``effect`` of each matching ``category`` and ``value`` in the ``effects`` table.

    A shutdown is a day when nearly every flight has a positive label, a one-off event that
    cannot be predicted from the schedule. Training uses a separate indicator for these days so
    they do not bias the season's coefficient. Scoring replaces that indicator with a constant
    ``shutdown_risk``. ``base_rate`` is the positive label rate over all training rows.
    """

    base_rate: float
    shutdown_risk: float
    intercept: float
    per_slack_minute: float
    effects: DataFrame

    @classmethod
    def train(
        cls,
        flights: DataFrame,
        label: str,
        by_day: bool = False,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "RiskModel":
        """Train on all rows to predict the 0/1 column ``label``. Warn if it does not converge.

        The shutdown risk is calibrated so the mean training probability equals the base rate.
        ``by_day`` calibrates to the mean daily rate instead, so a day with an unusually large
        number of records cannot skew the result.
        """
        flight_count = count("*")
        positives = F.sum(label)
        date_cols = list(DATE_COLUMNS)
        is_shutdown = (flight_count >= _SHUTDOWN_FLIGHTS) & (
            positives >= _SHUTDOWN_SHARE * flight_count
        )
        indicator = when(is_shutdown, _SHUTDOWN_VALUE).otherwise(0.0).alias("shutdown")
        shutdown_flags = broadcast_if_small(flights.groupBy(date_cols).agg(indicator))
        flagged = flights.join(shutdown_flags, date_cols, "left").fillna(
            {"shutdown": 0.0}
        )
        base_model = cls(
            0.0,
            0.0,
            *_fit_logistic_regression(
                _build_weighted_examples(flagged, label), max_iterations
            ),
        )

        scored = base_model.score(flights)
        daily_totals = scored.groupBy(date_cols).agg(
            flight_count.alias("size"), *sums(label, "probability")
        )

        def mean_rate(name: str, per_day: bool) -> Column:
            return (
                avg(col(name) / col("size")) if per_day else F.sum(name) / F.sum("size")
            )

        observed = mean_rate(label, by_day)
        predicted = mean_rate("probability", by_day)
        residual_risk = greatest(
            try_divide(observed - predicted, 1 - predicted), lit(0.0)
        )
        base_rate, shutdown_risk = daily_totals.agg(
            mean_rate(label, False), residual_risk
        ).first()
        return replace(
            base_model, base_rate=base_rate or 0.0, shutdown_risk=shutdown_risk
        )

    def score(self, flights: DataFrame) -> DataFrame:
        """Add a ``probability`` column. Null or unseen feature values have no effect."""
        effects, size_bytes = observe_metrics(
            materialize, self.effects, size_in_bytes(self.effects)
        )
        scored = flights
        log_odds = self.intercept + self.per_slack_minute * schedule_slack()
        for name, value in schedule_categories().items():
            lookup = effects.filter(col("category") == name).select("value", "effect")
            lookup = apply_join_hint(
                lookup.toDF(f"{name}_value", f"{name}_effect"), size_bytes
            )
            scored = scored.join(lookup, value == col(f"{name}_value"), "left")
            log_odds += coalesce(f"{name}_effect", lit(0.0))
        probability = self.shutdown_risk + (1 - self.shutdown_risk) / (
            1 + exp(-log_odds)
        )
        return scored.select(*flights.columns, probability.alias("probability"))

    def save(self, path: str) -> None:
        params = {
            name: value for name, value in vars(self).items() if name != "effects"
        }
        save_model(path, params, self.effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        params, effects = load_model(spark, path)
        return cls(**params, effects=effects)


def evaluate_risk_model(
    predictions: DataFrame, label: str, base_rate: float
) -> DataFrame:
    """Return one row of metrics for the model and one for a constant ``base_rate`` baseline.

    ``auc`` is the exact area under the ROC curve, and ``brier`` is the mean squared error of the
    probabilities.
    """
    label_col = col(label)
    probability = col("probability")
    score_stats = predictions.groupBy(
        floor(probability * _SCORE_BINS).alias("bin"), probability
    ).agg(
        F.sum(label_col).cast("double").alias("events"),
        F.sum(1 - label_col).cast("double").alias("others"),
        F.sum((label_col - probability) ** 2).alias("model"),
        F.sum((label_col - base_rate) ** 2).alias("constant"),
    )
    lower_bin_negatives = F.sum("others").over(Window.orderBy("bin")) - col("others")
    score_stats = materialize(score_stats)
    bin_offsets = (
        score_stats.groupBy("bin")
        .agg(*sums("others"))
        .select("bin", lower_bin_negatives.alias("lower"))
    )
    running_negatives = F.sum("others").over(
        Window.partitionBy("bin").orderBy(probability)
    )
    negatives_below = col("lower") + running_negatives - col("others") / 2
    ranked = score_stats.join(broadcast(bin_offsets), "bin").withColumn(
        "wins", col("events") * negatives_below
    )
    positives = F.sum("events")
    negatives = F.sum("others")
    metrics = ranked.agg(
        coalesce(positives + negatives, lit(0)).cast("long").alias("flights"),
        try_divide(F.sum("wins"), positives * negatives).alias("auc"),
        *(
            (F.sum(name) / (positives + negatives)).alias(name)
            for name in ("model", "constant")
        ),
    )
    predictors = explode_projections(
        {"predictor": "model", "auc": col("auc"), "brier": col("model")},
        {"predictor": "constant", "auc": 0.5, "brier": col("constant")},
    )
    return metrics.select(predictors, "flights")


def predict_risk(
    flights: DataFrame,
    label: str,
    output_dir: str,
    cutoff: date = CUTOFF_DATE,
    **training,
) -> DataFrame:
    """Train on flights before ``cutoff`` and return the later ones with their ``probability``.

    Saves the ``model``, ``predictions`` and ``quality`` metrics under ``output_dir``.
    """
    train_df, test_df = split_train_test(flights, cutoff)
    model = RiskModel.train(train_df, label, **training)
    model.save(f"{output_dir}/model")
    predictions = model.score(test_df).select(*FLIGHT_KEY, label, "probability")
    predictions = save_table(predictions, f"{output_dir}/predictions")
    save_table(
        evaluate_risk_model(predictions, label, model.base_rate),
        f"{output_dir}/quality",
    )
    return predictions


def predict_late_arrival(flights: DataFrame, output_dir: str, **options) -> DataFrame:
    """Run :func:`predict_risk` for the ``late`` label on flights with a non-null arrival delay."""
    labeled = flights.filter(all_not_null("ArrDelay")).withColumn(
        "late", arrived_late().cast("int")
    )
    return predict_risk(labeled, "late", output_dir, by_day=True, **options)


def predict_cancellation(flights: DataFrame, output_dir: str, **options) -> DataFrame:
    """Run :func:`predict_risk` for the ``Cancelled`` label on flights where it is 0 or 1."""
    labeled = flights.filter(col("Cancelled").isin(0, 1))
    return predict_risk(labeled, "Cancelled", output_dir, **options)


def run_predict_late_arrival(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict the late arrival probability of each flight from July 2008 onward."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/late_arrival"
    return predict_late_arrival(read_flights(spark, data_dir), job_dir, **options)


def run_predict_cancellation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict the cancellation probability of each flight from July 2008 onward."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/cancellation"
    return predict_cancellation(read_flights(spark, data_dir), job_dir, **options)
