"""Tests for the models using held-out flights, edge cases and reference solutions."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from skytally.functions.dates import flight_date
from skytally.plans.models import duration, effects, forecast, linear, peers, risk
from skytally.plans.models.convergence import ConvergenceWarning
from skytally.plans.models.holdout import CUTOFF_DATE, split_train_test
from skytally.schemas import DATE_COLUMNS, FLIGHT_KEY
from skytally.sources.tables import read_flights
from tests.building import create_flights_df, records
from tests.comparing import assert_rows, collect_rows

SCHEDULE_COLUMNS = (*FLIGHT_KEY, "Dest", "Distance", "CRSDepTime")


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def quality(spark, output_dir):
    return {
        row.predictor: row
        for row in spark.read.parquet(f"{output_dir}/quality").collect()
    }


def compute_roc_auc(labels, scores):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / positive_count / (len(labels) - positive_count)


@pytest.mark.parametrize(
    ("predict", "label", "known", "least_auc"),
    [
        (risk.predict_late_arrival, "late", "ArrDelay IS NOT NULL", 0.68),
        (risk.predict_cancellation, "Cancelled", "Cancelled IN (0, 1)", 0.56),
    ],
    ids=["late", "cancelled"],
)
def test_risk_model_exceeds_min_auc_with_schedule_features_only(
    spark, sample_dir, tmp_path, predict, label, known, least_auc
):
    flights = read_flights(spark, sample_dir)
    predictions = predict(flights, str(tmp_path))
    scored = to_pandas(predictions)
    model = risk.RiskModel.load(spark, f"{tmp_path}/model")

    auc = compute_roc_auc(scored[label], scored["probability"])
    assert auc > least_auc
    assert scored["probability"].between(0, 1).all()
    assert scored["probability"].mean() == pytest.approx(model.base_rate, rel=0.25)

    metrics = quality(spark, tmp_path)
    assert metrics["model"].auc == pytest.approx(auc, abs=0.002)
    baseline_brier = ((scored[label] - model.base_rate) ** 2).mean()
    assert metrics["constant"].brier == pytest.approx(baseline_brier)

    schedules = split_train_test(flights.where(known), CUTOFF_DATE)[1].select(
        *SCHEDULE_COLUMNS, "CRSElapsedTime"
    )
    rescored = model.score(schedules).select(*FLIGHT_KEY, "probability")
    assert_rows(rescored, collect_rows(predictions.drop(label)))


def test_risk_model_recovers_synthetic_effects_and_scores_unseen_values(spark):
    rng = random.Random(2)
    defaults = {"Year": 2008, "Month": 1, "DayofMonth": 1, "Distance": 400}
    true_rates = {("AA", 85): 0.5, ("AA", 105): 0.2, ("BB", 85): 0.8, ("BB", 105): 0.5}
    train_rows = [
        (*features, int(rng.random() < p))
        for features, p in true_rates.items()
        for _ in range(4000)
    ]
    train_df = create_flights_df(
        spark,
        records("UniqueCarrier CRSElapsedTime Cancelled", *train_rows, **defaults),
    )
    model = risk.RiskModel.train(train_df, "Cancelled")

    schedules = [
        *records("UniqueCarrier CRSElapsedTime", *true_rates, ("new", 95), **defaults),
        {},
    ]
    scored = model.score(create_flights_df(spark, schedules)).collect()
    actual = {
        (row.UniqueCarrier, row.CRSElapsedTime): row.probability for row in scored
    }
    assert 0 < actual.pop((None, None)) < 1
    assert actual == pytest.approx({**true_rates, ("new", 95): 0.5}, abs=0.03)


@pytest.mark.parametrize(
    ("by_day", "expected"),
    [(False, (56 + 500) / (56 * 20 + 500)), (True, (56 * 0.05 + 1) / 57)],
)
def test_mass_cancellation_day_raises_risk_equally_across_seasons(
    spark, by_day, expected
):
    days = [(month, day) for month in (1, 4) for day in range(1, 29)]
    normal_rows = [(*day, int(flight == 0)) for day in days for flight in range(20)]
    rows = records(
        "Month DayofMonth Cancelled", *normal_rows, *[(4, 30, 1)] * 500, Year=2008
    )
    model = risk.RiskModel.train(create_flights_df(spark, rows), "Cancelled", by_day)

    schedules = create_flights_df(
        spark, records("Month", (1,), (4,), Year=2009, DayofMonth=5)
    )
    actual = [row.probability for row in model.score(schedules).collect()]
    assert actual == pytest.approx([expected] * 2, abs=0.005)


def test_duplicate_cancellations_contribute_to_mean_risk(spark, sample_dir, tmp_path):
    flights = read_flights(spark, sample_dir)
    cancelled_row = flights.where(
        "Cancelled = 1 AND Year = 2007 AND Month = 3 AND DayofMonth < 29"
    ).first()
    flights = flights.union(create_flights_df(spark, [cancelled_row.asDict()] * 2000))
    train_df, _ = split_train_test(flights.where("Cancelled IN (0, 1)"), CUTOFF_DATE)
    train_count, base_rate = train_df.agg(count("*"), avg("Cancelled")).first()

    (mean_risk,) = (
        risk.predict_cancellation(flights, str(tmp_path))
        .agg(avg("probability"))
        .first()
    )
    assert train_count >= 20_000 and mean_risk == pytest.approx(base_rate, rel=0.1)


def test_warns_when_fit_does_not_converge(spark, sample_dir):
    flights = read_flights(spark, sample_dir).where("Cancelled IN (0, 1)")
    with pytest.warns(ConvergenceWarning, match="logistic"):
        risk.RiskModel.train(flights, "Cancelled", max_iterations=2)
    with pytest.warns(ConvergenceWarning, match="k-means"):
        peers.cluster_airports(flights, max_iterations=1)


def test_labels_after_cutoff_do_not_leak_into_risk_model(spark, tmp_path):
    rows = records(
        "Month DayofMonth Cancelled", (6, 30, 0), (7, 1, 1), (7, 2, 1), Year=2008
    )
    scored = risk.predict_cancellation(create_flights_df(spark, rows), str(tmp_path))
    assert_rows(scored.select("DayofMonth", "probability"), [(1, 1 / 3), (2, 1 / 3)])


def test_duration_model_beats_baseline_with_schedule_features_only(
    spark, sample_dir, tmp_path
):
    flights = read_flights(spark, sample_dir)
    predictions = duration.predict_elapsed_time(flights, str(tmp_path))
    train_df, test_df = split_train_test(
        flights.where("ActualElapsedTime > 0"), CUTOFF_DATE
    )

    scored = to_pandas(predictions)
    median = train_df.agg(F.median("ActualElapsedTime")).first()[0]
    model_mae = (scored["ActualElapsedTime"] - scored["predicted_minutes"]).abs().mean()
    baseline_mae = (scored["ActualElapsedTime"] - median).abs().mean()
    assert model_mae < 0.22 * baseline_mae
    metrics = {name: row.mae for name, row in quality(spark, tmp_path).items()}
    assert metrics == pytest.approx({"model": model_mae, "constant": baseline_mae})

    rescored = duration.DurationModel.load(spark, f"{tmp_path}/model").score(
        test_df.select(*SCHEDULE_COLUMNS)
    )
    expected = predictions.drop("ActualElapsedTime")
    assert_rows(rescored.select(*expected.columns), collect_rows(expected))


def test_duration_model_handles_invalid_distances_and_unseen_routes(spark):
    train_rows = [("A", "B", 400, 80), ("A", "C", 800, 130)] * 5 + [
        ("A", "B", 4000, 2000)
    ]
    model = duration.DurationModel.train(
        create_flights_df(
            spark, records("Origin Dest Distance ActualElapsedTime", *train_rows)
        )
    )
    cases = [
        ("A", "B", 9999, 80.0),
        ("A", "new", 600, 105.0),
        ("A", "far", 10**9, 180.0),
    ]
    cases += [("A", "new", None, 130.0), (None, None, -1, 130.0)]
    schedules = create_flights_df(
        spark, records("Origin Dest Distance", *(case[:3] for case in cases))
    )
    assert_rows(
        model.score(schedules).select(
            "Origin", "Dest", "Distance", "predicted_minutes"
        ),
        cases,
    )


@pytest.mark.parametrize(
    ("job", "usable", "low", "high"),
    [
        (risk.run_predict_late_arrival, "ArrDelay IS NOT NULL", 0, 1),
        (duration.run_predict_elapsed_time, "ActualElapsedTime > 0", 1, 1e300),
    ],
    ids=["late", "duration"],
)
def test_models_score_every_edge_case_flight(spark, odd_dir, job, usable, low, high):
    predictions = [row[-1] for row in job(spark, odd_dir).collect()]
    assert (
        len(predictions)
        == split_train_test(read_flights(spark, odd_dir).where(usable), CUTOFF_DATE)[
            1
        ].count()
    )
    assert all(low <= value <= high for value in predictions)


def test_forecast_beats_previous_day_and_global_mean_baselines(
    spark, sample_dir, tmp_path
):
    flights = read_flights(spark, sample_dir)
    forecasts = to_pandas(forecast.forecast_daily_delay(flights, str(tmp_path)))
    forecasts = forecasts.set_index(["UniqueCarrier", "date"]).sort_index()

    delays_df = flights.select("UniqueCarrier", flight_date().alias("date"), "DepDelay")
    delays = to_pandas(delays_df.dropna())
    daily_means = delays.groupby(["UniqueCarrier", "date"])["DepDelay"].mean()
    is_forecast = daily_means.index.get_level_values("date") >= CUTOFF_DATE
    assert forecasts["actual"].to_dict() == pytest.approx(
        daily_means[is_forecast].to_dict()
    )

    def compute_rmse(predicted):
        return math.sqrt(
            np.average(
                (forecasts["actual"] - predicted) ** 2, weights=forecasts["flights"]
            )
        )

    model_rmse = compute_rmse(forecasts["forecast"])
    baseline_rmse = compute_rmse(
        daily_means.groupby("UniqueCarrier").shift(fill_value=0)[is_forecast]
    )
    assert model_rmse < 0.85 * baseline_rmse
    assert model_rmse < compute_rmse(
        delays[delays["date"] < CUTOFF_DATE]["DepDelay"].mean()
    )
    metrics = {name: row.rmse for name, row in quality(spark, tmp_path).items()}
    assert metrics == pytest.approx({"forecast": model_rmse, "baseline": baseline_rmse})


def test_forecast_ignores_same_day_and_future_data(spark, odd_dir):
    flights = read_flights(spark, odd_dir)
    day = date(2008, 7, 2)
    perturbed_delay = when(flight_date() >= day, col("DepDelay") + 500).otherwise(
        col("DepDelay")
    )

    def forecast_through_day(df):
        forecasts = forecast.compute_daily_forecasts(df).where(col("date") <= day)
        return collect_rows(forecasts.select("UniqueCarrier", "date", "forecast"))

    original = forecast_through_day(flights)
    assert original and all(math.isfinite(row[-1]) for row in original)
    assert_rows(
        forecast_through_day(flights.withColumn("DepDelay", perturbed_delay)), original
    )


@pytest.mark.parametrize(
    ("history", "expected"), [([], 0.0), ([(2008, 1, 1, "AA", 4)], 4.0)]
)
def test_forecast_handles_cold_start_carrier(spark, history, expected):
    columns = " ".join([*DATE_COLUMNS, "UniqueCarrier", "DepDelay"])
    flights = create_flights_df(
        spark, records(columns, *history, (2008, 7, 1, "new", 9))
    )
    assert_rows(
        forecast.compute_daily_forecasts(flights).select("forecast"), [(expected,)]
    )


def test_airports_are_assigned_to_nearest_centroid(spark, sample_dir):
    airports = to_pandas(peers.run_cluster_airports(spark, sample_dir)).set_index(
        "Origin"
    )
    labels = airports.pop("cluster").to_numpy()
    features = airports.assign(flights=np.log(airports["flights"])).to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() < 0.55 * (features**2).sum()


def test_clustering_handles_few_airports_with_identical_or_missing_features(spark):
    profiles = [("A", 5, 100), ("B", 5, 100), ("no delay", None, 100), (None, 5, 100)]
    rows = records("Origin DepDelay Distance", *profiles * 10, *[("small", 1, 1)] * 9)
    actual = peers.cluster_airports(create_flights_df(spark, rows))
    assert_rows(actual, [("A", 10, 0.0, 5.0, 100.0, 0), ("B", 10, 0.0, 5.0, 100.0, 0)])


def fit_delay_model(spark, rows):
    flights = create_flights_df(
        spark, records("DepDelay TaxiOut Distance ArrDelay", *rows)
    )
    return linear.fit_arrival_delay(flights)


def test_arrival_delay_fit_matches_exact_least_squares_solution(spark):
    data = np.random.default_rng(4).integers(-50, 900, size=(60, 4))
    design_matrix = np.column_stack([np.ones(len(data)), data[:, :3]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, data[:, 3])
    assert_rows(
        fit_delay_model(spark, [*data.tolist(), (1, None, 3, 4)]),
        [(60, *coefficients, math.sqrt(rss / 60))],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 2, 4, 1), (2, 5, 3, 7), (9, 1, 1, 2)],
        [(n, 7, n * n, n % 3) for n in range(20)],
        [(n, n * n, 3 * n - 7 * n * n + 11, n % 3) for n in range(20)],
    ],
    ids=["too few", "constant", "dependent"],
)
def test_rank_deficient_fit_returns_nulls(spark, rows):
    assert_rows(fit_delay_model(spark, rows), [(len(rows), *[None] * 5)])


def test_correlation_is_stable_for_large_values_with_low_variance(spark):
    offsets = [(0, 1), (1, 0), (2, 5), (3, 3), (7, 4)]
    rows = [(2**31 - 1 - x, -(2**31) + y, 2**31 - 1) for x, y in offsets]
    actual = linear.delay_correlations(
        create_flights_df(spark, records("DepDelay ArrDelay TaxiIn", *rows))
    )
    assert_rows(
        actual.where("observations > 0"),
        [
            ("DepDelay", "ArrDelay", 5, -np.corrcoef(*zip(*offsets))[0, 1]),
            ("DepDelay", "TaxiIn", 5, None),
            ("ArrDelay", "TaxiIn", 5, None),
        ],
    )


def test_adjusted_effects_match_exact_ridge_solution(spark):
    rng = random.Random(8)
    rows = [
        (
            *map(rng.choice, ("AAABC", "XY", "XYZ")),
            rng.randint(1, 9),
            rng.randint(-9, 200),
        )
        for _ in range(400)
    ]
    invalid_rows = [
        ("A", "X", "Y", 32, 900),
        (None, "X", "Y", 1, 900),
        ("D", "X", "Y", 1, None),
    ]
    columns = "UniqueCarrier Origin Dest DayofMonth ArrDelay"
    flight_records = records(columns, *rows, *invalid_rows, Year=2008, Month=1)
    actual = effects.fit_adjusted_delay_effects(
        create_flights_df(spark, flight_records), tolerance=1e-3
    ).collect()

    def matches_level(row, level):
        same_day = level.date == date(2008, 1, row[3])
        return (
            level.UniqueCarrier == row[0]
            or (level.Origin, level.Dest) == row[1:3]
            or same_day
        )

    design_matrix = np.array(
        [[matches_level(row, level) for level in actual] for row in rows], float
    )
    delays = np.array([row[-1] for row in rows])
    system = design_matrix.T @ design_matrix + 10 * np.eye(3 + 6 + 9)
    expected = np.linalg.solve(system, design_matrix.T @ (delays - delays.mean()))
    assert [level.effect for level in actual] == pytest.approx(expected, abs=1e-3)
    assert [level.flights for level in actual] == design_matrix.sum(axis=0).tolist()
