"""Tests for sketch error bounds and for exact-size, unbiased, reproducible sampling."""

import math
from collections import Counter, defaultdict

import pytest

from skytally.operators.sampling import sample_per_group
from skytally.plans.estimates import extract, sketches
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.tables import read_flights
from tests.building import nullify_na_strings
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_ranks_are_close(flights):
    delays = defaultdict(list)
    for origin, year, delay in flights.select("Origin", "Year", "DepDelay").collect():
        if delay is not None:
            delays[origin, year].append(delay)

    estimates = sketches.approx_delay_percentiles(flights).collect()
    assert len(estimates) == len(delays)
    for row in estimates:
        values = delays[row.Origin, row.Year]
        assert row.observations == len(values)
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in values
            assert (
                sum(v < row[name] for v in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(v <= row[name] for v in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    assert_ranks_are_close(read_flights(spark, data_dir))


def test_approx_percentiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    columns = ["'HUB' AS Origin", "2008 AS Year", "hash(id) AS DepDelay"]
    assert_ranks_are_close(spark.range(120_000).selectExpr(*columns))


def test_approx_distinct_aircraft_is_reproducible_from_saved_sketches(
    spark, data_dir, tmp_path
):
    tail_nums = defaultdict(list)
    non_null_df = (
        read_flights(spark, data_dir)
        .select("Origin", "Year", "Month", "TailNum")
        .dropna()
    )
    for origin, year, month, tail_num in non_null_df.collect():
        if tail_num and 1 <= month <= 12:
            tail_nums["month", origin, year, month].append(tail_num)
            tail_nums["year", origin, year, None].append(tail_num)
            tail_nums["all", origin, None, None].append(tail_num)

    estimates = collect_rows(
        sketches.run_approx_distinct_aircraft(spark, data_dir, str(tmp_path))
    )
    assert len(estimates) == len(tail_nums)
    for *key, flight_count, aircraft_count in estimates:
        assert flight_count == len(tail_nums[tuple(key)])
        assert aircraft_count == pytest.approx(
            len(set(tail_nums[tuple(key)])), rel=0.03
        )
    saved_sketches = spark.read.parquet(f"{tmp_path}/aircraft_sketches")
    assert_rows(sketches.approx_distinct_aircraft(saved_sketches), estimates)


def test_aircraft_seen_in_multiple_months_are_counted_once(spark):
    flights = spark.range(600_000).selectExpr(
        "'HUB' AS Origin",
        "2008 AS Year",
        "int(id div 100000) + 1 AS Month",
        "concat('N', id % 100000) AS TailNum",
    )
    estimates = sketches.approx_distinct_aircraft(
        sketches.build_monthly_aircraft_sketches(flights)
    )
    assert [row.aircraft for row in estimates.collect()] == [
        pytest.approx(100_000, rel=0.03)
    ] * 8


def test_sample_is_stratified_by_carrier_unbiased_and_exported(
    spark, data_dir, tmp_path
):
    flights = read_flights(spark, data_dir).collect()
    sample = extract.run_sample_flights(spark, data_dir, str(tmp_path)).collect()

    def count_by(rows, column):
        return Counter(row[column] for row in rows)

    quotas = {
        code: math.ceil(n / 100)
        for code, n in count_by(flights, "UniqueCarrier").items()
    }
    assert count_by(sample, "UniqueCarrier") == quotas
    assert Counter(sample) <= Counter(flights)
    for column in ("Month", "Origin"):
        sample_counts = count_by(sample, column)
        for value, count in count_by(flights, column).items():
            assert (
                abs(sample_counts[value] / len(sample) - count / len(flights))
                < 3 / len(sample) ** 0.5
            )

    csv_path = f"{tmp_path}/extract/airtraffic.csv"
    assert_rows(FLIGHT_CSV.read(spark, csv_path), nullify_na_strings(sample))


def test_sample_depends_only_on_seed(spark):
    source_df = spark.range(3000).selectExpr(
        "nullif(id % 7, 0) AS key", "id % 1001 AS value"
    )

    def collect_sample(df, seed, **options):
        return Counter(collect_rows(sample_per_group(df, "key", 10, seed, **options)))

    baseline = collect_sample(source_df, 1)
    # With no margin, some group is initially undersampled, so the threshold has to be raised.
    assert (
        collect_sample(
            source_df.repartition(5).sortWithinPartitions("value"), 1, margin=0
        )
        == baseline
    )
    assert collect_sample(source_df, 2) != baseline


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    df = spark.range(750_000).selectExpr(
        "'k' AS key", "if(id % 3 = 0, -1, id) AS value"
    )
    sample_counts = Counter(
        row.value for row in sample_per_group(df, "key", 100, seed=0).collect()
    )
    assert sample_counts.total() == 7500
    assert sample_counts.pop(-1) == pytest.approx(2500, abs=200)
    assert set(sample_counts.values()) == {1}


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark):
    rows = [("k", 1, None), ("k", None, 1), ("k", None, 1)]
    df = spark.createDataFrame(rows, "key string, a int, b int")
    assert_rows(sample_per_group(df, "key", 1, seed=0), rows)
