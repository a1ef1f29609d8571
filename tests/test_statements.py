"""Test that every job expressible in SQL matches its reference query."""

import pytest

from skytally.catalog import discover_jobs
from skytally.operators.joins import BROADCAST_BYTES_KEY
from skytally.operators.sequences import BLOCK_SETTING
from tests.comparing import assert_matches_sql, get_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(name, job)]


def assert_job_matches_sql(spark, name, data_dir):
    job = JOBS[name]
    assert_matches_sql(job(spark, data_dir), get_reference_sql(name, job), data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, folder):
    assert_job_matches_sql(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize(
    ("name", "options", "default_sql", "changed_sql"),
    [
        ("airport_moving_average", {"days": 1}, "INTERVAL 5 DAY", "INTERVAL 1 DAY"),
        ("departure_congestion", {"minutes": 95}, "30 MINUTE", "95 MINUTE"),
        ("worst_weather_delays", {"places": 40}, "rank <= 3", "rank <= 40"),
        ("air_time_outliers", {"spreads": 1}, "> 6 *", "> 1 *"),
        ("chronically_late_flights", {"min_flights": 2}, ">= 10", ">= 2"),
        (
            "route_schedule_padding",
            {"safe_percent": 20},
            "(4 * count(*)",
            "(1 * count(*)",
        ),
        ("connection_reliability", {"max_layover": 200}, "30 AND 120", "30 AND 200"),
        ("earliest_arrival", {"start": "XXX"}, "'LAS'", "'XXX'"),
    ],
)
def test_job_respects_parameters(
    spark, odd_dir, name, options, default_sql, changed_sql
):
    reference_sql = get_reference_sql(name, JOBS[name])
    assert default_sql in reference_sql
    result_df = JOBS[name](spark, odd_dir, **options)
    assert_matches_sql(
        result_df, reference_sql.replace(default_sql, changed_sql), odd_dir
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name", ["aircraft_turnarounds", "delay_chains", "delay_root_causes"]
)
def test_result_is_unchanged_when_aircraft_span_many_blocks(
    spark, configure, odd_dir, name
):
    configure(BLOCK_SETTING, "5")
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "window_range_mean",
        "merge_flight_revisions",
        "dedupe_flights",
        "rebooking_wait",
    ],
)
def test_result_is_unchanged_with_broadcast_disabled(spark, configure, odd_dir, name):
    configure(BROADCAST_BYTES_KEY, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["flight_timestamps", "audit_flight_rules", "delay_correlations"]
)
def test_result_is_unchanged_with_ansi_mode_and_aqe_disabled(
    spark, configure, odd_dir, name
):
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.adaptive.enabled", "false")
    assert_job_matches_sql(spark, name, odd_dir)
