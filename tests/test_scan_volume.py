"""Test that multi-step jobs do not rescan the full flights table at each step."""

import pytest

from skytally.plans.ingest.appending import append_new_flights
from skytally.plans.questions.report import (
    build_flight_summaries,
    build_standard_answers,
)
from skytally.plans.upkeep.revisions import merge_flight_revisions
from skytally.plans.upkeep.update import run_update_and_report
from skytally.sources.flight_table import open_flight_table
from skytally.sources.tables import (
    read_airports,
    read_carriers,
    read_flights,
    read_revisions,
)
from tests.building import create_flights_df, records
from tests.comparing import assert_rows, collect_rows
from tests.scanning import measure_rows_read
from tests.shuffling import FLIGHT_COUNT, write_large_dataset


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_large_dataset(spark, tmp_path_factory.mktemp("many"))


def test_update_scans_flights_less_than_once_per_answer(spark, folder):
    totals_df, rows_read = measure_rows_read(
        spark, lambda: run_update_and_report(spark, folder)
    )
    assert_rows(totals_df.select("table_rows"), [(FLIGHT_COUNT - 600,)] * 12)
    assert FLIGHT_COUNT < rows_read < 11 * FLIGHT_COUNT


def test_merge_scans_stored_flights_once(spark, folder, tmp_path):
    output_dir = str(tmp_path)
    revisions_df = read_revisions(spark, folder)
    table = open_flight_table(output_dir, read_flights(spark, folder))
    merged_df, rows_read = measure_rows_read(
        spark, lambda: merge_flight_revisions(table, revisions_df, output_dir)
    )
    assert merged_df.count() == FLIGHT_COUNT - 600
    assert 0.9 * FLIGHT_COUNT < rows_read < 1.5 * FLIGHT_COUNT


def test_append_without_reconciliation_does_not_scan_other_months(
    spark, folder, tmp_path
):
    table = open_flight_table(str(tmp_path), read_flights(spark, folder))
    defaults = {
        "Year": 2009,
        "Month": 1,
        "DayofMonth": 1,
        "UniqueCarrier": "AA",
        "Origin": "LAS",
    }
    incoming_df = create_flights_df(
        spark, records("FlightNum", (7,), (7,), (None,), **defaults)
    )

    _, rows_read = measure_rows_read(
        spark,
        lambda: append_new_flights(table, incoming_df, str(tmp_path), balance=False),
    )
    assert 0 < rows_read < 100
    assert_rows(table.read().filter("Year = 2009").select("FlightNum"), [(7,)])
    assert spark.read.parquet(f"{tmp_path}/incomplete_flights").count() == 1


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir", "sample_dir"])
def test_summaries_give_same_answers_as_raw_flights(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tables = [
        reader(spark, data_dir)
        for reader in (read_flights, read_carriers, read_airports)
    ]
    answers = build_standard_answers(*tables, build_flight_summaries(tables[0]))

    for name, expected_df in build_standard_answers(*tables).items():
        assert answers[name].dtypes == expected_df.dtypes
        assert_rows(answers[name], collect_rows(expected_df))
    queries_scanning_flights = [
        name for name, df in answers.items() if "airtraffic" in str(df.inputFiles())
    ]
    assert queries_scanning_flights == ["security_cancellations", "max_weather_delay"]
