"""Test the output, idempotency and crash recovery of jobs that write tables."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from skytally import schemas
from skytally.catalog import discover_jobs
from skytally.plans.ingest import appending
from skytally.plans.quality import rules
from skytally.plans.questions.moving_average import moving_average_delay
from skytally.plans.upkeep import delay_series, duplicates, lookups, revisions
from skytally.plans.upkeep.sql import MERGE_FLIGHT_REVISIONS, UPDATED_FLIGHTS
from skytally.sources.csv_files import AIRPORT_CSV
from skytally.sources.flight_table import open_flight_table
from skytally.sources.tables import read_flights, read_revisions, read_table
from tests.building import create_flights_df, create_df, records
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    read_raw_table,
    collect_rows,
    get_reference_sql,
)
from tests.stopping import SimulatedCrash, stop_at_rename

FLIGHT_DEFAULTS = {"Year": 2008, "UniqueCarrier": "AA", "Origin": "LAS"}


def flights(spark, *rows):
    return create_flights_df(
        spark, records("Month DayofMonth FlightNum DepDelay", *rows, **FLIGHT_DEFAULTS)
    )


def select_compared_columns(df):
    return df.select("Month", "DayofMonth", "FlightNum", "DepDelay")


@pytest.mark.parametrize(
    ("name", "table", "contents"),
    [
        ("flights_with_names", "flights_with_names", None),
        ("airport_daily_operations", "airport_daily_operations", None),
        ("update_and_report", "airtraffic.parquet", UPDATED_FLIGHTS),
    ],
    ids=["names", "daily", "update"],
)
def test_reruns_after_crash_produce_plain_parquet(
    spark, odd_dir, tmp_path, name, table, contents
):
    job = discover_jobs()[name]
    with stop_at_rename(2), pytest.raises(SimulatedCrash):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        result_df = job(spark, odd_dir, str(tmp_path))
        columns = schemas.FLIGHT_COLUMNS if contents else result_df.columns
        stored_df = read_raw_table(spark, f"{tmp_path}/{table}", columns)
        assert_matches_sql(stored_df, contents or get_reference_sql(name, job), odd_dir)


def test_append_does_not_reinsert_deleted_flight(spark, tmp_path):
    output_dir = str(tmp_path)
    incoming_df = flights(spark, (2, 1, 7, 5))
    table = open_flight_table(output_dir, flights(spark, (1, 1, 7, 0)))
    deletes = records(
        "revision_id received_at change_type Month DayofMonth FlightNum",
        (1, datetime(2008, 3, 1, tzinfo=UTC), "delete", 2, 1, 7),
        **FLIGHT_DEFAULTS,
    )
    for _ in range(2):
        appending.append_new_flights(table, incoming_df, output_dir)
        revisions.merge_flight_revisions(
            table, create_df(spark, schemas.REVISIONS_SCHEMA, deletes), output_dir
        )
        assert_rows(
            select_compared_columns(spark.read.parquet(table.path)), [(1, 1, 7, 0)]
        )


def test_append_is_idempotent_across_crash_and_rerun(spark, tmp_path):
    existing_rows = [(1, 1, 7, 0), (1, 1, 7, 0)]
    new_rows = [(2, 1, 7, 5), (2, 1, 7, None)]
    incoming_df = flights(spark, (1, 1, 7, 99), (2, None, 7, 1), *new_rows, *new_rows)
    table_path = f"{tmp_path}/airtraffic.parquet"
    quarantine_path = f"{tmp_path}/incomplete_flights"

    def append():
        table = open_flight_table(str(tmp_path), flights(spark, *existing_rows))
        return appending.append_new_flights(table, incoming_df, str(tmp_path))

    with stop_at_rename(7), pytest.raises(SimulatedCrash):
        append()
    assert_rows(append(), [(2008, 1, 2, 1, 0, 2), (2008, 2, 0, 5, 2, 2)])
    assert_rows(append(), [(2008, 1, 2, 1, 0, 2), (2008, 2, 2, 5, 0, 2)])
    assert_rows(
        select_compared_columns(spark.read.parquet(table_path)),
        existing_rows + new_rows,
    )
    assert_rows(
        select_compared_columns(spark.read.parquet(quarantine_path)), [(2, None, 7, 1)]
    )


def test_merge_is_consistent_across_batches_and_crash(spark, odd_dir, tmp_path):
    revisions_df = read_revisions(spark, odd_dir)
    output_dir = str(tmp_path)
    initial_df = read_flights(spark, odd_dir).selectExpr(
        "*", "bigint(NULL) AS revision_id"
    )

    def merge(batch_df):
        table = open_flight_table(output_dir, initial_df)
        return revisions.merge_flight_revisions(table, batch_df, output_dir)

    merge(revisions_df.filter("revision_id % 2 = 0"))
    with stop_at_rename(9), pytest.raises(SimulatedCrash):
        merge(revisions_df.filter("revision_id % 2 = 1"))
    merged_df = merge(revisions_df.filter("revision_id % 2 = 1"))
    stored_df = read_raw_table(
        spark, f"{output_dir}/airtraffic.parquet", merged_df.columns
    )
    assert_matches_sql(stored_df, MERGE_FLIGHT_REVISIONS, odd_dir)

    assert sorted(merge(revisions_df).inputFiles()) == sorted(merged_df.inputFiles())
    incomplete_df = revisions_df.exceptAll(
        revisions_df.dropna(subset=schemas.FLIGHT_KEY)
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/incomplete_revisions"),
        collect_rows(incomplete_df),
    )


def test_series_revisions_drop_empty_dates_and_are_idempotent(spark, tmp_path):
    before_df = flights(
        spark, (1, 1, 7, 10), (1, 3, 7, 20), (1, 3, 7, 20), (1, 6, 7, 40)
    )
    after_df = flights(spark, (1, 3, 7, 2), (1, 6, 7, 40), (1, 12, 8, 6))
    changes = records(
        "revision_id change_type Month DayofMonth FlightNum DepDelay",
        (1, "delete", 1, 1, 7, None),
        (2, "upsert", 1, 3, 7, 2),
        (3, "upsert", 1, 12, 8, 6),
        received_at=datetime(2008, 2, 1, tzinfo=UTC),
        **FLIGHT_DEFAULTS,
    )
    series_table = delay_series.open_series_table(spark, f"{tmp_path}/series")
    delay_series.save_series(series_table, before_df)
    for flights_df in (before_df, before_df, after_df):
        delay_series.apply_series_revisions(
            series_table,
            flights_df,
            create_df(spark, schemas.REVISIONS_SCHEMA, changes),
        )
        saved_df = series_table.read().selectExpr("string(date)", "moving_average")
        assert_rows(saved_df, collect_rows(moving_average_delay(after_df)))


def test_deduplication_accounts_for_every_row_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    deduped_df = duplicates.run_dedupe_flights(spark, odd_dir, str(tmp_path))
    quarantined_count = spark.read.parquet(f"{tmp_path}/unidentified_flights").count()
    report_count = sum(row.reports for row in deduped_df.collect())
    assert report_count + quarantined_count == read_flights(spark, odd_dir).count()

    flights_df = deduped_df.select(*schemas.FLIGHT_COLUMNS)
    assert_rows(
        duplicates.select_most_complete_reports(flights_df),
        [(*row, 1, 1) for row in collect_rows(flights_df)],
    )


def test_lookup_upsert_keeps_retired_codes_and_is_idempotent(spark, odd_dir, tmp_path):
    lookups.run_refresh_lookups(spark, odd_dir, str(tmp_path))
    path = f"{tmp_path}/airports"
    merged_df = spark.read.parquet(path)
    codes = sorted(row.iata for row in merged_df.collect())
    assert codes == ["0E8", "JFK", "LAS", "NEW", "OLD", "ORD", "PAD"]
    assert merged_df.schema == schemas.AIRPORTS_SCHEMA

    snapshot_df = AIRPORT_CSV.parse(read_table(spark, odd_dir, "airports_csv"))
    rows_before = collect_rows(merged_df)
    changes_df = lookups.upsert_lookup(
        lookups.AIRPORT_LOOKUP, merged_df, snapshot_df, path
    )
    assert {row.change for row in changes_df.collect()} == {"unchanged", "retired"}
    assert_rows(spark.read.parquet(path), rows_before)


def test_audit_saves_invalid_rows_with_violated_rules(spark, tmp_path):
    rows = records(
        "FlightNum DayofMonth DepTime Dest Cancelled",
        (1, 29, 2400, "JFK", 0),
        (2, 30, 1260, "JFK", 0),
        (3, 1, None, "LAS", 1),
        (3, 1, None, "LAS", 1),
        Month=2,
        **FLIGHT_DEFAULTS,
    )
    rules.audit_flight_rules(create_flights_df(spark, rows), f"{tmp_path}/faulty")
    invalid_rows = spark.read.parquet(f"{tmp_path}/faulty").collect()
    assert Counter((row.FlightNum, *row.broken_rules) for row in invalid_rows) == {
        (2, "bad_date", "bad_clock"): 1,
        (3, "bad_code", "same_airport"): 2,
    }
