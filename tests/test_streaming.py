"""Test that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import os
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skytally.catalog import discover_jobs
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.tables import read_flights, stream_table
from skytally.streaming import deliveries, duty_periods, monitors
from skytally.streaming.queries import await_queries, read_appended
from skytally.streaming.revision_feed import (
    run_stream_flight_state,
    stream_late_revisions,
)
from skytally.streaming.sql import STREAM_FLIGHT_FILES, STREAM_SECURITY_ALERTS
from tests.building import add_parquet_file, csv_line, create_flights_df, records
from tests.comparing import assert_matches_sql, assert_rows, get_reference_sql
from tests.odd_tables import generate_edge_case_tables
from tests.stopping import SimulatedCrash, stop_at_rename

SOURCE_TABLES = {
    "stream_security_alerts": "airtraffic",
    "stream_cancellation_rate": "airtraffic",
    "stream_moving_average": "airtraffic",
    "stream_aircraft_duty_periods": "airtraffic",
    "stream_flight_state": "flight_revisions",
    "stream_late_revisions": "flight_revisions",
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", "2")


@pytest.mark.parametrize(("name", "feed"), SOURCE_TABLES.items())
def test_incremental_runs_match_batch_result(spark, tmp_path, name, feed):
    job = discover_jobs()[name]
    tables = generate_edge_case_tables()
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    add_parquet_file(data_dir, "airports", tables["airports"])

    add_parquet_file(data_dir, feed, tables[feed][0::3])
    job(spark, data_dir, output_dir)

    add_parquet_file(data_dir, feed, tables[feed][1::3])
    if name == "stream_security_alerts":
        job(spark, data_dir, output_dir)
    else:
        # Crash mid-commit. Spark replays the batch after recovery has completed the commit.
        with stop_at_rename(3), pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            job(spark, data_dir, output_dir)

    add_parquet_file(data_dir, feed, tables[feed][2::3])
    result_df = job(spark, data_dir, output_dir)
    assert_matches_sql(result_df, get_reference_sql(name, job), data_dir)
    assert spark.streams.active == []

    if name == "stream_late_revisions":
        ids = [
            row.revision_id
            for row in spark.read.parquet(f"{output_dir}/late_revisions").collect()
        ]
        assert (
            len(set(ids))
            == len(ids)
            == sum(row.late + row.undated for row in result_df.collect())
        )


def test_partitioned_table_can_be_streamed(spark, odd_dir, tmp_path):
    read_flights(spark, odd_dir).write.partitionBy("Year").parquet(
        f"{tmp_path}/airtraffic.parquet"
    )
    alerts_df = monitors.run_stream_security_alerts(spark, str(tmp_path))
    assert_matches_sql(alerts_df, STREAM_SECURITY_ALERTS, odd_dir)


def test_failed_start_leaves_no_active_queries_or_conf_changes(
    spark, odd_dir, tmp_path
):
    (tmp_path / "late.checkpoint").write_text(
        "a file where the checkpoint folder should go"
    )
    revision_stream = stream_table(spark, odd_dir, "flight_revisions")
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="late.checkpoint"):
        stream_late_revisions(
            revision_stream, f"{tmp_path}/counts", f"{tmp_path}/late", "1 minute"
        )
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_landing_files_are_loaded_exactly_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = str(tmp_path / "table")
    landing_dir.mkdir()
    line = csv_line({"Year": 2009, "Month": 1, "DepDelay": 5, "Cancelled": 0})

    def write_landing_file(name, *lines, days_old=0):
        (tmp_path / name).write_text("\n".join([FLIGHT_CSV.header, *lines]))
        os.utime(tmp_path / name, (time.time() - days_old * 86_400,) * 2)
        (tmp_path / name).rename(landing_dir / name)

    flight_stream = deliveries.read_flight_stream(spark, str(landing_dir))
    write_landing_file("first.csv", line, line)
    await_queries(deliveries.stream_flight_files(flight_stream, table_path))

    query = deliveries.stream_flight_files(
        flight_stream, table_path, every="100 milliseconds"
    )
    try:
        write_landing_file(
            "sent again +1.csv", line, "", FLIGHT_CSV.header, "end of file"
        )
        write_landing_file("empty.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    write_landing_file("mislaid.csv", line, days_old=90)
    await_queries(deliveries.stream_flight_files(flight_stream, table_path))

    assert_rows(
        deliveries.compute_control_totals(read_appended(flight_stream, table_path)),
        [
            ("first.csv", 2009, 1, 2, 0, 10),
            ("mislaid.csv", 2009, 1, 1, 0, 5),
            ("sent again +1.csv", 2009, 1, 1, 0, 5),
            ("sent again +1.csv", None, None, 1, 0, None),
        ],
    )


def test_archived_files_are_loaded_exactly_once_across_batches(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    lines = generate_edge_case_tables()["airtraffic_csv"]
    file_names = sorted({line["file_name"] for line in lines})

    def ingest_files(batch_files):
        add_parquet_file(
            data_dir,
            "airtraffic_csv",
            [row for row in lines if row["file_name"] in batch_files],
        )
        return deliveries.run_stream_flight_files(spark, data_dir, output_dir)

    ingest_files(file_names[0::3])
    with stop_at_rename(2), pytest.raises(SimulatedCrash):
        ingest_files(file_names[1::3])
    assert_matches_sql(ingest_files(file_names[2::3]), STREAM_FLIGHT_FILES, data_dir)
    assert_matches_sql(ingest_files([]), STREAM_FLIGHT_FILES, data_dir)


def list_parquet_files(path):
    return set(Path(path).rglob("*.parquet"))


def changed_partitions(path, files_before):
    return {file.parent.name for file in list_parquet_files(path) ^ files_before}


def merge_departures(table, batch_id, *departures):
    defaults = {"Year": 2008, "TailNum": "T1", "Cancelled": 0, "Distance": 100}
    flights_df = create_flights_df(
        table.spark, records("Month DayofMonth CRSDepTime", *departures, **defaults)
    )
    duty_periods.merge_batch(table, flights_df, batch_id, duty_periods.MAX_GAP_MINUTES)
    return table.read().select("first_departure", "last_departure", "legs", "miles")


def test_late_record_merges_duty_periods_across_month_boundary(spark, tmp_path):
    table = duty_periods.open_periods_table(spark, f"{tmp_path}/periods")
    initial_df = merge_departures(
        table, 0, (1, 31, 1800), (2, 1, 600), (2, 1, 1201), (5, 1, 900)
    )
    assert initial_df.count() == 4
    files_before = list_parquet_files(table.path)
    assert_rows(
        merge_departures(table, 1, (1, 31, 2400)),
        [
            (datetime(2008, 1, 31, 18), datetime(2008, 2, 1, 6), 3, 300),
            (datetime(2008, 2, 1, 12, 1), datetime(2008, 2, 1, 12, 1), 1, 100),
            (datetime(2008, 5, 1, 9), datetime(2008, 5, 1, 9), 1, 100),
        ],
    )
    assert changed_partitions(table.path, files_before) == {"Month=1", "Month=2"}
    assert merge_departures(table, 2).count() == 3


def test_late_records_do_not_rewrite_intervening_month_partitions(spark, tmp_path):
    table = duty_periods.open_periods_table(spark, f"{tmp_path}/periods")
    merge_departures(table, 0, *((month, 15, 900) for month in range(1, 13)))
    files_before = list_parquet_files(table.path)
    assert merge_departures(table, 1, (2, 15, 1000), (11, 20, 900)).count() == 13
    assert changed_partitions(table.path, files_before) == {"Month=2", "Month=11"}


def test_single_revision_rewrites_one_flight_state_partition(spark, tmp_path):
    defaults = {
        "Year": 2008,
        "Month": 1,
        "UniqueCarrier": "AA",
        "FlightNum": 1,
        "Origin": "LAS",
    }
    defaults |= {
        "received_at": datetime(2008, 2, 1, tzinfo=UTC),
        "change_type": "upsert",
    }

    def ingest_revisions(*revisions):
        rows = records("revision_id DayofMonth", *revisions, **defaults)
        add_parquet_file(tmp_path, "flight_revisions", rows)
        return run_stream_flight_state(spark, str(tmp_path), str(tmp_path))

    ingest_revisions((1, 1), (2, 2), (3, 3))
    files_before = list_parquet_files(tmp_path / "flight_state")
    assert_rows(
        ingest_revisions((4, 2)).select("revision_id", "revisions"),
        [(1, 1), (4, 2), (3, 1)],
    )
    assert changed_partitions(tmp_path / "flight_state", files_before) == {
        "DayofMonth=2"
    }
