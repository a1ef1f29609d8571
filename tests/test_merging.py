"""Tests that a merge produces the correct rows regardless of partitioning or interruption."""

import os
from datetime import UTC, datetime

import duckdb
import pytest

from skytally import schemas
from skytally.operators.joins import BROADCAST_BYTES_KEY
from skytally.plans.upkeep.revisions import merge_flight_revisions
from skytally.sources.flight_table import open_flight_table
from skytally.sources.parquet_table import ParquetTable
from tests.building import create_flights_df, create_df, records
from tests.comparing import assert_rows, read_raw_table
from tests.stopping import SimulatedCrash, stop_at_rename

COLUMNS = "Month FlightNum DepDelay"
FLIGHT_DEFAULTS = {
    "Year": 2008,
    "DayofMonth": 1,
    "UniqueCarrier": "AA",
    "Origin": "LAS",
}

UNCHANGED_ROWS = [(1, 1, 0), (1, 1, 0), (1, None, 0), (None, 2, 0), (4, 2, 0)]
STORED_ROWS = [*UNCHANGED_ROWS, (1, 2, 5), (1, 2, 6), (2, 3, 0), (2, 3, 0)]
MERGED_ROWS = [*UNCHANGED_ROWS, (1, 2, None), (3, 4, 9)]
REVISION_ROWS = [
    (1, "upsert", 1, 2, None),
    (1, "upsert", 1, 2, None),
    (2, "delete", 2, 3, None),
    (3, "upsert", 3, 4, 9),
    (4, "delete", 1, None, None),
    *((number, "delete", 5, number, None) for number in range(100, 120)),
]


def flights(spark, rows):
    return create_flights_df(spark, records(COLUMNS, *rows, **FLIGHT_DEFAULTS))


def merge(table, output_dir):
    received_at = datetime(2008, 6, 1, tzinfo=UTC)
    rows = records(
        f"revision_id change_type {COLUMNS}",
        *REVISION_ROWS,
        received_at=received_at,
        **FLIGHT_DEFAULTS,
    )
    merge_flight_revisions(
        table, create_df(table.spark, schemas.REVISIONS_SCHEMA, rows), str(output_dir)
    )


def assert_table_rows(table, expected):
    actual = read_raw_table(table.spark, table.path, schemas.FLIGHT_COLUMNS)
    assert_rows(actual.select(*COLUMNS.split()), expected)
    assert duckdb.sql(f"FROM '{table.path}/**/*.parquet'").shape[0] == len(expected)


@pytest.mark.parametrize(
    ("limit", "sets_aside"), [("0", False), ("24", False), ("9999", True)]
)
def test_rows_are_staged_only_when_filter_is_large_enough(
    spark, configure, tmp_path, limit, sets_aside
):
    configure(BROADCAST_BYTES_KEY, limit)
    table = open_flight_table(str(tmp_path), flights(spark, STORED_ROWS))
    merge(table, tmp_path)
    assert_table_rows(table, MERGED_ROWS)
    assert any(tmp_path.rglob("_lots")) == sets_aside


@pytest.mark.parametrize("rename", [4, 5, 6])
def test_merge_can_be_retried_after_crash_between_writes(spark, tmp_path, rename):
    table = open_flight_table(str(tmp_path), flights(spark, STORED_ROWS))
    with stop_at_rename(rename), pytest.raises(SimulatedCrash):
        merge(table, tmp_path)
    merge(open_flight_table(str(tmp_path), flights(spark, STORED_ROWS)), tmp_path)
    assert_table_rows(table, MERGED_ROWS)


def test_merge_replaces_partition_with_non_canonical_path(spark, tmp_path):
    table = open_flight_table(os.path.relpath(tmp_path), flights(spark, STORED_ROWS))
    os.rename(f"{table.path}/Year=2008/Month=1", f"{table.path}/Year=2008/Month=01")
    merge(table, tmp_path)
    assert_table_rows(table, MERGED_ROWS)


@pytest.mark.parametrize(
    ("partition_by", "stored", "expected"),
    [((), STORED_ROWS, MERGED_ROWS), (schemas.MONTH_COLUMNS, [], MERGED_ROWS[-2:])],
)
def test_merge_supports_unpartitioned_and_empty_tables(
    spark, tmp_path, partition_by, stored, expected
):
    table = ParquetTable(
        spark, str(tmp_path / "table"), schemas.FLIGHTS_SCHEMA, partition_by
    )
    table.replace(flights(spark, stored))
    merge(table, tmp_path)
    assert_table_rows(table, expected)
