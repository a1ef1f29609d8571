"""Tests that connection counting limits per-task data size and handles edge cases."""

import re

import pytest

from skytally.operators.pairs import TASK_BYTES_SETTING
from skytally.operators.partitions import estimate_partition_count
from skytally.plans.routes.passengers import connection_reliability
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights
from tests.building import create_flights_df, records
from tests.comparing import assert_rows, get_physical_plan, collect_rows


def test_connection_plan_uses_two_sorts_of_narrow_rows(spark, sample_dir):
    plan = get_physical_plan(connection_reliability(read_flights(spark, sample_dir)))
    sort_widths = [
        int(width) for width in re.findall(r"\) Sort\b.*\nInput \[(\d+)\]", plan)
    ]
    assert len(sort_widths) == 2
    assert max(sort_widths) <= 11


def test_sort_partition_count_scales_with_input_size(spark, configure, sample_dir):
    flights = read_flights(spark, sample_dir)
    expected = collect_rows(connection_reliability(flights))
    configure(TASK_BYTES_SETTING, "20000")

    def get_partition_count(df):
        return int(
            re.search(
                r"block#\w+, (\d+)\)", get_physical_plan(connection_reliability(df))
            )[1]
        )

    assert get_partition_count(flights.union(flights)) == pytest.approx(
        2 * get_partition_count(flights), abs=1
    )
    assert_rows(connection_reliability(flights), expected)


def test_partition_estimate_counts_only_scanned_files(spark, odd_dir, tmp_path):
    table = save_table(read_flights(spark, odd_dir), str(tmp_path / "table"), ["Month"])
    january_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("table/Month=1/*.parquet")
    )
    assert estimate_partition_count(table.filter("Month = 1"), 1) == january_bytes

    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        estimate_partition_count(table, 1 << 30)
        == estimate_partition_count(table.checkpoint(), 1)
        == default_partitions
    )


def test_counts_duplicates_and_skips_flights_with_null_codes_or_times(spark):
    inbound = ("AA", "LAS", "ORD", 600, 900, 0, 10)
    rows = records(
        "UniqueCarrier Origin Dest CRSDepTime CRSArrTime DepDelay ArrDelay",
        inbound,
        inbound,
        ("AA", "ORD", "JFK", 930, 1200, 10, 0),
        ("AA", "ORD", "JFK", 939, 1200, 0, 0),
        ("AA", "ORD", "JFK", 1100, 1400, None, 0),
        ("AA", "ORD", None, 1000, 1300, 0, 0),
        ("AA", "ORD", "JFK", 1000, None, 0, 0),
        (None, "LAS", "ORD", 600, 900, 0, 0),
        (None, "ORD", "JFK", 1000, 1300, 0, 0),
        Year=2008,
        Month=1,
        DayofMonth=1,
        Cancelled=0,
    )
    flights = create_flights_df(spark, [*rows, {}])
    assert_rows(connection_reliability(flights), [("ORD", "AA", 6, 2, 1 / 3)])
    assert_rows(connection_reliability(create_flights_df(spark, [])), [])
