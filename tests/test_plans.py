"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from skytally.catalog import discover_jobs
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights
from tests.comparing import get_physical_plan

JOBS = discover_jobs()

# The flight columns each query is expected to read, in a single scan.
COLUMNS_READ = {
    "flights_per_aircraft": "TailNum",
    "security_cancellations": "FlightNum Dest CancellationCode",
    "max_weather_delay": "Month WeatherDelay",
    "idle_carriers": "UniqueCarrier",
    "route_carriers": "UniqueCarrier Origin Dest",
    "taxi_time_pooled": "Origin Dest TaxiIn TaxiOut",
    "taxi_time_summed": "Origin Dest TaxiIn TaxiOut",
    "median_distance": "Distance",
    "carrier_delay_p95": "CarrierDelay",
    "cancellation_rate": "Origin Cancelled",
    "delay_regression": "DepDelay WeatherDelay",
    "moving_average_delay": "Year Month DayofMonth DepDelay",
    "sql_over_views": "UniqueCarrier Origin",
    "unknown_codes": "UniqueCarrier Origin Dest",
    "departure_congestion": "Year Month DayofMonth CRSDepTime DepDelay Origin Cancelled",
}

PUSHED_FILTERS = {
    "security_cancellations": "EqualTo(CancellationCode,D)",
    "max_weather_delay": "LessThanOrEqual(Month,3)",
    "route_carriers": "EqualTo(Dest,JFK)",
    "delay_regression": "GreaterThanOrEqual(DepDelay,0)",
    "moving_average_delay": "LessThanOrEqual(Month,12)",
}


def find_flight_scans(plan):
    return [node for node in plan.split("\n\n") if "airtraffic.parquet" in node]


@pytest.mark.parametrize(("name", "columns"), COLUMNS_READ.items())
def test_flights_are_scanned_once_with_pruning_and_pushdown(
    spark, sample_dir, name, columns
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    (scan,) = find_flight_scans(plan)
    assert re.findall(r"(\w+):(?:int|string)", scan) == columns.split()
    assert PUSHED_FILTERS.get(name, "") in scan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    ["window_range_mean", "air_time_outliers", "flight_timestamps", "named_flights"],
)
def test_flights_are_joined_to_summary_without_shuffle(spark, configure, odd_dir, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert len(find_flight_scans(plan)) == 1
    assert not re.search(r"\bExchange\b", plan)


def test_saved_table_supports_partition_pruning(spark, odd_dir, tmp_path):
    saved_df = save_table(read_flights(spark, odd_dir), str(tmp_path), ["Month"])
    assert re.search(
        r"PartitionFilters: .*Month#\d+ = 3",
        get_physical_plan(saved_df.where("Month = 3")),
    )
