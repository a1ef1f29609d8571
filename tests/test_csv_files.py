"""Tests for reading, writing, archiving and restoring CSV files. Malformed lines are synthetic."""

from pathlib import Path

import pytest

from skytally import schemas
from skytally.plans.ingest.validation import NO_RECORD, classify_lines
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.tables import read_flights, read_table
from skytally.streaming.deliveries import read_flight_stream, stream_flight_files
from tests.building import nullify_na_strings, csv_line, create_df, number_lines
from tests.comparing import assert_rows, collect_rows


def write(path, *lines, end="\n"):
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def test_read_and_validation_tolerate_missing_line_breaks(spark, tmp_path):
    record = csv_line({"Year": 2009, "Month": 1, "DayofMonth": 2, "TailNum": "a, b"})
    path = write(tmp_path / "f.csv", FLIGHT_CSV.header, ",".join([record] * 2000))
    assert_rows(
        FLIGHT_CSV.read(spark, path).select("Year", "TailNum"), [(2009, "a, b")]
    )

    raw_lines = [FLIGHT_CSV.header, record + "," * 100_001]
    lines_df = create_df(
        spark, schemas.FILE_LINES_SCHEMA, number_lines(raw_lines, file_name="f.csv")
    )
    assert_rows(FLIGHT_CSV.parse(lines_df).select("Year", "TailNum"), [(2009, "a, b")])
    reasons = classify_lines(lines_df).select("line_no", "reason")
    assert_rows(reasons, [(1, NO_RECORD), (2, "field_count")])


def test_round_trip_preserves_flights_except_na_strings(spark, odd_dir, tmp_path):
    flights = read_flights(spark, odd_dir)
    path = str(tmp_path / "out")
    FLIGHT_CSV.write(flights, path)
    assert_rows(FLIGHT_CSV.read(spark, path), nullify_na_strings(collect_rows(flights)))
