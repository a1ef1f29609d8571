"""Tests for the CLI, run in the shared test Spark session."""

from datetime import datetime

import pytest

from skytally.catalog import discover_jobs
from skytally.cli import main
from skytally.sources.csv_files import FLIGHT_CSV
from tests.building import csv_line, write_data_dir, records

FLIGHTS = records(
    "DayofMonth TailNum", (1, "N77"), (2, "N77"), (32, "N9"), Year=2009, Month=1
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "january.csv").write_text(
        "\n".join([FLIGHT_CSV.header, *map(csv_line, FLIGHTS)])
    )
    return delivery_dir


def test_list_describes_every_job(run):
    assert len(run("list").splitlines()) == len(discover_jobs())


def test_run_saves_result_and_show_prints_it(run, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", airtraffic=FLIGHTS)
    output_dir = tmp_path / "output"
    assert "|N77|2|" in run(
        "run", "flights_per_aircraft", "--data", data_dir, "--output", output_dir
    )
    assert "|N77|2|" in run("show", output_dir / "flights_per_aircraft")

    run("run", "audit_flight_rules", "--data", data_dir, "--output", output_dir)
    assert "[bad_date]" in run("show", output_dir / "faulty_flights")
    assert "|3|" in run("sql", "--data", data_dir, "SELECT count(*) FROM airtraffic")


def test_job_parameters_are_parsed_as_numbers_or_strings(run, tmp_path):
    rows = records(
        "Month WeatherDelay Origin Dest", (1, 10, "0E8", "007"), (4, 55, "A", "B")
    )
    data_dir = write_data_dir(tmp_path, airtraffic=rows)
    assert "|55|" in run(
        "run", "max_weather_delay", "--data", data_dir, "--set", "last_month=4"
    )
    route_args = ["--set", "origin=0E8", "--set", "dest=007"]
    assert "|0E8|007|" in run("run", "route_flights", "--data", data_dir, *route_args)


def test_rejects_unknown_job(run, tmp_path):
    with pytest.raises(SystemExit):
        run("run", "no_such_job", "--data", tmp_path)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("convert", "|2009|1|3|0|"),
        ("validate", "|january.csv|4|bad_date|"),
        ("watch", "|january.csv|2009|1|3|"),
    ],
)
def test_commands_process_csv_directory(run, delivery, tmp_path, command, expected):
    assert expected in run(
        command, "--flights", delivery, "--output", tmp_path / "output"
    )


def test_report_accepts_flights_carriers_and_airports(run, delivery, tmp_path):
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_text("code,name\nAA,Alpha\n")
    input_args = [
        "--flights",
        delivery,
        "--carriers",
        lookup_path,
        "--airports",
        lookup_path,
    ]
    assert "|flights_per_aircraft|2|3.0|" in run(
        "report", *input_args, "--output", tmp_path / "report"
    )


def test_queries_read_table_after_convert_and_merge(run, delivery, tmp_path):
    (delivery / "reordered.csv").write_text(
        "Cancelled,Origin,Month,Year\n0,LAS,2,2009\n"
    )
    revision = {
        "revision_id": 1,
        "received_at": datetime(2009, 3, 1),
        "change_type": "upsert",
    }
    revision |= FLIGHTS[0] | {
        "UniqueCarrier": "A",
        "FlightNum": 1,
        "Origin": "LAS",
        "Cancelled": 1,
    }
    airport = {"iata": "LAS", "airport": "Desert", "city": "Vegas"}
    data_dir = write_data_dir(
        tmp_path / "data", flight_revisions=[revision], airports=[airport]
    )
    output_dir = tmp_path / "output"

    assert "reordered.csv" in run("headers", "--flights", delivery)
    run("convert", "--flights", delivery, "--output", output_dir, "--by-header")
    run("run", "merge_flight_revisions", "--data", data_dir, "--output", output_dir)

    input_args = ["--flights", output_dir / "airtraffic.parquet"]
    input_args += [
        "--carriers",
        f"{data_dir}/carriers.parquet",
        "--airports",
        f"{data_dir}/airports.parquet",
    ]
    assert "|Desert|Vegas|0.5|" in run("ask", "cancellation_rate", *input_args)
    assert "|5|" in run("ask", "SELECT count(*) FROM airtraffic", *input_args)
    assert "|N77|3|" in run("run", "flights_per_aircraft", "--data", output_dir)
