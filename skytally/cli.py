"""Command-line interface: ``python -m skytally`` or ``spark-submit skytally/__main__.py``."""

import argparse
import inspect
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.catalog import discover_jobs
from skytally.plans.ingest.loading import flights_csv_to_parquet
from skytally.plans.ingest.validation import validate_flight_files
from skytally.plans.questions.ad_hoc import ask, run_sql_over_views
from skytally.plans.questions.report import generate_air_traffic_report
from skytally.session import build_session
from skytally.sources.archive import archive_files
from skytally.sources.parquet_table import save_table
from skytally.sources.views import odd_headers
from skytally.streaming.deliveries import (
    read_flight_stream,
    stream_flight_files,
    compute_control_totals,
)
from skytally.streaming.queries import await_queries, read_appended

_PATH_OPTIONS = {
    "--data": "folder with the Parquet tables",
    "--flights": "flight CSV file, or folder of them",
    "--carriers": "carrier CSV file",
    "--airports": "airport CSV file",
    "--output": "folder to save into",
}

# Codes such as 007 and 0E8 match none of these patterns, so they remain strings.
_VALUE_PARSERS = {
    r"-?(0|[1-9]\d*)": int,
    r"-?\d*\.\d+": float,
    r"\d{4}-\d\d-\d\d": date.fromisoformat,
}


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, inferring the value's type as int, float, date or string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    for pattern, convert in _VALUE_PARSERS.items():
        if re.fullmatch(pattern, value):
            return name, convert(value)
    return name, value


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    parameters = dict(args.set)
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data, output_dir=args.output, **parameters)
    result_df = job(spark, args.data, **parameters)
    return (
        save_table(result_df, f"{args.output}/{args.job}") if args.output else result_df
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return generate_air_traffic_report(
        spark, args.flights, args.carriers, args.airports, args.output
    )


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ask(
        spark, args.question, args.flights, args.carriers, args.airports, args.by_header
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_sql_over_views(spark, args.data, args.question)


def _convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return flights_csv_to_parquet(spark, args.flights, args.output, args.by_header)


def _check_headers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return odd_headers(spark, args.flights)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return validate_flight_files(archive_files(spark, args.flights), args.output)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    flights_df = read_flight_stream(spark, args.flights)
    await_queries(stream_flight_files(flights_df, args.output, args.every))
    return compute_control_totals(read_appended(flights_df, args.output))


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.parquet(args.table)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Airline on-time analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs that `run` knows")

    def add_command(
        name: str, action, description: str, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(option, required=True, help=_PATH_OPTIONS[option])
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        return subparser

    run_parser = add_command("run", _run, "run one job on a data folder", "--data")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument("--output", help=_PATH_OPTIONS["--output"])
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job's function; may be repeated",
    )

    input_options = ("--flights", "--carriers", "--airports")
    add_command(
        "report",
        _report,
        "answer the standard questions from CSV",
        *input_options,
        "--output",
    )
    add_command("sql", _sql, "ask the stored tables in SQL", "--data").add_argument(
        "question"
    )
    ask_parser = add_command(
        "ask",
        _ask,
        "answer one question from CSV files or .parquet tables",
        *input_options,
    )
    ask_parser.add_argument("question", help="the name of a standard question, or SQL")
    convert_parser = add_command(
        "convert", _convert, "store flight files as Parquet", "--flights", "--output"
    )
    for subparser in (ask_parser, convert_parser):
        subparser.add_argument(
            "--by-header", action="store_true", help="match fields by name"
        )
    add_command(
        "headers",
        _check_headers,
        "list flight files with missing or unknown columns",
        "--flights",
    )
    add_command(
        "validate",
        _validate,
        "quarantine bad lines of flight files",
        "--flights",
        "--output",
    )

    watch_parser = add_command(
        "watch", _watch, "load new flight files once each", "--flights", "--output"
    )
    watch_parser.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )

    add_command("show", _show, "print a table that a job has saved").add_argument(
        "table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.action(spark, args).show(args.show, truncate=40)
