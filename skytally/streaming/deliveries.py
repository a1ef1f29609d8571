"""Ingest flight CSV files as they arrive in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.status import is_cancelled
from skytally.operators.joins import broadcast_if_small
from skytally.schemas import MONTH_COLUMNS
from skytally.sources.archive import delivery_name, restore_files
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.staging import StagedOutput
from skytally.sources.tables import create_file_stream_reader, read_table
from skytally.sources.text_files import read_lines
from skytally.sources.workspace import resolve_output_dir
from skytally.streaming.queries import start_append_stream, await_queries, read_appended


def read_flight_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream flights, with their ``file_name``, from all CSV files under ``landing_dir``.

    Files must be complete when they appear, so write them elsewhere and then move them in.
    """
    lines = read_lines(
        create_file_stream_reader(spark),
        landing_dir,
        delivery_name().alias("file_name"),
    )
    return FLIGHT_CSV.records(lines, "file_name")


def land_new_files(archive: DataFrame, landing_dir: str) -> None:
    """Restore archived files to ``landing_dir`` via staging, skipping names already present."""
    spark = archive.sparkSession
    output = StagedOutput(spark, landing_dir)
    if output.exists():
        # The binaryFile source only lists files when its content column is not selected.
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(landing_dir)
        )
        existing_files = broadcast_if_small(
            files.select(delivery_name().alias("file_name"))
        )
        archive = archive.join(existing_files, "file_name", "left_anti")
    with output.staging(depth=1) as staging_path:
        restore_files(archive, staging_path)


def stream_flight_files(
    flights: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append :func:`read_flight_stream` rows exactly once to a month-partitioned Parquet table."""
    return start_append_stream(flights, path, every, partition_by=MONTH_COLUMNS)


def compute_control_totals(flights: DataFrame) -> DataFrame:
    """Compute control totals for the loaded flights, per source file and month."""
    return flights.groupBy("file_name", *MONTH_COLUMNS).agg(
        count("*").alias("flights"),
        count_if(is_cancelled()).alias("cancelled"),
        F.sum("DepDelay").alias("delay_minutes"),
    )


def run_stream_flight_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Ingest the flight files archived since the last run and return control totals."""
    output_dir = resolve_output_dir(spark, output_dir)
    landing_dir = f"{output_dir}/landing"
    path = f"{output_dir}/delivered_flights"
    land_new_files(read_table(spark, data_dir, "airtraffic_csv"), landing_dir)
    flights = read_flight_stream(spark, landing_dir)
    await_queries(stream_flight_files(flights, path, **options))
    return compute_control_totals(read_appended(flights, path))
