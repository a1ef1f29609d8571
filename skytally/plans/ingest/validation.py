"""Check incoming flight files for malformed lines and duplicate files before loading."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size, unhex, when

from skytally.functions.dates import flight_date
from skytally.functions.rows import total_of
from skytally.operators.joins import split_by_frequency
from skytally.operators.lineage import as_table, materialize
from skytally.plans.ingest.loading import ControlTotalError
from skytally.schemas import FILE_LINES_SCHEMA, FLIGHT_COLUMNS, INTEGER_COLUMNS
from skytally.sources.csv_files import FLIGHT_CSV, is_blank, split_csv_fields
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_table
from skytally.sources.workspace import resolve_output_dir

# Statuses for lines that pass validation: a valid record, and a valid header or blank line.
SOUND, NO_RECORD = "sound", "no_record"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and set ``reason`` to its first validation failure.

    Lines that pass get :data:`SOUND` or :data:`NO_RECORD`. Each line is split once and
    validated independently, without a shuffle.
    """
    line = col("line")
    is_header = col("line") == FLIGHT_CSV.header
    cast_failures = (
        col(name).isNull()
        & FLIGHT_CSV.is_stated(col("fields")[FLIGHT_COLUMNS.index(name)])
        for name in INTEGER_COLUMNS
    )
    reason = (
        when(col("line_no") == 1, when(is_header, NO_RECORD).otherwise("bad_header"))
        .when(is_blank(line), NO_RECORD)
        .when(is_header, "repeated_header")
        .when(size("fields") != len(FLIGHT_COLUMNS), "field_count")
        .when(reduce(or_, cast_failures), "bad_integer")
        .when(flight_date().isNull(), "bad_date")
        .otherwise(SOUND)
    )
    parsed_df = split_csv_fields(lines).selectExpr(
        *FILE_LINES_SCHEMA.names, "fields", *FLIGHT_CSV.typed_fields()
    )
    return parsed_df.select(
        *FILE_LINES_SCHEMA.names, reason.alias("reason"), *FLIGHT_COLUMNS
    )


def validate_flight_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Split archived lines into ``accepted`` and ``quarantine`` tables and return the latter.

    To validate a directory, pass the output of :func:`skytally.sources.archive.archive_files`.
    Raises ControlTotalError if saved rows, headers and blank lines do not sum to the input count.
    """
    reason = col("reason")
    is_rejected = ~reason.isin(SOUND, NO_RECORD)
    classified_df = as_table(
        classify_lines(lines).withColumn("line", when(is_rejected, col("line")))
    )
    valid_df = classified_df.filter(reason == SOUND).select(*FLIGHT_COLUMNS)
    invalid_df = classified_df.filter(is_rejected).select(
        "file_name", "line_no", "reason", "line"
    )
    accepted_df = save_table(valid_df, f"{output_dir}/accepted")
    quarantine_df = save_table(invalid_df.hint("rebalance"), f"{output_dir}/quarantine")

    skipped_count = classified_df.filter(reason == NO_RECORD).count()
    processed_count = accepted_df.count() + quarantine_df.count() + skipped_count
    if processed_count != (input_count := lines.count()):
        raise ControlTotalError(
            f"{input_count} lines came in, but {processed_count} are accounted for"
        )
    return quarantine_df


def find_resent_files(lines: DataFrame) -> DataFrame:
    """For each file with records, count those that have an exact duplicate in another file.

    A file with a ``shared_rate`` of 1 has no new records: it was resent under another name,
    and loading both would double-count its flights.
    """
    line = col("line")
    # Group by a hash of the line, since the line itself may be very long.
    counts = materialize(
        lines.filter(
            (col("line_no") != 1) & ~is_blank(line) & (line != FLIGHT_CSV.header)
        )
        .groupBy("file_name", unhex(sha2(line, 256)).alias("digest"))
        .count()
    )
    unique_df, shared_df = split_by_frequency(counts, ["digest"], limit=1)
    return (
        unique_df.unionByName(
            shared_df.withColumn("shared", col("count")), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(F.sum("count").alias("records"), total_of("shared").alias("shared"))
        .withColumn("shared_rate", col("shared") / col("records"))
    )


def run_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived flight files that duplicate records from other files."""
    return find_resent_files(read_table(spark, data_dir, "airtraffic_csv"))


def run_validate_flight_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archived flight files and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "airtraffic_csv")
    return validate_flight_files(lines, resolve_output_dir(spark, output_dir))
