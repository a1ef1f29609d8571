"""Deduplicate repeated or conflicting reports to one record per flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, struct

from skytally.functions.rows import null_count, nulls_last_key
from skytally.functions.status import has_complete_key
from skytally.operators.joins import split_by_frequency
from skytally.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_VALUE_COLUMNS
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights
from skytally.sources.workspace import resolve_output_dir


def select_most_complete_reports(flights: DataFrame) -> DataFrame:
    """Return each flight's most complete report, counting ``reports`` and distinct ``versions``.

    Ties are broken by column values, nulls last, and the first row is kept intact. Rows with an
    incomplete key are excluded. Nearly all flights have a single report and skip the
    aggregation.
    """
    non_duplicates, duplicates = split_by_frequency(
        flights.filter(has_complete_key()), FLIGHT_KEY, limit=1
    )
    sort_key = struct(
        null_count(FLIGHT_VALUE_COLUMNS), nulls_last_key(FLIGHT_VALUE_COLUMNS)
    )
    deduplicated = (
        duplicates.groupBy(*FLIGHT_COLUMNS)
        .count()
        .groupBy(*FLIGHT_KEY)
        .agg(
            min_by(struct(*FLIGHT_VALUE_COLUMNS), sort_key).alias("best"),
            F.sum("count").alias("reports"),
            count("*").alias("versions"),
        )
        .select(*FLIGHT_KEY, "best.*", "reports", "versions")
    )
    one = lit(1).cast("long")
    unique = non_duplicates.select(
        *FLIGHT_COLUMNS, one.alias("reports"), one.alias("versions")
    )
    return unique.unionByName(deduplicated)


def dedupe_flights(flights: DataFrame, output_dir: str) -> DataFrame:
    """Save and return the deduplicated flights, quarantining rows with an incomplete key."""
    save_table(
        flights.filter(~has_complete_key()), f"{output_dir}/unidentified_flights"
    )
    return save_table(
        select_most_complete_reports(flights), f"{output_dir}/clean_flights"
    )


def run_dedupe_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate flights, keeping the most complete report of each."""
    return dedupe_flights(
        read_flights(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
