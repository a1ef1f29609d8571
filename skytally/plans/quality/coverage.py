"""Checks for unmatched lookup codes and missing dates, which can silently skew reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    row_number,
    translate,
    trim,
)

from skytally.functions.dates import flight_date, has_valid_date
from skytally.functions.rows import explode_projections
from skytally.functions.status import all_not_null
from skytally.operators.joins import apply_join_hint, size_in_bytes
from skytally.operators.lineage import materialize, observe_metrics
from skytally.schemas import DATE_COLUMNS, ROUTE_COLUMNS
from skytally.sources.tables import read_airports, read_carriers, read_flights

CODE_COLUMNS = ("UniqueCarrier", *ROUTE_COLUMNS)


def unknown_codes(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count flights for each carrier, origin and destination code missing from its lookup table.

    ``suggestion`` is the trimmed, uppercased code if it exists in the lookup table.
    """
    unpivoted_codes = explode_projections(
        *({"column_name": name, "code": col(name)} for name in CODE_COLUMNS)
    )
    code_counts = (
        flights.groupBy(*CODE_COLUMNS)
        .count()
        .select(unpivoted_codes, "count")
        .filter(all_not_null("code"))
        .groupBy("column_name", "code")
        .agg(F.sum("count").alias("flights"))
    )
    airport_codes = explode_projections(
        *({"valid_in": name, "listed": col("iata")} for name in ROUTE_COLUMNS)
    )
    valid_codes = (
        airports.select(airport_codes)
        .union(carriers.select(lit("UniqueCarrier"), "Code"))
        .distinct()
    )
    same_column = col("column_name") == col("valid_in")
    normalized_code = translate(trim("code"), ascii_lowercase, ascii_uppercase)
    return (
        code_counts.join(
            valid_codes, same_column & (col("listed") == col("code")), "left_anti"
        )
        .join(valid_codes, same_column & (col("listed") == normalized_code), "left")
        .select("column_name", "code", "flights", col("listed").alias("suggestion"))
    )


def repair_codes(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return all flights with the suggestions from :func:`unknown_codes` applied.

    This prevents flights with padded or lowercase codes from being dropped from reports.
    ``repairs`` is the number of codes replaced in each row.
    """
    corrections = unknown_codes(flights, carriers, airports).filter(
        all_not_null("suggestion")
    )
    corrections, size_bytes = observe_metrics(
        materialize, corrections, size_in_bytes(corrections)
    )
    repaired = flights.withColumn("repairs", lit(0))
    repair_count = col("repairs") + all_not_null("suggestion").cast("int")
    for name in CODE_COLUMNS:
        lookup = corrections.filter(col("column_name") == name).select(
            "code", "suggestion"
        )
        repaired = (
            repaired.join(
                apply_join_hint(lookup, size_bytes), col(name) == col("code"), "left"
            )
            .withColumns({name: coalesce("suggestion", name), "repairs": repair_count})
            .drop("code", "suggestion")
        )
    return repaired


def find_reporting_gaps(flights: DataFrame) -> DataFrame:
    """Return the missing date ranges between each carrier's first and last reported dates.

    ``silent_days`` counts dates in the gap with no data from any carrier, which suggests a missing
    batch rather than a carrier-specific issue. Each window partition has one row per date.
    """
    carrier_dates = materialize(
        flights.filter(all_not_null("UniqueCarrier") & has_valid_date())
        .select("UniqueCarrier", *DATE_COLUMNS)
        .distinct()
        .select("UniqueCarrier", flight_date().alias("date"))
    )
    # Index the dates reported by any carrier so those within a gap can be counted by subtraction.
    date_index = (
        carrier_dates.select("date")
        .distinct()
        .withColumn("ordinal", row_number().over(Window.orderBy("date")))
    )
    carrier_window = Window.partitionBy("UniqueCarrier").orderBy("date")
    next_date = lead("date").over(carrier_window)
    gap_days = datediff(next_date, "date") - 1
    other_carrier_days = lead("ordinal").over(carrier_window) - col("ordinal") - 1
    return (
        carrier_dates.join(date_index, "date")
        .select(
            "UniqueCarrier",
            date_add("date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
            gap_days.alias("days"),
            (gap_days - other_carrier_days).alias("silent_days"),
        )
        .filter(col("days") > 0)
    )


def run_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the carrier and airport codes in flights that are missing from the lookup tables."""
    carriers = read_carriers(spark, data_dir)
    airports = read_airports(spark, data_dir)
    return unknown_codes(read_flights(spark, data_dir), carriers, airports)


def run_repair_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize padded and lowercase codes in the flight table."""
    carriers = read_carriers(spark, data_dir)
    airports = read_airports(spark, data_dir)
    return repair_codes(read_flights(spark, data_dir), carriers, airports)


def run_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a carrier reported no flights."""
    return find_reporting_gaps(read_flights(spark, data_dir))
