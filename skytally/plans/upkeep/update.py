"""End-to-end update job: ingest new flights, merge revisions and report on the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skytally.operators.summaries import row_count
from skytally.plans.ingest.appending import append_new_flights
from skytally.plans.questions.ad_hoc import FLIGHTS_BY_CARRIER_AND_CITY
from skytally.plans.questions.report import (
    build_flight_summaries,
    save_answers,
    build_standard_answers,
)
from skytally.plans.upkeep.revisions import merge_flight_revisions
from skytally.sources import tables
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.flight_table import open_flight_table
from skytally.sources.views import register
from skytally.sources.workspace import resolve_output_dir


def update_and_report(
    flights: DataFrame,
    delivered: DataFrame,
    revisions: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    output_dir: str,
    question: str = FLIGHTS_BY_CARRIER_AND_CITY,
) -> DataFrame:
    """Store ``flights``, append new ``delivered`` flights, merge ``revisions`` and save a report.

    The table is stored as ``airtraffic.parquet`` under ``output_dir`` and reused by later runs.
    Results of the standard queries and the SQL query ``question`` are saved under ``answers``.
    Returns their control totals, each with the flight table's row count as ``table_rows``.
    """
    table = open_flight_table(output_dir, flights)
    append_new_flights(table, delivered, output_dir, balance=False)
    updated_flights = register(
        merge_flight_revisions(table, revisions, output_dir), "airtraffic"
    )

    lookups = register(carriers, "carriers"), register(airports, "airports")
    summaries = build_flight_summaries(updated_flights)
    answers = build_standard_answers(updated_flights, *lookups, summaries)
    answers["sql_over_views"] = table.spark.sql(question)
    totals = save_answers(table.spark, answers, output_dir)
    # Every summary covers all rows, so any of them gives the table's row count.
    summary = next(iter(summaries.values()))
    (table_rows,) = summary.agg(row_count(summary)).first()
    return totals.withColumn("table_rows", lit(table_rows).cast("long"))


def run_update_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Append new flights, merge revisions and run the report queries on the updated table."""
    return update_and_report(
        tables.read_flights(spark, data_dir),
        FLIGHT_CSV.parse(tables.read_table(spark, data_dir, "airtraffic_csv")),
        tables.read_revisions(spark, data_dir),
        tables.read_carriers(spark, data_dir),
        tables.read_airports(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        **options,
    )
