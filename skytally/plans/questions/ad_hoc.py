"""Run a single query: either a standard query by name or ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.questions.report import QUESTIONS
from skytally.sources.archive import restore_archive
from skytally.sources.views import LAYOUTS, load_table

# Pre-aggregate so both joins process only one row per carrier and airport.
FLIGHTS_BY_CARRIER_AND_CITY = """
    WITH counts AS (
        SELECT UniqueCarrier, Origin, count(*) AS flights
        FROM airtraffic
        GROUP BY UniqueCarrier, Origin
    )
    SELECT carriers.Description, airports.city, sum(counts.flights) AS flights
    FROM counts
    JOIN carriers ON carriers.Code = counts.UniqueCarrier
    JOIN airports ON airports.iata = counts.Origin
    GROUP BY carriers.Description, airports.city
"""

CARRIERS_BETWEEN_STATES = """
    WITH routes AS (
        SELECT UniqueCarrier, Origin, Dest, count(*) AS flights,
               count_if(Cancelled = 1) AS cancelled,
               sum(ArrDelay) AS delay_minutes, count(ArrDelay) AS arrivals
        FROM airtraffic
        GROUP BY UniqueCarrier, Origin, Dest
    )
    SELECT carriers.Description, origins.state AS origin_state, dests.state AS dest_state,
           sum(flights) AS flights, sum(cancelled) AS cancelled,
           try_divide(sum(delay_minutes), sum(arrivals)) AS mean_arr_delay
    FROM routes
    JOIN carriers ON carriers.Code = routes.UniqueCarrier
    JOIN airports AS origins ON origins.iata = routes.Origin
    JOIN airports AS dests ON dests.iata = routes.Dest
    GROUP BY carriers.Description, origins.state, dests.state
"""


def ask(
    spark: SparkSession,
    question: str,
    flights_path: str,
    carriers_path: str,
    airports_path: str,
    by_header: bool = False,
) -> DataFrame:
    """Run a named standard query or a Spark SQL query against CSV files or Parquet tables.

    The inputs are registered as the views ``airtraffic``, ``carriers`` and ``airports``.
    """
    for name, path in zip(LAYOUTS, (flights_path, carriers_path, airports_path)):
        load_table(spark, path, name, by_header)
    return (
        QUESTIONS[question].answer(spark)
        if question in QUESTIONS
        else spark.sql(question)
    )


def run_sql_over_views(
    spark: SparkSession, data_dir: str, question: str = FLIGHTS_BY_CARRIER_AND_CITY
) -> DataFrame:
    """Run a Spark SQL query against the stored airtraffic, carriers and airports tables."""
    return ask(spark, question, *(f"{data_dir}/{name}.parquet" for name in LAYOUTS))


def run_ask_csv_files(
    spark: SparkSession, data_dir: str, question: str = CARRIERS_BETWEEN_STATES
) -> DataFrame:
    """Run a query directly against the archived CSV files, without converting them."""
    csv_paths = (restore_archive(spark, data_dir, f"{name}_csv") for name in LAYOUTS)
    return ask(spark, question, *csv_paths)
