"""Recurring disruptions to scheduled services, identified by carrier and flight number."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, count_if, row_number

from skytally.functions.dates import has_valid_month, month_index
from skytally.functions.status import (
    arrived_late,
    is_cancelled,
    is_diverted,
    all_not_null,
)
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import materialize
from skytally.operators.windows import rank_distinct_values, consecutive_run_id
from skytally.schemas import MONTH_COLUMNS, ROUTE_COLUMNS, SECURITY_CODE
from skytally.sources.tables import read_flights

SERVICE_KEY = ("UniqueCarrier", "FlightNum", *ROUTE_COLUMNS)


def rank_security_cancellations(
    flights: DataFrame, code: str = SECURITY_CODE
) -> DataFrame:
    """Rank (carrier, flight number, destination) groups by number of cancellations with ``code``.

    Ties share a rank. Ranks are computed over the distinct counts, of which there are at most
    ``sqrt(2 * n)`` for ``n`` cancellations.
    """
    counts = materialize(
        flights.groupBy("UniqueCarrier", "FlightNum", "Dest")
        .agg(
            count_if(col("CancellationCode") == code).alias("cancellations"),
            count("*").alias("flights"),
        )
        .filter(col("cancellations") > 0)
    )
    rank_lookup = broadcast_if_small(rank_distinct_values(counts, [], "cancellations"))
    ranked_services = counts.join(rank_lookup, "cancellations").select(
        *counts.columns, "rank"
    )
    # Sorting by rank alone would cause skew by sending all tied rows to one partition.
    return ranked_services.orderBy("rank", "UniqueCarrier", "FlightNum", "Dest")


def chronically_late_flights(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Return the months in which over half of a service's flights were late, cancelled or diverted.

    Months with fewer than ``min_flights`` flights are excluded. ``months_running`` is the number
    of consecutive qualifying months up to and including the current row.
    """
    chronic_months = (
        flights.filter(all_not_null(*SERVICE_KEY) & has_valid_month())
        .groupBy(*SERVICE_KEY, *MONTH_COLUMNS)
        .agg(
            count("*").alias("flights"),
            count_if(is_cancelled() | is_diverted() | arrived_late()).alias(
                "bad_flights"
            ),
            avg("ArrDelay").alias("mean_arr_delay"),
        )
        .filter(
            (col("flights") >= min_flights) & (2 * col("bad_flights") > col("flights"))
        )
    )
    streak_window = Window.partitionBy(*SERVICE_KEY, "streak").orderBy(*MONTH_COLUMNS)
    return (
        chronic_months.withColumn(
            "streak", consecutive_run_id(SERVICE_KEY, month_index())
        )
        .withColumn("months_running", row_number().over(streak_window))
        .drop("streak")
    )


def run_security_cancellation_ranking(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Rank services by number of security cancellations."""
    return rank_security_cancellations(read_flights(spark, data_dir), **options)


def run_chronically_late_flights(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List chronically late services by month, with the number of consecutive months affected."""
    return chronically_late_flights(read_flights(spark, data_dir), **options)
