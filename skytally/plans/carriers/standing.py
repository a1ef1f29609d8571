"""Flight volume and on-time performance per carrier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit, rank

from skytally.functions.dates import flight_date, has_valid_month
from skytally.functions.rows import sums, zero_if_null
from skytally.functions.status import (
    arrived_late,
    has_tail_number,
    is_cancelled,
    is_diverted,
    all_not_null,
)
from skytally.plans.upkeep.lookups import get_carrier_names
from skytally.schemas import MONTH_COLUMNS
from skytally.sources.tables import read_carriers, read_flights


def compute_carrier_activity(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add flight counts, fleet size and date range to each carrier row; counts default to zero."""
    aircraft_totals = flights.groupBy("UniqueCarrier", "TailNum").agg(
        count("*").alias("flights"),
        count_if(is_cancelled()).alias("cancelled"),
        F.min(flight_date()).alias("first_date"),
        F.max(flight_date()).alias("last_date"),
    )
    carrier_totals = aircraft_totals.groupBy(col("UniqueCarrier").alias("Code")).agg(
        *sums("flights", "cancelled"),
        count_if(has_tail_number()).alias("aircraft"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return carriers.join(carrier_totals, "Code", "left").select(
        "Code",
        "Description",
        *zero_if_null("flights", "cancelled", "aircraft"),
        "first_date",
        "last_date",
    )


def build_carrier_monthly_scorecard(
    flights: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Rank carriers by on-time arrival rate within each month.

    Flights that were cancelled, were diverted or have a null arrival delay do not count as on time.
    """
    is_cancelled_or_diverted = coalesce(is_cancelled() | is_diverted(), lit(False))
    metrics = {
        "flights": count("*"),
        "cancelled": count_if(is_cancelled()),
        "diverted": count_if(is_diverted()),
        "on_time_rate": count_if(~arrived_late() & ~is_cancelled_or_diverted)
        / count("*"),
        "mean_arr_delay": avg("ArrDelay"),
    }
    rank_window = Window.partitionBy(*MONTH_COLUMNS).orderBy(desc("on_time_rate"))
    return (
        flights.filter(all_not_null("UniqueCarrier") & has_valid_month())
        .groupBy("UniqueCarrier", *MONTH_COLUMNS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("rank", rank().over(rank_window))
        .join(get_carrier_names(carriers), "UniqueCarrier", "left")
        .select("UniqueCarrier", *MONTH_COLUMNS, "carrier_name", *metrics, "rank")
    )


def run_carrier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flight activity for every carrier in the lookup table."""
    return compute_carrier_activity(
        read_flights(spark, data_dir), read_carriers(spark, data_dir)
    )


def run_carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers by monthly on-time performance."""
    return build_carrier_monthly_scorecard(
        read_flights(spark, data_dir), read_carriers(spark, data_dir)
    )
