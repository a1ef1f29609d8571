"""Cancellations, severe weather delays and disruption periods per airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, min_by, struct, unix_date

from skytally.functions.dates import flight_date, has_valid_date, has_valid_month
from skytally.functions.rows import sums
from skytally.functions.status import is_cancelled, departed_late, all_not_null
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import materialize
from skytally.operators.windows import rank_distinct_values, consecutive_run_id
from skytally.schemas import CANCELLATION_CODES, DATE_COLUMNS, MONTH_COLUMNS
from skytally.sources.tables import read_flights


def count_cancellations_by_cause(flights: DataFrame) -> DataFrame:
    """Count cancellations by origin, month and cause. ``by_other`` counts null or invalid codes."""
    code_col = col("CancellationCode")
    cause_counts = {
        f"by_{cause}": count_if(is_cancelled() & (code_col == code))
        for cause, code in CANCELLATION_CODES.items()
    }
    cancelled_count = count_if(is_cancelled())
    return flights.groupBy("Origin", *MONTH_COLUMNS).agg(
        F.count("*").alias("flights"),
        cancelled_count.alias("cancelled"),
        *(count.alias(name) for name, count in cause_counts.items()),
        (cancelled_count - sum(cause_counts.values())).alias("by_other"),
        (cancelled_count / F.count("*")).alias("rate"),
    )


def worst_weather_delays(flights: DataFrame, places: int = 3) -> DataFrame:
    """Return the flights ranked in the top ``places`` by weather delay, per origin and quarter.

    Records with the same flight and delay are deduplicated. Ties share a rank and are all kept.
    """
    group_cols = ["Origin", "Year", "quarter"]
    detail_cols = ["Month", "DayofMonth", "UniqueCarrier", "FlightNum", "WeatherDelay"]
    delayed_flights = materialize(
        flights.filter(
            all_not_null("Origin") & has_valid_month() & (col("WeatherDelay") > 0)
        )
        .withColumn("quarter", expr("int((Month + 2) div 3)"))
        .select(*group_cols, *detail_cols)
        .distinct()
    )
    top_delays = rank_distinct_values(
        delayed_flights, group_cols, "WeatherDelay"
    ).filter(col("rank") <= places)
    return delayed_flights.join(
        broadcast_if_small(top_delays), [*group_cols, "WeatherDelay"]
    ).select(*group_cols, *detail_cols, col("rank").cast("int"))


def find_airport_disruption_periods(
    flights: DataFrame, min_flights: int = 3
) -> DataFrame:
    """Find runs of consecutive days when at least half of an airport's departures were disrupted.

    A departure is disrupted (``troubled``) if it was cancelled or left late. Days with fewer than
    ``min_flights`` departures are excluded. ``worst_date`` is the day with the most disrupted
    departures, with ties broken by earliest date.
    """
    departure_count = col("flights")
    disrupted_count = col("troubled")
    disrupted_days = (
        flights.filter(all_not_null("Origin") & has_valid_date())
        .groupBy("Origin", *DATE_COLUMNS)
        .agg(
            F.count("*").alias("flights"),
            count_if(is_cancelled() | departed_late()).alias("troubled"),
        )
        .filter(
            (departure_count >= min_flights) & (2 * disrupted_count >= departure_count)
        )
        .withColumn("date", flight_date())
    )
    return (
        disrupted_days.withColumn(
            "spell", consecutive_run_id(["Origin"], unix_date("date"))
        )
        .groupBy("Origin", "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            *sums("flights", "troubled"),
            min_by("date", struct(-disrupted_count, "date")).alias("worst_date"),
        )
        .drop("spell")
    )


def run_cancellation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's monthly cancelled departures by cause."""
    return count_cancellations_by_cause(read_flights(spark, data_dir))


def run_worst_weather_delays(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each airport's longest weather delays per quarter (top three by default)."""
    return worst_weather_delays(read_flights(spark, data_dir), **options)


def run_airport_disruption_spells(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the dates and duration of each airport's disruption periods."""
    return find_airport_disruption_periods(read_flights(spark, data_dir), **options)
