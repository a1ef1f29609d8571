"""Streaming versions of the security cancellation, cancellation rate and moving average queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.dates import format_iso_date
from skytally.functions.status import all_not_null
from skytally.operators.lineage import materialize
from skytally.plans.questions.moving_average import compute_daily_totals
from skytally.plans.questions.traffic import count_departures
from skytally.plans.upkeep.delay_series import open_series_table, replace_daily_totals
from skytally.plans.upkeep.lookups import get_airport_names
from skytally.schemas import FLIGHT_KEY, SECURITY_CODE
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.tables import read_airports, stream_table
from skytally.sources.workspace import resolve_output_dir
from skytally.streaming.queries import (
    start_append_stream,
    start_foreach_batch_stream,
    await_queries,
    read_appended,
    use_rocksdb_state_store,
)

ALERT_COLUMNS = (*FLIGHT_KEY, "Dest")


def stream_security_alerts(
    flights: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert to ``path`` when a flight is first reported with the security code.

    Deduplication state never expires, so duplicates are dropped however late they arrive.
    """
    security_cancellations = flights.filter(col("CancellationCode") == SECURITY_CODE)
    with use_rocksdb_state_store(flights.sparkSession):
        return start_append_stream(
            security_cancellations.select(*ALERT_COLUMNS).dropDuplicates(), path, every
        )


def stream_cancellation_rate(
    flights: DataFrame, airports: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of each origin airport's name, city, flight count and cancellation rate.

    The state holds two counts per airport. Airports with no cancellations or no name are included.
    """
    spark = flights.sparkSession
    airport_names = get_airport_names(airports).withColumnRenamed("iata", "Origin")
    cancellation_rate = (col("cancelled") / col("flights")).alias("percentage")

    def upsert_rates(batch_df: DataFrame, _batch_id: int) -> None:
        enriched_df = batch_df.join(airport_names, "Origin", "left")
        rates = enriched_df.select(
            "Origin", "airport", "city", "flights", "cancelled", cancellation_rate
        )
        ParquetTable(spark, path, rates.schema).upsert(rates, ["Origin"])

    return start_foreach_batch_stream(
        count_departures(flights.filter(all_not_null("Origin"))),
        path,
        every,
        upsert_rates,
    )


def stream_moving_average(
    flights: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of daily totals and the centred moving average of departure delay.

    The state holds one row per date. A late-arriving flight updates the totals for its own date
    and the moving averages of the surrounding dates.
    """
    spark = flights.sparkSession

    def upsert_daily_totals(batch_df: DataFrame, _batch_id: int) -> None:
        totals = materialize(batch_df)
        replace_daily_totals(
            open_series_table(spark, path), dates=totals, totals=totals
        )

    return start_foreach_batch_stream(
        compute_daily_totals(flights), path, every, upsert_daily_totals
    )


def run_stream_security_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Process new security cancellations and return all alerts to date."""
    path = f"{resolve_output_dir(spark, output_dir)}/security_alerts"
    flights = stream_table(spark, data_dir, "airtraffic")
    await_queries(stream_security_alerts(flights, path, **options))
    return read_appended(flights.select(*ALERT_COLUMNS), path)


def run_stream_cancellation_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Process new flights and return each airport's cancellation rate to date."""
    path = f"{resolve_output_dir(spark, output_dir)}/cancellation_rates"
    flights = stream_table(spark, data_dir, "airtraffic")
    await_queries(
        stream_cancellation_rate(
            flights, read_airports(spark, data_dir), path, **options
        )
    )
    return spark.read.parquet(path)


def run_stream_moving_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Process new flights and return the daily moving average of departure delay to date."""
    path = f"{resolve_output_dir(spark, output_dir)}/live_moving_average"
    await_queries(
        stream_moving_average(
            stream_table(spark, data_dir, "airtraffic"), path, **options
        )
    )
    return spark.read.parquet(path).select(
        format_iso_date("date").alias("date"),
        "flights",
        "observations",
        "moving_average",
    )
