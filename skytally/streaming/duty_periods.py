"""Sessionise flights into duty periods: runs of departures by one aircraft with no long gap.

Spark finalises session windows at the watermark, but a report arriving months late may still
bridge two periods. The output table therefore serves as the state, and each micro-batch is
merged into it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    month,
    sequence,
    to_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytally.functions.clocks import (
    departure_minute,
    is_valid_clock,
    to_local_timestamp,
)
from skytally.functions.dates import has_valid_date
from skytally.functions.rows import sums, total_of
from skytally.functions.status import has_tail_number, was_flown
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import materialize
from skytally.schemas import DATE_COLUMNS, MONTH_COLUMNS
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.tables import stream_table
from skytally.sources.workspace import resolve_output_dir
from skytally.streaming.queries import start_foreach_batch_stream, await_queries

# Departures at most this many minutes apart belong to the same period.
MAX_GAP_MINUTES = 360

PERIOD_COLUMNS = ("TailNum", "first_departure", "last_departure", "legs", "miles")

_PERIODS_SCHEMA = """
    TailNum string, first_departure timestamp_ntz, last_departure timestamp_ntz,
    legs long, miles long, Year int, Month int
"""


def open_periods_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the duty periods table, partitioned by the month in which each period ends."""
    return ParquetTable(spark, path, StructType.fromDDL(_PERIODS_SCHEMA), MONTH_COLUMNS)


def _build_partial_periods(flights: DataFrame, max_pause: int) -> DataFrame:
    """Pre-aggregate each aircraft's flights into time buckets too short to span two periods.

    This leaves a few rows per aircraft per day, however many flights share a tail number.
    """
    return (
        flights.filter(
            was_flown()
            & has_tail_number()
            & has_valid_date()
            & is_valid_clock("CRSDepTime")
        )
        .withColumn("minute", departure_minute())
        .groupBy("TailNum", floor(col("minute") / (max_pause + 1)).alias("slot"))
        .agg(
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
            count("*").alias("legs"),
            total_of("Distance").alias("miles"),
        )
        .withColumn("first_departure", to_local_timestamp(col("first")))
        .withColumn("last_departure", to_local_timestamp(col("last")))
    )


def merge_periods(periods: DataFrame, max_pause: int) -> DataFrame:
    """Merge each aircraft's periods that overlap or are at most ``max_pause`` minutes apart."""
    aircraft_window = Window.partitionBy("TailNum").orderBy("first_departure")
    previous_end = F.max("last_departure").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = col("first_departure") - previous_end > expr(
        f"INTERVAL {max_pause} MINUTES"
    )
    return (
        periods.withColumn("opens", when(is_new_period, 1).otherwise(0))
        .withColumn("period", F.sum("opens").over(aircraft_window))
        .groupBy("TailNum", "period")
        .agg(
            F.min("first_departure").alias("first_departure"),
            F.max("last_departure").alias("last_departure"),
            *sums("legs", "miles"),
        )
        .drop("period")
    )


def _find_merge_candidates(
    existing_periods: DataFrame, partial_periods: DataFrame, max_pause: int
) -> DataFrame:
    """Find existing periods that may merge with a partial period, matching on aircraft and day."""

    def explode_by_day(periods: DataFrame, margin_minutes: int) -> DataFrame:
        margin = expr(f"INTERVAL {margin_minutes} MINUTES")
        start = col("first_departure") - margin
        end = col("last_departure") + margin
        return periods.withColumn(
            "day", explode(sequence(to_date(start), to_date(end)))
        )

    affected_days = broadcast_if_small(
        explode_by_day(partial_periods, max_pause).select("TailNum", "day").distinct()
    )
    # Prune earlier month partitions: their periods ended too early to be merged.
    earliest_month = affected_days.agg(F.min(year("day") * 12 + month("day"))).scalar()
    recent_periods = existing_periods.filter(
        col("Year") * 12 + col("Month") >= earliest_month
    )
    return explode_by_day(recent_periods, 0).join(
        affected_days, ["TailNum", "day"], "left_semi"
    )


def _with_partition_columns(periods: DataFrame) -> DataFrame:
    end = col("last_departure")
    return periods.withColumns({"Year": year(end), "Month": month(end)})


def merge_batch(
    table: ParquetTable, flights: DataFrame, batch_id: int, max_pause: int
) -> None:
    """Merge a micro-batch of flights into the periods table, unless it is already committed.

    Only the month partitions of the batch's flights and their merge candidates are rewritten.
    """
    label = f"batch-{batch_id}"
    if table.output.has_had(label):
        return
    partial_periods = materialize(
        _with_partition_columns(_build_partial_periods(flights, max_pause))
    )
    candidates = _find_merge_candidates(table.read(), partial_periods, max_pause)
    affected_months = materialize(
        candidates.select(*MONTH_COLUMNS)
        .union(partial_periods.select(*MONTH_COLUMNS))
        .distinct()
    )
    periods = table.read_beside(affected_months).unionByName(
        partial_periods.select(*table.schema.names)
    )
    merged = _with_partition_columns(merge_periods(periods, max_pause))
    table.replace_beside(affected_months, table.clustered(merged), label)


def stream_aircraft_duty_periods(
    flights: DataFrame,
    path: str,
    every: str | None = None,
    max_pause: int = MAX_GAP_MINUTES,
) -> StreamingQuery:
    """Maintain a table of each aircraft's duty periods, with their ``legs`` and ``miles``."""
    spark = flights.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(open_periods_table(spark, path), batch_df, batch_id, max_pause)

    projected_flights = flights.select(
        *DATE_COLUMNS, "CRSDepTime", "TailNum", "Distance", "Cancelled"
    )
    return start_foreach_batch_stream(projected_flights, path, every, process_batch)


def run_stream_aircraft_duty_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Process new flights and return each aircraft's duty periods to date."""
    path = f"{resolve_output_dir(spark, output_dir)}/duty_periods"
    flights = stream_table(spark, data_dir, "airtraffic")
    await_queries(stream_aircraft_duty_periods(flights, path, **options))
    return open_periods_table(spark, path).read().select(*PERIOD_COLUMNS)
