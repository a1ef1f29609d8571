"""Store and incrementally refresh the moving average of departure delay.

The series stores daily totals alongside each average. When flights change, only the affected
dates need to be reaggregated; the moving averages are then recomputed from the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.functions.dates import flight_date, format_iso_date
from skytally.functions.rows import zero_if_null
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table, materialize
from skytally.plans.questions.moving_average import (
    DAILY_TOTAL_COLUMNS,
    compute_daily_totals,
    with_moving_average,
)
from skytally.plans.upkeep.revisions import apply_revisions, get_latest_revisions
from skytally.schemas import DATE_COLUMNS, FLIGHT_KEY, FLIGHTS_SCHEMA
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.tables import create_empty_df, read_flights, read_revisions
from skytally.sources.workspace import resolve_output_dir


def open_series_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table of daily totals and moving averages at ``path``."""
    schema = with_moving_average(
        compute_daily_totals(create_empty_df(spark, FLIGHTS_SCHEMA))
    ).schema
    return ParquetTable(spark, path, schema)


def save_series(series: ParquetTable, flights: DataFrame) -> None:
    """Recompute the full series and overwrite the table."""
    series.replace(with_moving_average(compute_daily_totals(flights)))


def replace_daily_totals(
    series: ParquetTable, dates: DataFrame, totals: DataFrame
) -> None:
    """Replace the stored totals for ``dates`` with ``totals`` and recompute the averages.

    Dates in ``dates`` that have no new totals are removed from the series.
    """
    unchanged = series.read().join(dates.select("date"), "date", "left_anti")
    series.replace(
        with_moving_average(
            unchanged.select("date", *DAILY_TOTAL_COLUMNS).unionByName(totals)
        )
    )


def apply_series_revisions(
    series: ParquetTable, flights: DataFrame, revisions: DataFrame
) -> None:
    """Reaggregate the dates affected by ``revisions`` and update the stored series.

    Totals are recomputed rather than adjusted by a delta, so the update is idempotent and works
    whether or not ``revisions`` have already been merged into ``flights``. All earlier revisions
    must already be merged.
    """
    required_columns = (*FLIGHT_KEY, "DepDelay")
    latest = as_table(
        get_latest_revisions(revisions).select(*required_columns, "change_type")
    )
    affected_dates = broadcast_if_small(latest.select(*DATE_COLUMNS).distinct())
    affected_flights = flights.select(*required_columns).join(
        affected_dates, list(DATE_COLUMNS), "left_semi"
    )
    totals = compute_daily_totals(apply_revisions(affected_flights, latest))
    replace_daily_totals(
        series, affected_dates.select(flight_date().alias("date")), totals
    )


def refresh_moving_average(
    series: ParquetTable, flights: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Update the stored series and return the old and new flight count and average per date."""

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "date",
            col("flights").alias(f"{prefix}_flights"),
            col("moving_average").alias(f"{prefix}_average"),
        )

    old = materialize(prefix_metrics(series.read(), "old"))
    apply_series_revisions(series, flights, revisions)
    new = prefix_metrics(series.read(), "new")
    return old.join(new, "date", "full").select(
        format_iso_date("date").alias("date"),
        *zero_if_null("old_flights", "new_flights"),
        "old_average",
        "new_average",
    )


def run_refresh_moving_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the delay series, then update it from the revision feed."""
    flights = read_flights(spark, data_dir)
    series = open_series_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/moving_average"
    )
    save_series(series, flights)
    return refresh_moving_average(series, flights, read_revisions(spark, data_dir))
