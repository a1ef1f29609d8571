"""Incrementally append incoming batches to the flight table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from skytally.functions.status import has_complete_key
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table, materialize
from skytally.plans.upkeep.revisions import applied_revisions
from skytally.schemas import FLIGHT_KEY, MONTH_COLUMNS
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.flight_table import open_flight_table
from skytally.sources.parquet_table import ParquetTable, save_table
from skytally.sources.tables import read_flights, read_table
from skytally.sources.workspace import resolve_output_dir


def new_flights(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows whose key is complete and not in ``existing_df``."""
    valid_df = incoming_df.filter(has_complete_key())
    key_cols = list(FLIGHT_KEY)
    # Join only the key columns: few keys already exist, and full rows are expensive to shuffle.
    matched_keys = (
        valid_df.select(key_cols)
        .distinct()
        .join(existing_df.select(key_cols).distinct(), key_cols)
    )
    return valid_df.join(
        broadcast_if_small(matched_keys), key_cols, "left_anti"
    ).distinct()


def _count_rows_per_month(**tables: DataFrame) -> DataFrame:
    """Count rows for each month present in any table, with one count column per table."""
    tagged_dfs = (
        df.select(*MONTH_COLUMNS, lit(name).alias("table"))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*MONTH_COLUMNS)
        .agg(*(count_if(col("table") == name).alias(name) for name in tables))
    )


def append_new_flights(
    table: ParquetTable, incoming_df: DataFrame, output_dir: str, balance: bool = True
) -> DataFrame | None:
    """Append a batch's :func:`new_flights`; return a monthly reconciliation if ``balance`` is set.

    Rows with an incomplete key are saved as ``incomplete_flights`` in ``output_dir``. Flights
    deleted by a merge into that directory are treated as existing and are not reinserted.

    Key lookups are limited to the months in the batch, and existing files are never rewritten.
    The append is idempotent, even after an interrupted run. Only the row count reconciliation
    scans the full table, before and after the append.
    """
    incoming_df = as_table(incoming_df)
    save_table(
        incoming_df.filter(~has_complete_key()), f"{output_dir}/incomplete_flights"
    )

    existing_keys, revised_keys = (
        source.read_beside(incoming_df).select(*FLIGHT_KEY)
        for source in (table, applied_revisions(table.spark, output_dir))
    )
    before_df = table.read()
    new_df = new_flights(incoming_df, existing_keys.union(revised_keys))
    if not balance:
        table.append(new_df.to(before_df.schema))
        return None
    new_df = as_table(new_df)
    table.append(new_df.to(before_df.schema))
    return materialize(
        _count_rows_per_month(
            rows_before=before_df,
            delivered=incoming_df,
            added=new_df,
            rows_after=table.read(),
        )
    )


def run_append_new_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new flights from the incoming batch to a working copy of the flight table."""
    output_dir = resolve_output_dir(spark, output_dir)
    table = open_flight_table(output_dir, read_flights(spark, data_dir))
    incoming_df = FLIGHT_CSV.parse(read_table(spark, data_dir, "airtraffic_csv"))
    return append_new_flights(table, incoming_df, output_dir)
