"""The working copy of the flights table, to which deliveries and revisions are applied."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skytally.schemas import MONTH_COLUMNS
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.staging import StagedOutput


def flight_table_path(output_dir: str) -> str:
    """Return the table path, named so that ``output_dir`` can also be used as a data directory."""
    return f"{output_dir}/airtraffic.parquet"


def open_flight_table(output_dir: str, initial_df: DataFrame) -> ParquetTable:
    """Open the month-partitioned table in ``output_dir``, or create it from ``initial_df``.

    Columns of ``initial_df`` missing from an existing table are added and filled with null.
    """
    spark = initial_df.sparkSession
    path = flight_table_path(output_dir)
    output = StagedOutput(spark, path)
    if output.is_empty():
        table = ParquetTable(spark, path, initial_df.schema, MONTH_COLUMNS)
        if not output.exists():
            table.replace(table.strays_clustered(initial_df))
        return table

    existing_schema = spark.read.parquet(path).schema
    extra_fields = [
        field for field in existing_schema if field.name not in initial_df.columns
    ]
    table = ParquetTable(
        spark, path, StructType([*initial_df.schema, *extra_fields]), MONTH_COLUMNS
    )
    if len(table.schema) > len(existing_schema):
        table.replace(table.read())
    return table
