"""Column-level data profiling for the flight table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit

from skytally.operators.quantiles import FREQUENCY, build_histogram, histogram_count_if
from skytally.schemas import FLIGHT_COLUMNS, INTEGER_COLUMNS, STRING_COLUMNS
from skytally.sources.tables import read_flights


def profile_flight_columns(flights: DataFrame) -> DataFrame:
    """Return null, empty-string and exact distinct counts per column, plus min/max for integers.

    Value counts are computed once per column, and all statistics are derived from them.
    """

    def value_counts(columns: Sequence[str], value_col: str) -> DataFrame:
        unpivoted = flights.unpivot([], list(columns), "column_name", value_col)
        return build_histogram(unpivoted, "column_name", value_col)

    # Zero-frequency placeholders ensure one output row per column even when the input is empty.
    placeholders = flights.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FLIGHT_COLUMNS))).alias("column_name"), lit(0).alias(FREQUENCY)
    )
    is_null = col("number").isNull() & col("text").isNull()
    return (
        value_counts(INTEGER_COLUMNS, "number")
        .unionByName(value_counts(STRING_COLUMNS, "text"), allowMissingColumns=True)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(FREQUENCY).alias("row_count"),
            histogram_count_if(is_null).alias("null_count"),
            histogram_count_if(col("text") == "").alias("empty_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("smallest"),
            F.max("number").alias("largest"),
        )
    )


def run_flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the flight table."""
    return profile_flight_columns(read_flights(spark, data_dir))
