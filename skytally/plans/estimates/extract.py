"""Stratified sample of the flights for prototyping queries."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.sampling import sample_per_group
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.staging import StagedOutput
from skytally.sources.tables import read_flights
from skytally.sources.workspace import resolve_output_dir


def sample_flights(flights: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``1 / one_in`` of each carrier's flights, rounding up so every carrier is included.

    The sample is deterministic for a given seed and input, regardless of row order.
    """
    return sample_per_group(flights, "UniqueCarrier", one_in, seed)


def save_extract(sample_df: DataFrame, path: str) -> DataFrame:
    """Save flights as ``airtraffic.parquet`` and ``airtraffic.csv`` in the folder ``path``."""
    spark = sample_df.sparkSession
    with StagedOutput(spark, path).staging() as staging_dir:
        sample_df.write.parquet(f"{staging_dir}/airtraffic.parquet")
        FLIGHT_CSV.write(
            read_flights(spark, staging_dir), f"{staging_dir}/airtraffic.csv"
        )
    return read_flights(spark, path)


def run_sample_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Save a 1% sample of each carrier's flights as Parquet and CSV."""
    sample_df = sample_flights(read_flights(spark, data_dir), **options)
    return save_extract(sample_df, f"{resolve_output_dir(spark, output_dir)}/extract")
