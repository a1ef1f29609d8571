"""Persist trained models as a JSON file of numeric parameters and one Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.filesystem import HadoopDirectory
from skytally.sources.staging import StagedOutput


def save_model(path: str, params: dict, table: DataFrame) -> None:
    """Save a model to ``path``, overwriting any existing one."""
    with StagedOutput(table.sparkSession, path).staging() as staging_path:
        table.write.parquet(f"{staging_path}/table")
        HadoopDirectory(table.sparkSession, staging_path).create_json(
            "numbers.json", params
        )


def load_model(spark: SparkSession, path: str) -> tuple[dict, DataFrame]:
    """Load the parameters and table of the model saved at ``path``."""
    return HadoopDirectory(spark, path).read_json("numbers.json"), spark.read.parquet(
        f"{path}/table"
    )
