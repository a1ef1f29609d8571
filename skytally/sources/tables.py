"""Read the Parquet tables in a data directory. Each ``<name>.parquet`` is a file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.sources.filesystem import HadoopDirectory

TABLE_SCHEMAS = {
    "airtraffic": schemas.FLIGHTS_SCHEMA,
    "carriers": schemas.CARRIERS_SCHEMA,
    "airports": schemas.AIRPORTS_SCHEMA,
    "flight_revisions": schemas.REVISIONS_SCHEMA,
    "airtraffic_csv": schemas.FILE_LINES_SCHEMA,
    "carriers_csv": schemas.LINES_SCHEMA,
    "airports_csv": schemas.LINES_SCHEMA,
}

# Approximate input size limit per micro-batch when a stream is processing a backlog.
BYTES_PER_BATCH = 64 << 30


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or directory, in schema order."""
    df = spark.read.schema(schema).parquet(path)
    # Spark moves partition columns to the end.
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory by name."""
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights table: one row per report, including cancelled flights."""
    return read_table(spark, data_dir, "airtraffic")


def read_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the carrier lookup table."""
    return read_table(spark, data_dir, "carriers")


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport lookup table."""
    return read_table(spark, data_dir, "airports")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of flight updates, inserts and deletes."""
    return read_table(spark, data_dir, "flight_revisions")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes each new file once, in size-limited micro-batches.

    ``maxFileAge`` is raised because by default Spark ignores files more than a week older than
    the newest file it has seen.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream of its existing files and any files added later."""
    location = f"{table_name}.parquet"
    if HadoopDirectory(spark, data_dir).is_file(location):
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        location = f"{{{location}}}"
    return (
        create_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{data_dir}/{location}")
    )
