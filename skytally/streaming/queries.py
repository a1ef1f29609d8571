"""Helpers for starting streaming queries that write to a table and awaiting their termination."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.sources.parquet_table import ParquetTable

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to RocksDB for queries started in this block, so state can exceed the executor heap.

    With changelog checkpointing, each micro-batch persists only its state changes.
    """
    changelog_key = f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled"
    return _use_conf_defaults(
        spark,
        {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            changelog_key: "true",
        },
    )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query that writes to ``path``, checkpointing to ``<path>.checkpoint``.

    ``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. Without one, the
    query processes all available input and terminates.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    sc, defaults = spark.sparkContext, {}
    if sc.master.startswith("local"):
        # Spark's default of 200 state store partitions is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _use_conf_defaults(spark, defaults):
        return writer.option(
            "checkpointLocation", f"{path.rstrip('/')}.checkpoint"
        ).start()


def start_append_stream(
    df: DataFrame,
    path: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory. Spark's file sink commits each batch exactly once."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start(
        df.sparkSession, writer.partitionBy(*partition_by), path, trigger_interval
    )


def read_appended(df: DataFrame, path: str) -> DataFrame:
    """Read the rows that :func:`start_append_stream` has committed for the stream ``df``."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def start_foreach_batch_stream(
    df: DataFrame,
    path: str,
    trigger_interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The callback writes to ``path``. It must be idempotent, because the last batch may be replayed
    after a restart.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(df.sparkSession, writer, path, trigger_interval)


def start_upsert_stream(
    df: DataFrame,
    path: str,
    trigger_interval: str | None,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Rows hold totals, so replays are idempotent."""
    spark = df.sparkSession

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ParquetTable(spark, path, batch_df.schema, partition_by).upsert(batch_df, keys)

    return start_foreach_batch_stream(df, path, trigger_interval, upsert_batch)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
