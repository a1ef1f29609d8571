"""Streaming jobs for the revision feed, which delivers duplicate and out-of-order messages.

Every revision ID is retained in state, so duplicates are dropped however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.dates import flight_date, utc_date
from skytally.functions.status import has_complete_key, is_delete
from skytally.plans.upkeep.revisions import latest_revision_agg
from skytally.schemas import DATE_COLUMNS, FLIGHT_KEY
from skytally.sources.tables import read_parquet, stream_table
from skytally.sources.workspace import resolve_output_dir
from skytally.streaming.queries import (
    start_append_stream,
    await_queries,
    use_rocksdb_state_store,
    start_upsert_stream,
)

# A revision is late if it is received more than this many days after the flight.
LATE_AFTER_DAYS = 30


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.dropDuplicates(["revision_id"])


def aggregate_flight_states(revisions: DataFrame) -> DataFrame:
    """Return the latest revision and the revision count for each flight.

    A withdrawn flight is kept as a tombstone, so a late-arriving older revision cannot restore it.
    """
    metric_columns = ("DepDelay", "ArrDelay", "Cancelled")
    keyed_revisions = revisions.filter(has_complete_key()).select(
        *FLIGHT_KEY,
        "received_at",
        "revision_id",
        is_delete().alias("withdrawn"),
        *metric_columns,
    )
    return (
        _deduplicate_revisions(keyed_revisions)
        .groupBy(*FLIGHT_KEY)
        .agg(
            latest_revision_agg("withdrawn", *metric_columns).alias("last"),
            count("*").alias("revisions"),
        )
        .select(*FLIGHT_KEY, "last.*", "revisions")
        .drop("received_at")
    )


def stream_flight_state(
    revisions: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert :func:`aggregate_flight_states` output, rewriting only affected date partitions."""
    with use_rocksdb_state_store(revisions.sparkSession):
        return start_upsert_stream(
            aggregate_flight_states(revisions), path, every, FLIGHT_KEY, DATE_COLUMNS
        )


def stream_late_revisions(
    revisions: DataFrame,
    counts_path: str,
    side_output_path: str,
    every: str | None = None,
    late_after: int = LATE_AFTER_DAYS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two queries: daily revision counts per carrier, and a side output for late revisions.

    A revision's ``age`` is the number of days from the flight to the UTC date it was received.
    Revisions older than ``late_after`` days, or without a valid flight date, go to the side output.
    """
    revisions_with_age = revisions.withColumn("received_date", utc_date("received_at"))
    revisions_with_age = revisions_with_age.withColumn(
        "age", datediff("received_date", flight_date())
    )
    is_late = col("age") > late_after
    is_undated = col("age").isNull()
    group_keys = ("received_date", "UniqueCarrier")
    daily_counts = (
        _deduplicate_revisions(
            revisions_with_age.select("revision_id", *group_keys, "change_type", "age")
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("revisions"),
            count_if(is_delete()).alias("deletes"),
            count_if(is_late).alias("late"),
            count_if(is_undated).alias("undated"),
            F.max("age").alias("max_age"),
        )
    )
    side_output = _deduplicate_revisions(
        revisions_with_age.filter(is_late | is_undated)
    )
    with use_rocksdb_state_store(revisions.sparkSession):
        counts_query = start_upsert_stream(daily_counts, counts_path, every, group_keys)
        try:
            return counts_query, start_append_stream(
                side_output, side_output_path, every
            )
        except Exception:
            counts_query.stop()
            raise


def run_stream_flight_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Process the available revisions and return the current state of each revised flight."""
    path = f"{resolve_output_dir(spark, output_dir)}/flight_state"
    revisions = stream_table(spark, data_dir, "flight_revisions")
    await_queries(stream_flight_state(revisions, path, **options))
    return read_parquet(spark, path, aggregate_flight_states(revisions).schema)


def run_stream_late_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Process the available revisions and return daily counts and lateness metrics per carrier."""
    output_dir = resolve_output_dir(spark, output_dir)
    counts_path = f"{output_dir}/revision_counts"
    side_output_path = f"{output_dir}/late_revisions"
    revisions = stream_table(spark, data_dir, "flight_revisions")
    await_queries(
        *stream_late_revisions(revisions, counts_path, side_output_path, **options)
    )
    return spark.read.parquet(counts_path)
