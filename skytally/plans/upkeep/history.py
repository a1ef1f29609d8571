"""Flight version history (SCD Type 2) for point-in-time queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct, unix_micros

from skytally.functions.status import has_complete_key, is_delete
from skytally.operators.joins import split_by_candidate_keys
from skytally.operators.lineage import as_table
from skytally.operators.sequences import with_previous_values
from skytally.plans.upkeep.revisions import REVISION_ORDER_COLUMNS
from skytally.schemas import FLIGHT_COLUMNS, FLIGHT_KEY
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights, read_revisions
from skytally.sources.workspace import resolve_output_dir


def flight_history(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return every original and revised row with its ``valid_from`` to ``valid_to`` interval.

    ``valid_from`` is null for original rows, and ``valid_to`` is null for current versions.
    ``withdrawn`` flags versions closed by a delete. Revisions are deduplicated, and those with an
    incomplete key are ignored. Only revised rows of ``flights`` and a few false positives are
    shuffled.
    """
    changes = revisions.filter(has_complete_key()).select(
        *FLIGHT_COLUMNS, *REVISION_ORDER_COLUMNS, is_delete().alias("withdraws")
    )
    successor_columns = (*REVISION_ORDER_COLUMNS, "withdraws")
    first_revisions = changes.groupBy(*FLIGHT_KEY).agg(
        F.min(struct(*successor_columns)).alias("successor")
    )
    first_revisions = as_table(first_revisions)
    candidates, unrevised = split_by_candidate_keys(
        flights.select(*FLIGHT_COLUMNS), first_revisions.select(*FLIGHT_KEY)
    )
    with_successor = candidates.join(
        first_revisions.hint("merge"), list(FLIGHT_KEY), "left"
    )
    original_versions = with_successor.unionByName(unrevised, allowMissingColumns=True)

    # Revisions are sorted latest first, so the previous row is a revision's successor.
    latest_first = struct(-unix_micros("received_at"), bitwise_not("revision_id"))
    revised_versions = (
        with_previous_values(
            changes.select(latest_first.alias("age"), "*").distinct(),
            FLIGHT_KEY,
            successor_columns,
        )
        .filter(~col("withdraws"))
        .withColumnRenamed("previous", "successor")
    )
    return original_versions.unionByName(
        revised_versions, allowMissingColumns=True
    ).select(
        *FLIGHT_COLUMNS,
        "revision_id",
        col("received_at").alias("valid_from"),
        col("successor.received_at").alias("valid_to"),
        col("successor.withdraws").eqNullSafe(True).alias("withdrawn"),
    )


def get_flights_as_of(history: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Return a snapshot of the flights at ``as_of``, including revisions received at that time."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.filter(has_started & not_expired).select(
        *FLIGHT_COLUMNS, "revision_id"
    )


def run_flight_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of every flight with its validity interval."""
    history = flight_history(
        read_flights(spark, data_dir), read_revisions(spark, data_dir)
    )
    return save_table(
        history, f"{resolve_output_dir(spark, output_dir)}/flight_history"
    )
