"""Apply the revision feed of updates, inserts and deletes.

Only the latest revision of each flight is applied, ordered by ``received_at`` with ties broken
by the highest ``revision_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import StructType

from skytally.functions.rows import total_of
from skytally.functions.status import has_complete_key, is_delete
from skytally.operators.joins import split_by_candidate_keys
from skytally.operators.lineage import as_table, observe_metrics
from skytally.schemas import (
    FLIGHT_KEY,
    FLIGHT_VALUE_COLUMNS,
    MONTH_COLUMNS,
    REVISIONS_SCHEMA,
)
from skytally.sources.flight_table import open_flight_table
from skytally.sources.parquet_table import ParquetTable, save_table
from skytally.sources.tables import create_empty_df, read_flights, read_revisions
from skytally.sources.workspace import resolve_output_dir

REVISION_ORDER_COLUMNS = ("received_at", "revision_id")


def latest_revision_agg(*columns: str) -> Column:
    """Aggregate to a struct of the latest revision's ``REVISION_ORDER_COLUMNS`` and ``columns``."""
    return F.max(struct(*REVISION_ORDER_COLUMNS, *columns))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each flight, excluding revisions with an incomplete key."""
    return (
        revisions.filter(has_complete_key())
        .groupBy(*FLIGHT_KEY)
        .agg(latest_revision_agg("change_type", *FLIGHT_VALUE_COLUMNS).alias("last"))
        .select(*FLIGHT_KEY, "last.*")
    )


def _split_unchanged_and_revised(
    flights: DataFrame, latest: DataFrame, **split_options
) -> tuple[DataFrame, DataFrame]:
    """Split the result of :func:`apply_revisions` into rows that skip the shuffle and the rest."""
    keys = latest.select(*FLIGHT_KEY)
    candidates, unchanged = split_by_candidate_keys(flights, keys, **split_options)
    false_positives = candidates.join(keys.hint("merge"), list(FLIGHT_KEY), "left_anti")
    upserts = latest.filter(~is_delete()).select(*flights.columns)
    return unchanged, upserts.unionByName(false_positives)


def apply_revisions(flights: DataFrame, latest: DataFrame) -> DataFrame:
    """Return ``flights`` with all rows of each revised flight deleted or replaced by its revision.

    ``latest`` comes from :func:`get_latest_revisions` and is read more than once. The result has
    the columns of ``flights``. Only revised rows and a few false positives are shuffled.
    """
    unchanged, revised = _split_unchanged_and_revised(flights, latest)
    return unchanged.unionByName(revised)


def applied_revisions(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Open the table that tracks the latest applied revision per flight, including deletes."""
    schema = StructType(
        [REVISIONS_SCHEMA[name] for name in (*FLIGHT_KEY, *REVISION_ORDER_COLUMNS)]
    )
    return ParquetTable(spark, f"{output_dir}/applied_revisions", schema, MONTH_COLUMNS)


def _filter_newer_revisions(latest: DataFrame, applied: DataFrame) -> DataFrame:
    current_versions = applied.select(
        *FLIGHT_KEY, struct(*REVISION_ORDER_COLUMNS).alias("in_force")
    )
    return (
        latest.join(current_versions, list(FLIGHT_KEY), "left")
        .filter(
            col("in_force").isNull()
            | (struct(*REVISION_ORDER_COLUMNS) > col("in_force"))
        )
        .drop("in_force")
    )


def _rewrite_month_partitions(
    table: ParquetTable, latest: DataFrame, revision_count: int
) -> None:
    """Apply the revisions in ``latest`` in a single pass over the affected month partitions."""
    with table.replacing_beside(latest) as staging:

        def write_unchanged(
            flights: DataFrame, flag_column: str
        ) -> tuple[DataFrame, DataFrame]:
            candidates = table.begin_with_unflagged(staging, flights, flag_column)
            return candidates, create_empty_df(table.spark, table.schema)

        unwritten, revised = _split_unchanged_and_revised(
            table.read_beside(latest),
            latest,
            key_count=revision_count,
            split=write_unchanged,
        )
        table.add_to(staging, unwritten.unionByName(table.clustered(revised)))


def merge_flight_revisions(
    table: ParquetTable, revisions: DataFrame, output_dir: str
) -> DataFrame:
    """Merge revisions into the working flight table and return the updated table.

    Only month partitions with a new revision are rewritten, and only their revised rows and a few
    false positives are shuffled. The ``applied_revisions`` table in ``output_dir`` tracks each
    flight's current revision, so a stale revision in a later merge cannot overwrite it or restore
    a deleted flight. It is updated last, so an interrupted merge is safe to retry. Revisions with
    an incomplete key are quarantined in ``incomplete_revisions``. If the flight table has a
    ``revision_id`` column, it identifies the revision that wrote each row.
    """
    save_table(
        revisions.filter(~has_complete_key()), f"{output_dir}/incomplete_revisions"
    )

    applied = applied_revisions(table.spark, output_dir)
    latest = get_latest_revisions(revisions)
    newer = _filter_newer_revisions(latest, applied.read_beside(revisions))
    latest, revision_count = observe_metrics(as_table, newer, count("*"))
    if revision_count:
        _rewrite_month_partitions(table, latest, revision_count)
        applied.upsert(latest.select(*FLIGHT_KEY, *REVISION_ORDER_COLUMNS), FLIGHT_KEY)
    return table.read()


def preview_revisions(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Summarize a dry run of the merge by carrier and ``effect``.

    The effect is ``added``, ``changed``, ``confirmed`` (unchanged), ``withdrawn`` or ``not_found``
    (an unmatched delete). ``stored_rows`` counts the rows that the merge would delete or replace.
    """
    latest = as_table(get_latest_revisions(revisions))
    key = list(FLIGHT_KEY)
    values = struct(*FLIGHT_VALUE_COLUMNS)
    candidates, _ = split_by_candidate_keys(flights, latest.select(key))
    report_count = count("*").alias("reports")
    stored = candidates.groupBy(key).agg(report_count, F.min(values).alias("stored"))
    is_stored = col("reports").isNotNull()
    effect = (
        when(is_delete() & is_stored, "withdrawn")
        .when(is_delete(), "not_found")
        .when(~is_stored, "added")
        .when((col("reports") == 1) & (col("stored") == values), "confirmed")
        .otherwise("changed")
    )
    return (
        latest.join(stored, key, "left")
        .groupBy("UniqueCarrier", effect.alias("effect"))
        .agg(count("*").alias("flights"), total_of("reports").alias("stored_rows"))
    )


def run_preview_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many flights the revision feed would insert, update and delete."""
    return preview_revisions(
        read_flights(spark, data_dir), read_revisions(spark, data_dir)
    )


def run_merge_flight_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revision feed into a working copy of the flight table."""
    output_dir = resolve_output_dir(spark, output_dir)
    unrevised = read_flights(spark, data_dir).withColumn(
        "revision_id", lit(None).cast("long")
    )
    table = open_flight_table(output_dir, unrevised)
    return merge_flight_revisions(table, read_revisions(spark, data_dir), output_dir)
