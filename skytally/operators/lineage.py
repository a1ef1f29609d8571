"""Materialize DataFrames to shared storage so that results survive executor loss."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

from skytally.sources.workspace import scratch_folder, ensure_checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage. Use for aggregates that are read more than once."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    Use for large results, since each reader can prune columns, and for iterative self-joins:
    a table has an accurate size, whereas a checkpoint's size estimate would be squared in
    every iteration.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, "table") as path:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    materialize_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, *metrics: Column
) -> tuple:
    """Return ``materialize_fn(rows)`` followed by the ``metrics`` observed in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    aliased_metrics = (metric.alias(name) for metric, name in zip(metrics, names))
    materialized = materialize_fn(rows.observe(observation, *aliased_metrics))
    values = observation.get
    return materialized, *(values[name] for name in names)
