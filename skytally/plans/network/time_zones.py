"""Infer airport time zone offsets using only flight schedules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct

from skytally.functions.clocks import MINUTES_PER_DAY, minute_of_day
from skytally.functions.status import has_distinct_airports
from skytally.operators.graphs.offsets import resolve_offsets
from skytally.operators.lineage import materialize
from skytally.sources.tables import read_flights

_HALF_DAY_MINUTES = MINUTES_PER_DAY // 2


def infer_airport_clock_offsets(flights: DataFrame, home: str = "JFK") -> DataFrame:
    """Return each airport's time zone offset in minutes ahead of ``home``.

    The difference between a flight's scheduled local times, minus its duration, implies an offset
    between its airports. These constraints are applied in descending order of flight count,
    skipping offsets that are already determined. ``conflicts`` counts an airport's ``flights``
    that contradict the result. ``offset_minutes`` and ``conflicts`` are null for airports not
    connected to ``home``.
    """
    local_time_diff = minute_of_day("CRSArrTime") - minute_of_day("CRSDepTime")
    raw_shift = local_time_diff.cast("long") - col("CRSElapsedTime")
    shift = (
        pmod(raw_shift + _HALF_DAY_MINUTES, lit(MINUTES_PER_DAY)) - _HALF_DAY_MINUTES
    )
    constraints = materialize(
        flights.filter(
            has_distinct_airports()
            & local_time_diff.isNotNull()
            & (col("CRSElapsedTime") > 0)
        )
        .withColumns({"source": col("Origin"), "target": col("Dest"), "shift": shift})
        .groupBy("source", "target", "shift")
        .count()
    )
    rank = struct(-col("count"), "source", "target", "shift")
    components = resolve_offsets(constraints.withColumn("rank", rank))
    home_offset = components.filter(col("node") == home).select(
        "leader", col("offset").alias("zero")
    )
    offsets = components.join(home_offset, "leader", "left").select(
        "node", expr("int(offset - zero)")
    )

    is_conflict = pmod(expr("there - here - shift"), lit(MINUTES_PER_DAY)) != 0
    endpoints = expr(
        "stack(2, source, here, target, there) AS (airport, offset_minutes)"
    )
    return (
        constraints.join(offsets.toDF("source", "here"), "source")
        .join(offsets.toDF("target", "there"), "target")
        .select(
            endpoints,
            "count",
            (col("count") * is_conflict.cast("int")).alias("contradicted"),
        )
        .groupBy("airport", "offset_minutes")
        .agg(F.sum("count").alias("flights"), F.sum("contradicted").alias("conflicts"))
    )


def run_airport_clock_offsets(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Infer each airport's time zone offset, relative to JFK by default."""
    return infer_airport_clock_offsets(read_flights(spark, data_dir), **options)
