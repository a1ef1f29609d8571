"""Approximate aggregations using fixed-size sketches that are built per task and merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from skytally.functions.dates import has_valid_month
from skytally.functions.rows import sums
from skytally.functions.status import has_tail_number, all_not_null
from skytally.operators.lineage import materialize, observe_metrics
from skytally.schemas import MONTH_COLUMNS, ROUTE_COLUMNS
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights
from skytally.sources.workspace import resolve_output_dir

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2 ** 14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_BITS = 14


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate DepDelay ``PERCENTILES`` per origin and year, with rank error <= ``1 / accuracy``."""
    return (
        flights.filter(all_not_null("DepDelay"))
        .groupBy("Origin", "Year")
        .agg(
            count("*").alias("observations"),
            percentile_approx("DepDelay", list(PERCENTILES.values()), accuracy).alias(
                "found"
            ),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("found")
    )


def build_monthly_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count flights and build a HyperLogLog ``sketch`` of tail numbers per origin and month."""
    sketch = hll_sketch_agg("TailNum", SKETCH_BITS)
    return (
        flights.filter(all_not_null("Origin") & has_valid_month() & has_tail_number())
        .groupBy("Origin", *MONTH_COLUMNS)
        .agg(count("*").alias("flights"), sketch.alias("sketch"))
    )


def approx_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate each origin's distinct aircraft per month, per year and overall.

    Distinct counts are not additive, since an aircraft can appear in several months. Merging the
    sketches from :func:`build_monthly_aircraft_sketches` avoids rescanning the flights.
    """
    grouping_sets = [["Origin", "Year", "Month"], ["Origin", "Year"], ["Origin"]]
    level = (
        when(grouping("Year") == 1, "all")
        .when(grouping("Month") == 1, "year")
        .otherwise("month")
    )
    aircraft_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.groupingSets(grouping_sets, "Origin", *MONTH_COLUMNS)
        .agg(level.alias("level"), *sums("flights"), aircraft_count.alias("aircraft"))
        .select("level", "Origin", *MONTH_COLUMNS, "flights", "aircraft")
    )


def approx_busiest_routes(flights: DataFrame, one_in: int = 500) -> DataFrame:
    """Return routes with at least ``1 / one_in`` of the ``total`` flights with a non-null route.

    Route cardinality is bounded by the number of airport pairs, so exact counts take about as
    little space as a frequent-items sketch and have no estimation error.
    """
    counts = (
        flights.filter(all_not_null(*ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("flights"))
    )
    counts, total = observe_metrics(materialize, counts, F.sum("flights"))
    counts = counts.withColumn("total", lit(total).cast("long"))
    return counts.filter(col("flights") * one_in >= col("total"))


def run_approx_delay_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate departure delay percentiles per airport and year."""
    return approx_delay_percentiles(read_flights(spark, data_dir), **options)


def run_approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct aircraft per airport."""
    sketches = build_monthly_aircraft_sketches(read_flights(spark, data_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/aircraft_sketches"
    return approx_distinct_aircraft(save_table(sketches, path))


def run_approx_busiest_routes(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find the routes with at least 0.2% of all flights."""
    return approx_busiest_routes(read_flights(spark, data_dir), **options)
