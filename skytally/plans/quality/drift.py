"""Detect distribution drift and missing values in otherwise well-formed incoming batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from skytally.functions.rows import total_of
from skytally.functions.status import all_not_null
from skytally.operators.lineage import materialize
from skytally.schemas import MONTH_COLUMNS
from skytally.sources.csv_files import FLIGHT_CSV
from skytally.sources.tables import read_flights, read_table

MEASURES = ("DepDelay", "ArrDelay", "TaxiIn", "TaxiOut", "AirTime", "Distance")

_GROUP_KEYS = ("UniqueCarrier", *MONTH_COLUMNS, "measure")


def _build_histograms(flights: DataFrame) -> DataFrame:
    """Count each ``value``, including null, per carrier, month and ``measure``."""
    return (
        flights.filter(
            all_not_null("UniqueCarrier", "Year") & col("Month").between(1, 12)
        )
        .unpivot(["UniqueCarrier", *MONTH_COLUMNS], list(MEASURES), "measure", "value")
        .groupBy(*_GROUP_KEYS, "value")
        .count()
    )


def compute_delivery_drift(incoming: DataFrame, historical: DataFrame) -> DataFrame:
    """Compare each carrier's incoming monthly data with the same month in earlier years.

    Counts null and non-null values per measure on both sides. ``drift`` is the exact
    Kolmogorov-Smirnov distance, from 0 to 1, or null if either side has no non-null values.
    Both inputs are aggregated into histograms before they are combined.
    """
    incoming_counts = materialize(_build_histograms(incoming))
    baseline_counts = (
        _build_histograms(historical)
        .withColumnsRenamed({"Year": "earlier", "count": "baseline"})
        .join(
            incoming_counts.select(*_GROUP_KEYS).distinct(),
            ["UniqueCarrier", "Month", "measure"],
        )
        .filter(col("earlier") < col("Year"))
    )
    window = Window.partitionBy(*_GROUP_KEYS)
    has_value = all_not_null("value")

    def empirical_cdf(count_col: str) -> Column:
        value_count = F.sum(when(has_value, coalesce(count_col, lit(0))))
        return try_divide(
            value_count.over(window.orderBy("value")), value_count.over(window)
        )

    def count_exprs(count_col: str, prefix: str) -> list[Column]:
        conditions = {"observations": has_value, "missing": ~has_value}
        return [
            total_of(when(conditions[name], col(count_col))).alias(prefix + name)
            for name in conditions
        ]

    return (
        incoming_counts.unionByName(baseline_counts, allowMissingColumns=True)
        .withColumn("gap", F.abs(empirical_cdf("count") - empirical_cdf("baseline")))
        .groupBy(*_GROUP_KEYS)
        .agg(
            *count_exprs("count", ""),
            *count_exprs("baseline", "baseline_"),
            F.max("gap").alias("drift")
        )
    )


def run_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each carrier's incoming data against the same months in earlier years."""
    incoming = FLIGHT_CSV.parse(read_table(spark, data_dir, "airtraffic_csv"))
    return compute_delivery_drift(incoming, read_flights(spark, data_dir))
