"""Exact percentiles of integer columns, computed from a histogram.

Minutes and miles have only a few thousand distinct values. Pre-aggregating by value reduces the
input to that cardinality before the shuffle, so a percentile never buffers all rows of a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from skytally.operators.summaries import row_count

FREQUENCY = "frequency"


def build_histogram(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its ``frequency``."""
    return df.groupBy(*columns).agg(row_count(df).alias(FREQUENCY))


def histogram_percentile(
    value: Column | str, fraction: float | Sequence[float]
) -> Column:
    """Return a histogram aggregate for the interpolated value at rank ``fraction * (n - 1)``.

    Nulls are ignored. A sequence of fractions produces an array.
    """
    return percentile(value, fraction, col(FREQUENCY))


def histogram_median(value: Column | str) -> Column:
    return histogram_percentile(value, 0.5)


def histogram_count_if(condition: Column) -> Column:
    """Return a histogram aggregate that counts the source rows matching ``condition``."""
    return F.sum(when(condition, col(FREQUENCY)).otherwise(0))
