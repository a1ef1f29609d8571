"""Exact sums and cross products of integer columns, for regression and correlation."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from skytally.functions.rows import total_of

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_LOW_BITS = 31


def compute_exact_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``count``, ``sums`` and cross ``products`` of 32-bit ``columns`` per group.

    ``products[i][j]`` is the sum of column ``i`` times column ``j``. Nothing is rounded, so
    constant columns can be detected exactly. Row-level decimal addition is slow, so each
    partition sums the high and low bits of the products as longs, which cannot overflow,
    and only these partial sums are added as decimals.
    """
    indices = range(len(columns))
    partial_aggs = [f"sum(`{name}`) AS sum_{i}" for i, name in enumerate(columns)]
    product_exprs = {}
    for i, j in combinations_with_replacement(indices, 2):
        term = f"bigint(`{columns[i]}`) * `{columns[j]}`"
        high, low = f"high_{i}_{j}", f"low_{i}_{j}"
        partial_aggs.append(f"sum(shiftright({term}, {_LOW_BITS})) AS {high}")
        partial_aggs.append(f"sum(({term}) & {2**_LOW_BITS - 1}) AS {low}")
        product_exprs[i, j] = product_exprs[j, i] = (
            f"sum({high}::{_EXACT_DECIMAL_TYPE} * {2**_LOW_BITS} + {low})"
        )

    def to_sql_array(items: Iterable[str]) -> str:
        return f"array({', '.join(items)})"

    return (
        df.withColumn("_task", spark_partition_id())
        .groupBy("_task", *by)
        .agg(F.count("*").alias("count"), *map(expr, partial_aggs))
        .groupBy(*by)
        .agg(
            total_of("count").alias("count"),
            expr(
                to_sql_array(f"sum(sum_{i}::{_EXACT_DECIMAL_TYPE})" for i in indices)
            ).alias("sums"),
            expr(
                to_sql_array(
                    to_sql_array(product_exprs[i, j] for j in indices) for i in indices
                )
            ).alias("products"),
        )
    )


def centred_product_sum(count: str, sum_x: str, sum_y: str, sum_xy: str) -> Column:
    """Compute the sum of ``(x - mean x) * (y - mean y)`` from exact sums.

    Both columns are first shifted by the integer part of their mean. This shift is exact, so
    large values with low variance lose no precision, and a constant column gives exactly 0.
    """
    remainder_x = f"({sum_x} % {count})"
    remainder_y = f"({sum_y} % {count})"
    shifted = f"{sum_xy} - ({sum_x} div {count}) * {sum_y} - ({sum_y} div {count}) * {remainder_x}"
    return expr(
        f"double({shifted}) - double({remainder_x}) * double({remainder_y}) / {count}"
    )
