"""Build several summary tables in one scan, and aggregate over either source or summary rows.

Each summary row pre-aggregates the source rows that share its keys. A query that filters and groups
only by those keys, and uses the aggregates below, returns the same result on either table.
"""

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping_id,
    try_divide,
    when,
)

from skytally.functions.rows import total_of
from skytally.operators.lineage import materialize

Keys = tuple[str, ...]

_ROW_COUNT_COLUMN = "_summarised_rows"


def build_summaries(
    df: DataFrame, groupings: Iterable[Keys], value_cols: Sequence[str]
) -> dict[Keys, DataFrame]:
    """Compute the row count and the sums and counts of ``value_cols`` for each grouping set."""
    groupings = list(dict.fromkeys(groupings))
    group_cols = list(dict.fromkeys(chain(*groupings)))
    aggregates = {_ROW_COUNT_COLUMN: count("*")}
    for name in value_cols:
        aggregates |= {f"_sum_{name}": F.sum(name), f"_count_{name}": count(name)}

    def get_grouping_id(keys: Keys) -> int:
        # Spark sets one bit per column excluded from the grouping set; the last column is bit 0.
        return sum(
            2**bit for bit, name in enumerate(reversed(group_cols)) if name not in keys
        )

    grouping_sets = {get_grouping_id(keys): keys for keys in groupings}
    aggregated_df = materialize(
        df.groupingSets(list(grouping_sets.values()), *group_cols).agg(
            grouping_id().alias("_grouping"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    return {
        keys: aggregated_df.filter(col("_grouping") == get_grouping_id(keys)).select(
            *keys, *aggregates
        )
        for keys in groupings
    }


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts source rows, optionally only those matching ``condition``."""
    if _ROW_COUNT_COLUMN in df.columns:
        return total_of(
            _ROW_COUNT_COLUMN
            if condition is None
            else when(condition, col(_ROW_COUNT_COLUMN))
        )
    return count("*") if condition is None else count_if(condition)


def value_count(df: DataFrame, column: str) -> Column:
    """Return an aggregate that counts the source rows where ``column`` is not null."""
    return (
        total_of(f"_count_{column}")
        if _ROW_COUNT_COLUMN in df.columns
        else count(column)
    )


def value_sum(df: DataFrame, column: str) -> Column:
    """Return an aggregate that sums ``column`` over the source rows; null if it has no values."""
    return F.sum(f"_sum_{column}" if _ROW_COUNT_COLUMN in df.columns else column)


def value_mean(df: DataFrame, column: str) -> Column:
    """Return an aggregate that averages ``column`` over the source rows; null if it has no values."""
    if _ROW_COUNT_COLUMN in df.columns:
        return try_divide(value_sum(df, column), value_count(df, column))
    return avg(column)
