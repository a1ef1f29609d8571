"""Window calculations that keep partitions small even when keys are skewed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    row_number,
    sequence,
    xxhash64,
)

# With N windows per block, about 1 in N rows is replicated to a second block.
_WINDOWS_PER_BLOCK = 16


def build_hashed_window(*keys: Column | str, hashed: str | None = None) -> WindowSpec:
    """Build an equivalent of ``Window.partitionBy(*keys)`` optimized for many small partitions.

    Spark stores only the first sort column alongside its row pointers. Using a hash of all keys
    as that sort prefix resolves most comparisons without fetching the rows. ``hashed`` names a
    column with the precomputed hash.
    """
    return Window.partitionBy(hashed or xxhash64(*keys), *keys)


def sort_for_window(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> tuple[DataFrame, WindowSpec]:
    """Sort ``df`` within partitions and return it with a matching window spec.

    All rows of a key must already be in one partition. Pre-sorting lets Spark skip its own window
    sort, which would also hold the precomputed arguments of every window function.
    """
    df = df.withColumn("_hash", xxhash64(*keys)).sortWithinPartitions(
        "_hash", *keys, order_by
    )
    return df, build_hashed_window(*keys, hashed="_hash").orderBy(order_by)


class SlidingSum(NamedTuple):
    """A sum of ``column`` over the range frame ``first`` to ``last``, relative to the current row."""

    column: str
    first: int
    last: int


def with_sliding_sums(
    totals: DataFrame, keys: Sequence[str], position: Column, **sum_specs: SlidingSum
) -> DataFrame:
    """Add sliding sum columns to ``totals``, which has one row per key and integer ``position``.

    Positions are bucketed into blocks, and rows near a boundary are replicated to the adjacent
    block, so even a single key is distributed across many tasks.
    """
    if any(spec.first > spec.last for spec in sum_specs.values()):
        raise ValueError("a window must not end before it starts")
    lookback = max(0, *(-spec.first for spec in sum_specs.values()))
    lookahead = max(0, *(spec.last for spec in sum_specs.values()))
    block_width = _WINDOWS_PER_BLOCK * (lookback + 1 + lookahead)

    def get_block_id(offset: int) -> Column:
        return floor((col("_position") + offset) / block_width)

    block_window = build_hashed_window(*keys, "_block").orderBy("_position")
    sum_exprs = {
        name: F.sum(column).over(block_window.rangeBetween(first, last))
        for name, (column, first, last) in sum_specs.items()
    }
    return (
        totals.withColumn("_position", position.cast("long"))
        .withColumn(
            "_block",
            explode(sequence(get_block_id(-lookahead), get_block_id(lookback))),
        )
        .withColumns(sum_exprs)
        .filter(col("_block") == get_block_id(0))
        .drop("_position", "_block")
    )


def consecutive_run_id(keys: Sequence[str], position: Column) -> Column:
    """Return an ID for each run of consecutive positions within a key (gaps and islands).

    Intended for one row per key and day or month, which keeps window partitions small.
    """
    return position - row_number().over(Window.partitionBy(*keys).orderBy(position))


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``rank`` of each distinct value per key: 1 plus the count of rows with a larger one.

    The window runs over one row per distinct value, so ties add no cost.
    """
    descending_window = Window.partitionBy(*keys).orderBy(desc(value_col))
    rank = F.sum("count").over(descending_window) - col("count") + 1
    return (
        df.groupBy(*keys, value_col)
        .count()
        .select(*keys, value_col, rank.alias("rank"))
    )
