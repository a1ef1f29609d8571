"""Skew-resistant calculations over the ordered rows of each key.

A standard window sends all rows of a key to one task. Here the rows are globally sorted and
indexed, which range-partitions a hot key by its other columns. Windows then run over blocks of
consecutive indices, and only boundary values are passed between blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
)

from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table

BLOCK_SETTING = "spark.skytally.windowBlockRows"
DEFAULT_BLOCK_ROWS = 4096

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def block_rows(df: DataFrame) -> int:
    """Return the number of rows per block. This affects performance only, never the result."""
    return max(2, int(df.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_ROWS))))


def with_row_index(df: DataFrame) -> DataFrame:
    """Add a zero-based row index, ``place``, ordered by all columns with nulls last.

    Range partitioning cannot split identical rows, so deduplicate the input first.
    """
    sorted_df = df.orderBy(*map(asc_nulls_last, df.columns))
    # Materialize immediately, since recomputing the sort would sample different range boundaries.
    indexed_df = as_table(sorted_df.withColumn("place", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_task", shiftright("place", _ROW_BITS))
    preceding_count = F.sum("rows").over(Window.orderBy("_task")) - col("rows")
    offsets = (
        indexed_df.groupBy("_task")
        .agg(count("*").alias("rows"), F.min("place").alias("first"))
        .select("_task", (preceding_count - col("first")).alias("_shift"))
    )
    row_index = (col("place") + col("_shift")).alias("place")
    return indexed_df.join(broadcast_if_small(offsets), "_task").select(
        *df.columns, row_index
    )


def with_previous_values(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the ``value_cols`` of the preceding row with the same ``keys``.

    Expects distinct rows with non-null keys. Rows are ordered by the keys and then by the other
    columns, and the result includes the index from :func:`with_row_index`.
    """
    block_size = block_rows(df)
    row_index = col("place")
    row_block = expr(f"place div {block_size}")
    next_row_block = expr(f"(place + 1) div {block_size}")
    block_window = Window.partitionBy("_block").orderBy(row_index)
    same_key = lag(struct(*keys)).over(block_window) == struct(*keys)
    return (
        with_row_index(
            df.select(*keys, *(name for name in df.columns if name not in keys))
        )
        # Replicate each block's last row to the next block so that lag works across the boundary.
        .withColumn("_block", explode(sequence(row_block, next_row_block)))
        .withColumn(
            "previous", when(same_key, lag(struct(*value_cols)).over(block_window))
        )
        .filter(col("_block") == row_block)
        .drop("_block")
    )


def accumulate_with_carry(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute ``result[i] = value[i] + carry[i] * result[i - 1]`` for each of ``value_cols``.

    ``i`` is the ``place`` column. ``carry`` must be 0 where row ``i - 1`` is missing or has
    different ``keys``. The input is scanned more than once.
    """
    (max_length,) = df.groupBy(*keys).count().agg(F.max("count")).first()
    return _solve_recurrence_by_block(df, value_cols, max_length or 0, block_rows(df))


def _solve_recurrence_by_block(
    df: DataFrame, value_cols: Sequence[str], max_length: int, block_size: int
) -> DataFrame:
    """Solve chains of up to ``max_length`` rows within each block, then recursively across blocks."""
    if max_length <= 1:
        return df.drop("carry")
    block_id = expr(f"place div {block_size}")
    block_window = Window.partitionBy("_block").orderBy("place")
    partial_df = _solve_recurrence_in_windows(
        df.withColumn("_block", block_id),
        block_window,
        value_cols,
        min(max_length, block_size),
    )
    partial_df = as_table(partial_df)

    block_ends = partial_df.filter(col("place") % block_size == block_size - 1)
    block_ends = block_ends.select(block_id.alias("place"), "carry", *value_cols)
    solved_ends = _solve_recurrence_by_block(
        block_ends, value_cols, -(-max_length // block_size), block_size
    )
    carry_in = solved_ends.select(
        (col("place") + 1).alias("_block"), struct(*value_cols).alias("_in")
    )
    updates = {
        name: col(name) + col("carry") * coalesce(col("_in")[name], lit(0))
        for name in value_cols
    }
    joined_df = partial_df.join(broadcast_if_small(carry_in), "_block", "left")
    return joined_df.withColumns(updates).drop("carry", "_block", "_in")


def _solve_recurrence_in_windows(
    df: DataFrame, window: WindowSpec, value_cols: Sequence[str], max_length: int
) -> DataFrame:
    """Solve the recurrence in windows of up to ``max_length`` rows, doubling the lag at each step.

    In the result, ``carry`` is the multiplier for the value preceding the window.
    """
    offset, carry = 1, col("carry")
    while offset < max_length:
        updates = {
            name: col(name) + carry * lag(name, offset, 0).over(window)
            for name in value_cols
        }
        df = df.withColumns(
            {**updates, "carry": carry * lag(carry, offset, 1).over(window)}
        )
        offset *= 2
    return df
