"""Count pairs of events within a time range without a self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, floor, lit, pmod, when

from skytally.functions.rows import sums
from skytally.operators.partitions import estimate_partition_count
from skytally.operators.windows import sort_for_window

TASK_BYTES_SETTING = "spark.skytally.pairTaskBytes"
# Kept small because events take many times more space in a sort than in a compressed file.
DEFAULT_TASK_BYTES = 3 << 20


def count_pairs(events: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """Count, per key, the pairs in which a closing event follows an opening event within ``span``.

    ``events`` has the columns ``is_opener``, ``planned`` and ``actual``; times are integers.
    ``pairs`` counts those whose closer is planned 0 to ``span`` after the opener, and
    ``in_order`` the subset whose closer also has an actual time no earlier than the opener's.
    A null ``actual`` is never in order. Keys with no pairs are omitted.

    Time is bucketed into blocks of ``span + 1``. An opener matches the closers in its own block,
    except those at a smaller offset. It is also replicated to the next block, where it matches
    only those at a smaller offset. Each count is a running sum over one block of pre-aggregated
    events, so the cost is a few sorts regardless of the number of pairs.
    The partition count scales with the input file size to keep the data per task roughly constant.
    """
    if span < 0:
        raise ValueError("the span must not be negative")
    block_width = span + 1
    is_opener = col("is_opener")
    is_replica = col("blocks_ahead") == 1
    event_counts = (
        events.groupBy(*keys, "planned", "actual")
        .agg(
            count_if(is_opener).alias("openers"), count_if(~is_opener).alias("closers")
        )
        .withColumn(
            "blocks_ahead", expr("explode(if(openers > 0, array(0, 1), array(0)))")
        )
        .select(
            *keys,
            (floor(col("planned") / block_width) + col("blocks_ahead")).alias("block"),
            pmod("planned", lit(block_width)).cast("int").alias("offset"),
            "actual",
            "openers",
            when(is_replica, 0).otherwise(col("closers")).alias("closers"),
            "blocks_ahead",
        )
    )
    block_keys = [*keys, "block"]
    task_bytes = int(
        events.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    event_counts = event_counts.repartition(
        estimate_partition_count(events, task_bytes), *block_keys
    )
    closer_counts = _with_closer_counts(event_counts, block_keys, block_width)

    def count_matches(total_col: str, below_col: str) -> Column:
        matching_closers = when(is_replica, col(below_col)).otherwise(
            col(total_col) - col(below_col)
        )
        return col("openers") * matching_closers

    in_order = when(col("actual").isNull(), 0).otherwise(
        count_matches("later", "later_and_below")
    )
    return (
        closer_counts.select(
            *keys,
            count_matches("all", "below").alias("pairs"),
            in_order.alias("in_order"),
        )
        .groupBy(*keys)
        .agg(*sums("pairs", "in_order"))
        .filter(col("pairs") > 0)
    )


def _with_closer_counts(
    df: DataFrame, block_keys: list[str], block_width: int
) -> DataFrame:
    """Add closer counts within each row's block: ``all``, ``below``, ``later``, ``later_and_below``.

    Offsets are compared by their first differing digit. Each digit therefore needs one sort by
    ``actual``, within the rows that share the preceding digits. The leading digit is processed
    last and its window covers the whole block, so its ``all`` and ``later`` are the final values.
    """
    df = df.withColumns({"below": lit(0), "later_and_below": lit(0)})
    for prefix_length in reversed(range(len(str(block_width - 1)))):
        df = df.withColumn("digit", col("offset") % 10)
        df = df.withColumn("offset", expr("offset div 10"))
        partition_keys = [*block_keys, "offset"] if prefix_length else block_keys
        df, latest_first = sort_for_window(df, partition_keys, desc("actual"))
        df = _with_running_counts(_with_window_counts(df, latest_first), latest_first)
    return df


def _with_window_counts(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Count ``all`` closers in the window partition and add those with a smaller digit to ``below``."""
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "all": F.sum("closers").over(full_frame),
            "below": col("below") + _count_smaller_digit_closers(full_frame),
        }
    )


def _with_running_counts(df: DataFrame, latest_first: WindowSpec) -> DataFrame:
    """Update ``later`` and ``later_and_below`` with the closers at or after the row's actual time."""
    return df.withColumns(
        {
            "later": F.sum("closers").over(latest_first),
            "later_and_below": col("later_and_below")
            + _count_smaller_digit_closers(latest_first),
        }
    )


def _count_smaller_digit_closers(window: WindowSpec) -> Column:
    """Count the closers in ``window`` with a smaller ``digit``, using one sum per digit value."""
    digit = col("digit")
    count_expr = when(digit == 0, 0)
    for value in range(1, 10):
        closers_below = when(digit < value, col("closers")).otherwise(0)
        count_expr = count_expr.when(digit == value, F.sum(closers_below).over(window))
    return count_expr
