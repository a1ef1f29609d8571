"""Helpers for joining a large DataFrame with an aggregated one."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skytally.functions.rows import total_of
from skytally.operators.lineage import materialize, observe_metrics

BROADCAST_BYTES_KEY = "spark.skytally.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# These Bloom filter parameters give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_WORD_ROW_BYTES = 24
# At this load, the false positive rate rises to about 1 in 6.
_SATURATED_KEYS_PER_WORD = 16

# Splits a DataFrame on the named boolean column and drops it. Returns (true rows, other rows).
Split = Callable[[DataFrame, str], tuple[DataFrame, DataFrame]]


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Return the size of a value: its fixed 8-byte slot plus any variable-length data."""
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        variable_bytes = sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    elif isinstance(data_type, ArrayType):
        variable_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        variable_bytes = octet_length(value) + slot_bytes
    elif isinstance(data_type, MapType):
        raise TypeError("cannot measure a map column")
    else:
        return slot_bytes
    return slot_bytes + coalesce(variable_bytes, lit(0))


def size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression for the size of ``rows`` in Spark's row format."""
    field_sizes = (
        _value_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return total_of(sum(field_sizes, lit(8)))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= _get_broadcast_threshold(spark)


def apply_join_hint(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the threshold, else a sort-merge join.

    A sort-merge join can spill to disk, and adaptive query execution splits its skewed partitions.
    """
    return rows.hint(
        "broadcast" if can_broadcast(rows.sparkSession, size_bytes) else "merge"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the right side of a join and choose the join strategy from its actual size.

    Spark cannot tell that an aggregate of a large table is small until it has started shuffling
    the other side too. Measuring first avoids that shuffle and any skew it would cause.
    """
    return apply_join_hint(*observe_metrics(materialize, df, size_in_bytes(df)))


def _split_by_flag(rows: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    return rows.filter(col(flag)).drop(flag), rows.filter(~col(flag)).drop(flag)


def split_by_candidate_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    key_count: int | None = None,
    split: Split = _split_by_flag,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches for ``keys_df`` and definite non-matches.

    Matches on the columns of ``keys_df`` without shuffling ``rows``; only the candidates need an
    exact join. The keys are counted, unless ``key_count`` is given, and broadcast as a Bloom
    filter: a table of 64-bit words capped at the broadcast threshold. Too many keys for that size
    increase the false positive rate.

    Each output rescans ``rows``, unless ``split`` materializes both in one pass. That is only
    worthwhile with few candidates, so ``split`` is ignored when the filter is saturated.
    """
    max_words = _get_broadcast_threshold(rows.sparkSession) // _WORD_ROW_BYTES
    if max_words < 1:
        return rows, rows.filter(lit(False))
    key_count = keys_df.count() if key_count is None else key_count
    num_words = min(key_count // _KEYS_PER_WORD + 1, max_words)
    # Cast both sides to a common schema, since equal values of different types can hash differently.
    common_schema = rows.select(*keys_df.columns).union(keys_df).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = pmod(shiftright("_code", 6 * _BITS_PER_KEY), lit(num_words))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(_code, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))

    bloom = keys_df.select(key_hash.alias("_code")).groupBy(word_index.alias("_word"))
    bloom = materialize(bloom.agg(bit_or(mask).alias("_bits")))
    probed = rows.withColumn("_code", key_hash).join(
        broadcast(bloom), word_index == col("_word"), "left"
    )
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    flagged = probed.withColumn("_passes", is_candidate).drop("_code", "_word", "_bits")
    is_saturated = key_count > num_words * _SATURATED_KEYS_PER_WORD
    return (_split_by_flag if is_saturated else split)(flagged, "_passes")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left-sided join types."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def split_by_frequency(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose non-null key occurs at most ``limit`` times, and the rest.

    Only per-key counts are shuffled to find the hot keys. There are usually few of them, so
    expensive skew handling can be limited to their rows.
    """
    hot_keys = rows.groupBy(*keys).count().filter(col("count") > limit).select(*keys)
    hot_keys, size_bytes = observe_metrics(
        materialize, hot_keys, size_in_bytes(hot_keys)
    )
    if size_bytes == 0:
        return rows, rows.filter(lit(False))
    hot_keys = apply_join_hint(hot_keys, size_bytes)
    join_keys = list(keys)
    return rows.join(hot_keys, join_keys, "left_anti"), rows.join(
        hot_keys, join_keys, "left_semi"
    )
