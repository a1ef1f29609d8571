"""Deterministic stratified sampling with an exact sample size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from skytally.functions.rows import null_bitmask, total_of
from skytally.operators.joins import broadcast_if_small, join_null_safe
from skytally.operators.lineage import materialize, observe_metrics

# Two 64-bit hashes of a row's contents; a single hash would collide across billions of rows.
_FINGERPRINT_COLUMNS = ["_hash_1", "_hash_2"]
_COPIES_PER_CHUNK = 100_000
_NUM_BUCKETS = 4096


def sample_per_group(
    df: DataFrame, key: str, one_in: int, seed: int, margin: float = 6.0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of the ``n`` rows in each group, without replacement.

    Each row gets a score (``_ticket``) by hashing the seed, its contents and its index among its
    duplicates, and the lowest scores in each group are selected. The sample is therefore
    independent of input order and partitioning, and stable across task retries.

    Scores are pre-filtered by a threshold (``_bar``), so only candidate rows are shuffled in full.
    The threshold allows for ``margin`` standard deviations and is raised if a group misses its quota.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # xxhash64 skips nulls, so include a bitmask of their positions.
    hash_inputs = [*df.columns, null_bitmask(df.columns)]
    hashed_df = df.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in _FINGERPRINT_COLUMNS}
    )
    quota = expr(f"(count(*) + {one_in - 1}) div {one_in}")
    group_sizes = df.groupBy(key).agg(count("*").alias("_size"), quota.alias("_quota"))
    group_sizes, target_count = observe_metrics(
        materialize, group_sizes, total_of("_quota")
    )

    while True:
        expected_candidates = col("_quota") + margin * (sqrt("_quota") + margin)
        thresholds = broadcast_if_small(
            group_sizes.withColumn("_bar", expected_candidates / col("_size"))
        )
        candidates, scores = _select_sample_candidates(hashed_df, key, thresholds, seed)
        sampled, sampled_count = observe_metrics(
            materialize, _select_lowest_hashes(scores, key), count("*")
        )
        if sampled_count == target_count:
            return sampled.join(candidates, _FINGERPRINT_COLUMNS).select(*df.columns)
        margin = 2 * margin + 1


def _ticket(seed: int, copy_index: Column) -> Column:
    """Return a deterministic sampling score, uniformly distributed in [0, 1)."""
    seeded_hash = xxhash64(lit(seed), *_FINGERPRINT_COLUMNS, copy_index.cast("long"))
    return shiftrightunsigned(seeded_hash, 11) / 2**53


def _select_sample_candidates(
    hashed_df: DataFrame, key: str, thresholds: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows with a score below their group's threshold, and those scores."""

    def filter_by_threshold(df: DataFrame, copy_index: Column) -> DataFrame:
        score = _ticket(seed, copy_index).alias("_ticket")
        return df.select(key, *_FINGERPRINT_COLUMNS, "_quota", "_bar", score).filter(
            "_ticket < _bar"
        )

    duplicates = join_null_safe(_explode_duplicates(hashed_df, key), thresholds, [key])
    duplicates = materialize(filter_by_threshold(duplicates, col("_copy")))
    duplicate_fingerprints = (
        duplicates.select(*_FINGERPRINT_COLUMNS)
        .distinct()
        .withColumn("_by_a_copy", lit(True))
    )
    candidates = materialize(
        join_null_safe(hashed_df, thresholds, [key])
        .join(broadcast_if_small(duplicate_fingerprints), _FINGERPRINT_COLUMNS, "left")
        .filter(col("_by_a_copy") | (_ticket(seed, lit(0)) < col("_bar")))
        .distinct()
    )
    return candidates, filter_by_threshold(candidates, lit(0)).unionByName(duplicates)


def _explode_duplicates(hashed_df: DataFrame, key: str) -> DataFrame:
    """Generate one row per occurrence after the first, indexed from 1 and chunked across tasks."""
    last_index = col("_copies") - 1
    start_index = col("_start")
    chunk = sequence(
        start_index, least(start_index + (_COPIES_PER_CHUNK - 1), last_index)
    )
    num_partitions = hashed_df.sparkSession.sparkContext.defaultParallelism
    return (
        hashed_df.groupBy(key, *_FINGERPRINT_COLUMNS)
        .agg(count("*").alias("_copies"))
        .filter(last_index > 0)
        .withColumn(
            "_start", explode(sequence(lit(1), last_index, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(num_partitions, *_FINGERPRINT_COLUMNS, "_start")
        .withColumn("_copy", explode(chunk))
    )


def _select_lowest_hashes(scores: DataFrame, key: str) -> DataFrame:
    """Return the fingerprints of the lowest-scoring rows in each group, up to its quota.

    A score's rank is its rank within a narrow bucket plus the row count of all lower buckets.
    """
    scores = scores.withColumn(
        "_bucket", floor(col("_ticket") / col("_bar") * _NUM_BUCKETS)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("_bucket")
    ) - col("count")
    offsets = (
        scores.groupBy(key, "_bucket")
        .count()
        .select(key, "_bucket", preceding_count.alias("_below"))
    )
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(
        "_ticket", *_FINGERPRINT_COLUMNS
    )
    return (
        join_null_safe(scores, offsets, [key, "_bucket"])
        .withColumn("_place", col("_below") + row_number().over(bucket_window))
        .filter(col("_place") <= col("_quota"))
        .select(*_FINGERPRINT_COLUMNS)
    )
