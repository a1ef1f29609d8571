"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

Each task processes one shard and one block of queries, both of bounded size. A query searches the
shards in waves that grow sixteenfold, carrying its k-th best score forward as a threshold.
This lets later trees prune from the root and return only the few rows that can enter the top k.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skytally.llm.arrays import to_padded_matrix, list_values
from skytally.llm.kd_tree import NO_ID, NO_SCORE, build_tree, search
from skytally.operators.lineage import as_table, observe_metrics

SHARD_ROWS = 65_536
BLOCK_QUERIES = 8192
LEAF_SIZE = 256

_WAVE_GROWTH = 16
# Larger magnitudes are clamped and ranked by ``overflow``, a sortable encoding of the exact score.
_MAX_SCORE = (1 << 63) - 1
_OVERFLOW_BYTES = 24
_MATCHES_SCHEMA = "query_id long, vec_id long, score long, overflow binary"


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector is invalid.

    A vector is invalid if any component is null, is not finite, or overflows 64 bits when scaled.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    # Spark orders NaN above every number, so the upper bound also rejects it.
    in_range = forall(scaled, lambda x: (x >= -(2.0**63)) & (x < 2.0**63))
    return when(in_range, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product per query, excluding self-matches.

    Both inputs have a ``vec_id`` and an integer ``vector``, such as :func:`quantise` produces. The
    result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the
    smaller id. Scores of magnitude 2**63 or more are returned as null but still ranked exactly.

    Rows with a null id or vector are dropped. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if min(k, shard_rows, block_queries, leaf_size) < 1:
        raise ValueError("k and all sizes must be at least 1")
    spark = vectors.sparkSession
    vectors, vector_count = observe_metrics(
        as_table, _clean_vectors(vectors), count("*")
    )
    queries, query_count = observe_metrics(
        as_table, _clean_vectors(queries), count("*")
    )
    parallelism = min(spark.sparkContext.defaultParallelism, vector_count // leaf_size)
    num_shards = max(-(-vector_count // shard_rows), parallelism, 1)

    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("overflow"), "vec_id"
    )
    in_range = col("overflow").isNull()
    top_k = spark.createDataFrame([], f"{_MATCHES_SCHEMA}, rank int").limit(0)
    shards_searched = 0
    while shards_searched < num_shards:
        shard_offsets = range(
            shards_searched, min(num_shards, max(1, shards_searched * _WAVE_GROWTH))
        )
        num_blocks = max(
            1, -(-query_count * len(shard_offsets) // (num_shards * block_queries))
        )
        thresholds = top_k.filter((col("rank") == k) & in_range).select(
            col("query_id").alias("vec_id"), struct("score", "vec_id").alias("mark")
        )
        queries_with_thresholds = queries.join(thresholds, "vec_id", "left")
        candidates = _search_wave(
            vectors,
            queries_with_thresholds,
            shard_offsets,
            num_shards,
            num_blocks,
            k,
            leaf_size,
        )
        ranked = (
            top_k.drop("rank")
            .union(candidates)
            .withColumn("rank", row_number().over(rank_window))
        )
        top_k = as_table(ranked.filter(col("rank") <= k))
        shards_searched = shard_offsets.stop
    return top_k.select(
        "query_id", "rank", "vec_id", when(in_range, col("score")).alias("score")
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search_wave(
    vectors: DataFrame,
    queries: DataFrame,
    shard_offsets: range,
    num_shards: int,
    num_blocks: int,
    k: int,
    leaf_size: int,
) -> DataFrame:
    """Find matches that beat each query's threshold (``mark``) at ``shard_offsets`` from its shard."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        kth_score, kth_id = (
            block[name].to_numpy()[:, None] for name in ("mark", "mark_id")
        )
        scores = np.repeat(kth_score, k, axis=1)
        ids = np.repeat(kth_id, k, axis=1)
        empty_score = NO_SCORE
        if len(shard) and len(block):
            points, query_vectors = _exact_matrices(shard["vector"], block["vector"])
            if points.dtype == object:
                empty_score = -np.inf
                scores = np.where(
                    scores == NO_SCORE, empty_score, scores.astype(object)
                )
            tree = build_tree(shard["vec_id"].to_numpy(), points, leaf_size)
            search(tree, query_ids, query_vectors, scores, ids)
        is_new = (ids != kth_id) & (scores != empty_score)
        match_query_ids = np.repeat(query_ids, is_new.sum(axis=1))
        return pa.table(
            {
                "query_id": match_query_ids,
                "vec_id": ids[is_new],
                **_score_columns(scores[is_new]),
            }
        )

    shard_id = pmod(xxhash64("vec_id"), lit(num_shards))
    shard_offset = explode(
        sequence(lit(shard_offsets.start), lit(shard_offsets.stop - 1))
    )
    sharded_vectors = vectors.select(
        shard_id.alias("shard"),
        explode(sequence(lit(0), lit(num_blocks - 1))).alias("block"),
        "*",
    )
    routed_queries = queries.withColumn("step", shard_offset).select(
        ((shard_id + col("step")) % num_shards).alias("shard"),
        pmod(F.hash("vec_id"), lit(num_blocks)).alias("block"),
        "vec_id",
        "vector",
        coalesce("mark.score", lit(NO_SCORE)).alias("mark"),
        coalesce("mark.vec_id", lit(NO_ID)).alias("mark_id"),
    )
    cogrouped = sharded_vectors.groupBy("shard", "block").cogroup(
        routed_queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_shard, _MATCHES_SCHEMA)


def _score_columns(scores: np.ndarray) -> dict[str, pa.Array]:
    clamped = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
    overflow = np.full(len(scores), None)
    for n in np.flatnonzero(clamped != scores):
        overflow[n] = (scores[n] + (1 << 8 * _OVERFLOW_BYTES - 1)).to_bytes(
            _OVERFLOW_BYTES, "big"
        )
    return {
        "score": pa.array(clamped.astype(np.int64)),
        "overflow": pa.array(overflow, pa.binary()),
    }


def _exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build matrices of doubles if all products and bounds stay exact, else of Python integers."""
    parts = [list_values(column.combine_chunks()) for column in columns]
    width = max(int(sizes.max(initial=1)) for _, sizes in parts)
    max_abs = max(
        abs(int(reducer(values, initial=0)))
        for values, _ in parts
        for reducer in (np.min, np.max)
    )
    dtype = np.float64 if width * max_abs**2 < 1 << 53 else object
    return [
        to_padded_matrix(values, sizes, width).astype(dtype) for values, sizes in parts
    ]
