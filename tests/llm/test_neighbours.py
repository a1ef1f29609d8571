import math

import numpy as np
from pyspark.sql.functions import col

from skytally.llm.kd_tree import NO_ID, NO_SCORE, build_tree, search
from skytally.llm.neighbours import quantise, top_inner_products
from skytally.llm.queries import run_nearest_vectors
from skytally.llm.sql import NEAREST_VECTORS
from tests.comparing import assert_rows
from tests.llm.corpus import assert_matches_sql, with_colliding_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, queries, k):
    rows = []
    for query_id, query in queries:
        scored = (
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        )
        top_k = enumerate(sorted(scored)[:k], 1)
        rows += [(query_id, rank, n, -neg_score) for rank, (neg_score, n) in top_k]
    return rows


def test_sample_matches_brute_force_sql(spark, sample_dir):
    result_df = run_nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, NEAREST_VECTORS, sample_dir, "embeddings")


def test_breaks_ties_consistently_across_shards_and_query_blocks(spark, draw):
    vectors = [
        (n, [2, 2, -1] if n % 3 == 0 else [draw.randint(-2, 2) for _ in range(3)])
        for n in range(-200, 400)
    ]
    queries = [*vectors[::17], (1000, [0, 0, 0])]
    dfs = (spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in (vectors, queries))
    result_df = top_inner_products(
        *dfs, k=7, shard_rows=25, block_queries=10, leaf_size=4
    )
    assert_rows(result_df, brute_force_knn(vectors, queries, 7))


def test_handles_edge_case_vectors(spark):
    valid = [(1, [0.5, -0.0001]), (2, [1.0]), (3, [])]
    valid += [(4, [1e6, 1e6 + 1 / 1024]), (5, [1e6, 3e-3])]
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
    ]
    rows = [*valid, *invalid, valid[0], (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = with_colliding_columns(df).withColumn("vector", quantise(col("embedding")))
    quantised = [(n, [math.floor(1024 * x) for x in vector]) for n, vector in valid]
    assert_rows(top_inner_products(df, df), brute_force_knn(quantised, quantised, 10))


def test_ranks_large_magnitude_vectors_exactly(spark):
    first_components = [
        1.0,
        -0.5,
        3e6,
        4e6,
        5e6,
        -3e6,
        1e12,
        -1e15,
        2.0**52,
        -(2.0**53),
    ]
    rows = [(n, [component, n / 8]) for n, component in enumerate(first_components)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumn("vector", quantise(col("embedding")))
    quantised = [(n, [math.floor(1024 * x) for x in vector]) for n, vector in rows]
    for k in (2, 8):
        exact = brute_force_knn(quantised, quantised, k)
        expected = [
            (*row, score if abs(score) < 1 << 63 else None) for *row, score in exact
        ]
        assert_rows(top_inner_products(df, df, k, shard_rows=4, leaf_size=2), expected)


def test_empty_vectors_or_queries_return_no_rows(spark):
    df, empty_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in ([(1, [1])], [])
    )
    assert top_inner_products(df, empty_df).collect() == []
    assert top_inner_products(empty_df, df).collect() == []


def test_bounding_boxes_and_cross_shard_threshold_prune_search():
    rng = np.random.default_rng(3)
    points, queries = (np.floor(rng.normal(0, 1000, (n, 3))) for n in (20_000, 1))
    tree = build_tree(np.arange(len(points)), points, leaf_size=16)

    def search_with_threshold(threshold):
        scores = np.full((1, 5), threshold)
        ids = np.full((1, 5), NO_ID)
        return search(tree, np.array([-1]), queries, scores, ids), scores[0]

    n_products, scores = search_with_threshold(NO_SCORE)
    assert scores.tolist() == sorted(points @ queries[0], reverse=True)[:5]
    assert search_with_threshold(scores[0] + 1)[0] < n_products < len(points) / 20
