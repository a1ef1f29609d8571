from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skytally.llm.bit_planes import find_close_pairs
from skytally.llm.queries import run_near_duplicates
from skytally.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_links,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm import corpus


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def generate_clustered_fingerprints(rng, count):
    """Generate dense clusters and chains by flipping a few bits of earlier fingerprints."""
    values = [0, (1 << 64) - 1, rng.getrandbits(64)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values[: rng.choice([3, count])]) ^ flip_mask)
    return np.array(values, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
def test_bit_plane_search_matches_brute_force_hamming_distance(draw, radius):
    values = generate_clustered_fingerprints(draw, 300)
    starts = np.array([draw.randrange(300) for _ in values])
    stops = np.array([draw.randint(start + 1, 300) for start in starts])
    batches = find_close_pairs(values, starts, stops, values, radius)
    actual = [pair for batch in batches for pair in zip(*batch)]
    close_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    assert actual == [(i, j) for i, j in close_pairs if starts[i] <= j < stops[i]]


def test_splitting_skewed_buckets_preserves_connected_components(
    spark, draw, either_join
):
    values = (
        np.unique(generate_clustered_fingerprints(draw, 600)).view(np.int64).tolist()
    )
    close_pairs = [
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = collect_rows(spanning_links(df, slice_size=8))
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)
    assert len(edges) < len(close_pairs)


def test_sample_matches_all_pairs_comparison(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = corpus.read_rows(data_dir, "documents")
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(run_near_duplicates(spark, data_dir), expected)


def test_keeps_one_row_per_near_duplicate_group(spark, draw, either_join):
    long_text = corpus.generate_text(draw, 40_000)
    expected = [
        (1, None),
        (4, "One\x0bTWO"),
        (6, "É b c"),
        (7, "é b c"),
        (8, long_text),
        (8, "same id"),
    ]
    expected += [(10, "twice over"), (None, "no name at all")]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, " one two"),
        (None, "one two"),
        (9, f"{long_text} and more"),
    ]
    rows = [*duplicates, *expected, *expected[-2:]]
    docs = corpus.with_colliding_columns(
        spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA)
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_edge_case_texts_match_reference_fingerprints(spark):
    texts = [None, "", "a", "A  b", "a b c d", "a\xa0b \x1c c", "x y z " * 50]
    actual = sorted(near_duplicate_groups(corpus.documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []
