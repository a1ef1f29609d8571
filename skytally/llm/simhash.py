"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before any comparison. They are then bucketed so that any two
within the Hamming radius share a bucket, and each bucket is searched with bit-sliced
comparisons. Each task emits only a spanning forest of its matches, so a large cluster of near
duplicates never produces a quadratic number of pairs.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from skytally.llm.arrays import run_offsets, list_values, run_indices, slice_by_size
from skytally.llm.bit_planes import BITS, unpack_bits, find_close_pairs
from skytally.llm.rows import row_key, clean_text, left_join_as_struct
from skytally.operators.graphs.components import connected_components
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table, observe_metrics

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Larger buckets are split into slices of about this size, and each pair of slices is one tile.
SLICE_SIZE = 8192

_FINGERPRINTS_PER_BATCH = 1 << 17


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a non-null text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are weighted
    by frequency. A text shorter than a shingle forms one shingle; a text with no words gives zero.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
        return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(hash_text(value.as_py()) for value in texts), "<i8")
        )

    return simhash(text.cast("binary"))


def spanning_links(
    fingerprints: DataFrame, radius: int = RADIUS, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return ``source`` to ``target`` edges among the distinct values of ``fingerprint``.

    They have the same connected components as the graph of all pairs within ``radius`` bits.
    """
    if not 0 <= radius <= BITS - 2:
        raise ValueError(f"the radius must be from 0 to {BITS - 2}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                list_values(batch["targets"])[1], _FINGERPRINTS_PER_BATCH
            ):
                yield _spanning_forest(batch[chunk], radius)

    return _candidate_tiles(fingerprints, radius, slice_size).mapInArrow(
        find_edges, "source long, target long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Documents are grouped transitively if their fingerprints differ in at most ``radius`` bits.
    Texts are hashed in full. Null and blank texts have fingerprint zero, so they share a group.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, radius, slice_size).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`.

    All columns are preserved. Exact duplicates are also reduced to a single row.
    """
    is_canonical = col("key") == col("first")
    duplicate_keys, has_repeated_canonical = observe_metrics(
        as_table,
        _assign_duplicate_groups(docs, shingle_words, radius, slice_size)
        .groupBy("key", is_canonical.alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1)),
        bool_or("stays"),
    )
    joined, status_col = left_join_as_struct(
        docs, row_key(), duplicate_keys.select("key", "stays")
    )
    deduped = joined.filter(col(status_col).isNull())
    if has_repeated_canonical:
        deduped = deduped.union(
            joined.filter(col(status_col)["stays"]).dropDuplicates([status_col])
        )
    return deduped.drop(status_col)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, slice_size: int
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint`` and its group's canonical key (``first``)."""
    fingerprints = as_table(
        docs.select(row_key().alias("key"), clean_text().alias("text")).select(
            "key", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    distinct = as_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("senior"), count("*").alias("n")
        )
    )
    edges = spanning_links(distinct.select("fingerprint"), radius, slice_size)
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "group"
    )
    duplicates = as_table(
        distinct.join(components, "fingerprint", "left")
        .filter(col("group").isNotNull() | (col("n") > 1))
        .select(
            "fingerprint", "senior", coalesce("group", "fingerprint").alias("group")
        )
    )
    group_keys = duplicates.groupBy("group").agg(F.min("senior")["key"].alias("first"))
    canonical_keys = duplicates.join(broadcast_if_small(group_keys), "group").select(
        "fingerprint", "first"
    )
    return fingerprints.join(
        broadcast_if_small(canonical_keys), "fingerprint", "left"
    ).withColumn("first", coalesce("first", "key"))


def _bucket_masks(radius: int) -> list[int]:
    """Split the bits into ``radius + 2`` bands and return a mask for each pair of bands.

    Fingerprints within ``radius`` bits of each other match on at least two bands.
    """
    bands = [
        sum(1 << bit for bit in range(band, BITS, radius + 2))
        for band in range(radius + 2)
    ]
    masks = [left | right for left, right in combinations(bands, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _candidate_tiles(
    fingerprints: DataFrame, radius: int, slice_size: int
) -> DataFrame:
    """Build rows of bounded ``probes`` and ``targets`` lists that cover every close pair."""
    value = col("fingerprint")
    masks = (lit(mask).cast("long") for mask in _bucket_masks(radius))
    buckets = array(*(xxhash64(mask, value.bitwiseAND(mask)) for mask in masks))
    members = fingerprints.select(value, explode(buckets).alias("bucket"))
    candidate_buckets = (
        members.groupBy("bucket")
        .count()
        .filter(col("count") > 1)
        .select("bucket", ceil(col("count") / slice_size).cast("int").alias("slices"))
    )
    slice_id = pmod(F.hash(value), "slices")
    other_id = col("other")
    return (
        members.join(broadcast_if_small(candidate_buckets), "bucket")
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        # Hash the key to force a shuffle, or a bucket's tiles would all stay in one join task.
        .groupBy(
            xxhash64("bucket", least(slice_id, other_id), greatest(slice_id, other_id))
        )
        .agg(
            collect_list(when(slice_id <= other_id, value)).alias("probes"),
            collect_list(when(slice_id >= other_id, value)).alias("targets"),
        )
        .filter(size("targets") > 0)
        .select("probes", "targets")
    )


def _spanning_forest(tiles: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest one in its connected component within ``tiles``."""
    probes, probe_counts = list_values(tiles["probes"])
    targets, target_counts = list_values(tiles["targets"])
    tile_ids = run_indices(probe_counts)
    offsets = run_offsets(target_counts)
    values, node_ids = np.unique(np.concatenate((probes, targets)), return_inverse=True)

    roots = np.arange(len(values))
    for probe_idx, target_idx in find_close_pairs(
        probes.view(np.uint64),
        offsets[tile_ids],
        offsets[tile_ids + 1],
        targets.view(np.uint64),
        radius,
    ):
        roots = _union_roots(
            roots, node_ids[probe_idx], node_ids[len(probes) + target_idx]
        )
    is_child = values[roots] != values
    return pa.record_batch(
        {"source": values[is_child], "target": values[roots[is_child]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach larger roots to smaller ones, then compress paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
