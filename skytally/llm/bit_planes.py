"""Hamming distance search over bit-sliced fingerprints.

Plane ``b`` of a block holds bit ``b`` of 64 fingerprints in one machine word, so a single XOR
compares a probe with all 64. Their distances accumulate in bit-sliced counters, one word per
counter bit. Unrelated fingerprints differ in about half their bits, so most blocks exceed the
search radius after a quarter of the planes and are pruned early.
"""

from collections.abc import Iterator

import numpy as np

from skytally.llm.arrays import run_indices, slice_by_size, concat_ranges

BITS = 64

_ALL_BITS_MASK = np.uint64((1 << BITS) - 1)
_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(BITS + 1)], np.uint64)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 1 << 14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned ``fingerprints`` into an array indexed by plane and block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_close_pairs(
    probes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    targets: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each probe with its own non-empty range of ``targets``.

    Yields bounded batches of probe and target indices for the pairs whose Hamming distance is
    at most ``radius``.
    """
    planes = to_planes(targets)
    first_blocks = starts // BITS
    block_counts = (stops - 1) // BITS - first_blocks + 1
    for batch in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        probe_idx = run_indices(block_counts[batch]) + batch.start
        block_idx = concat_ranges(first_blocks[batch], block_counts[batch])
        low, high = (
            np.clip(bounds[probe_idx] - block_idx * BITS, 0, BITS)
            for bounds in (starts, stops)
        )
        lane_masks = _LOWER_LANE_MASKS[high] & ~_LOWER_LANE_MASKS[low]
        match_idx, lane_masks = _within_radius(
            probes[probe_idx], planes, block_idx, lane_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield probe_idx[match_idx[row]], block_idx[match_idx[row]] * BITS + lane


def _within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with one block; return the indices and lane masks of the matches."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_BITS_MASK * (bias >> i & 1))
        for i in range(counter_bits)
    ]
    candidate_idx = np.arange(len(lane_masks))

    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[b][block_idx] ^ (probes >> b & 1) * _ALL_BITS_MASK
            for b in (bit, bit + 1)
        )
        # Carry-save adder: add two planes to the lowest counter bit and propagate a single carry.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry

        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(lane_masks)
            state = (candidate_idx, probes, block_idx, lane_masks, *counters)
            candidate_idx, probes, block_idx, lane_masks, *counters = (
                array[active_idx] for array in state
            )
    return candidate_idx, lane_masks
