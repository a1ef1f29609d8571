"""Vectorised conversion of texts into sequences of hashed terms.

A term is a lowercased run of letters and digits. In scripts that are written without spaces,
each character is a term.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.arrays import run_offsets, concat_ranges, string_bytes

# After these two replacements, remaining characters up to U+027F are classified by their bytes.
_OTHER_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7f\x{c0}-\x{27f}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Terms(NamedTuple):
    """The hashed terms of a batch of texts, in reading order."""

    hashes: np.ndarray
    # The first eight bytes of each term, as a little-endian integer.
    heads: np.ndarray
    # The number of terms in each text.
    sizes: np.ndarray

    def stems(self, length: int) -> np.ndarray:
        """Hash each term's first ``length`` bytes, independently of the full-term hashes."""
        return _splitmix64_mix(~(self.heads & _LOW_BYTE_MASKS[length])).view(np.int64)


def hash_terms(texts: pa.Array) -> Terms:
    """Split non-null ``texts`` into terms and compute a 64-bit hash of each full term."""
    data, offsets = string_bytes(_normalize_texts(texts))
    in_term = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - starts

    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data), "<u8", padded, strides=1)
    heads = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _splitmix64_mix(heads)

    long_terms = np.flatnonzero(lengths > 8)
    lane_counts = (lengths[long_terms] - 1) // 8
    term_idx = np.repeat(long_terms, lane_counts)
    lane_offsets = 8 * concat_ranges(1, lane_counts)
    lanes = (
        windows[starts[term_idx] + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[term_idx] - lane_offsets, 8)]
    )
    lane_hashes = _splitmix64_mix(_splitmix64_mix(lanes) + lane_offsets.view(np.uint64))
    hashes[long_terms] += np.add.reduceat(lane_hashes, run_offsets(lane_counts)[:-1])
    return Terms(
        hashes.view(np.int64), heads, np.diff(np.searchsorted(starts, offsets))
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase each text, convert its separators to ASCII and append a trailing space."""
    texts = pc.utf8_lower(texts.cast(pa.string()))
    data, _ = string_bytes(texts)
    if ((data == 0xC2) | (data > 0xC9)).any():
        texts = pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    return pc.binary_join_element_wise(texts, "", " ")


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
