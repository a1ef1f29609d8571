"""Task-side helpers for ragged arrays: many short segments (runs) stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of roughly this size to limit per-task memory usage.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that the row count per slice is also bounded.
_ROW_BYTES = 512


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every run."""
    offsets = run_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive runs whose total size is at most ``max_size``.

    A run that exceeds the limit gets its own slice.
    """
    offsets, start = run_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of roughly ``max_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null ``texts``, and their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of non-null ``lists`` and the size of each list."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(lists).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and sizes. Inverse of :func:`list_values`."""
    return pa.ListArray.from_arrays(run_offsets(sizes).astype(np.int32), values)


def to_padded_matrix(
    values: np.ndarray, sizes: np.ndarray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Build a matrix with one row per run, right-padded to ``width``."""
    matrix = np.full((len(sizes), width), fill_value, values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def lookup_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    indices = pc.index_in(values, value_set=pa.array(value_set))
    return indices.fill_null(-1).to_numpy().astype(np.int64)
