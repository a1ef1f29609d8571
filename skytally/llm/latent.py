"""Latent semantic vectors for passages: TF-IDF weights, reduced by a randomised SVD.

The SVD follows Halko, Martinsson and Tropp (2011). The passage matrix stays in Spark as sparse
row blocks of a few thousand rows. In each pass, tasks multiply a tall, skinny matrix by the
passage matrix and its transpose. Only the summed product is collected to the driver, and its
size depends only on the vocabulary and the rank.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skytally.llm.arrays import (
    to_padded_matrix,
    run_offsets,
    list_values,
    run_indices,
    lookup_indices,
    concat_ranges,
    text_slices,
)
from skytally.llm.rows import clean_text
from skytally.llm.terms import hash_terms

_OVERSAMPLING = 16
_POWER_PASSES = 1
_SUM_PARTS = 64
_SUM_BATCH_SIZE = 1024
_GROUP_SIZE = 8
_ROW_BLOCK_SCHEMA = "passages long, columns binary, sizes binary, scales binary"
# A text slice has at most 2**11 rows, so a row index and a term hash pack into one integer.
_ROW_BITS = 12


def term_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms of ``texts`` as 52-bit hashes, and the term count of each text."""
    terms = hash_terms(texts)
    return terms.hashes >> _ROW_BITS, terms.sizes


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each ``term``, pre-aggregating before the shuffle."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_doc_terms = []
            for part in text_slices(batch["text"]):
                terms, sizes = term_ids(batch["text"][part])
                pairs = np.sort(terms << _ROW_BITS | run_indices(sizes))
                distinct_doc_terms.append(
                    pairs[np.diff(pairs, prepend=pairs[:1] - 1) != 0] >> _ROW_BITS
                )
            counts = pa.chunked_array(distinct_doc_terms, pa.int64()).value_counts()
            yield pa.record_batch(counts.flatten(), ["term", "documents"])

    partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
        count_documents, "term long, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))


@dataclass(frozen=True)
class LatentSpace:
    """A vocabulary of ``terms`` with their ``idf`` weights and latent ``loadings``.

    ``idf`` and ``loadings`` have an extra zero row at index -1 for padding and unknown terms.
    """

    terms: np.ndarray
    idf: np.ndarray
    loadings: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project each passage, given as a row of vocabulary indices, into the latent space."""
        return _row_sums(self.loadings, passages)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def fit_space(
    passages: DataFrame,
    terms: np.ndarray,
    idf: np.ndarray,
    rank: int,
    least_value: float = 0.0,
    seed: int = 0,
    docs: DataFrame | None = None,
    passage_terms: int = 32,
) -> LatentSpace:
    """Fit a latent space from the top right singular vectors of the passages' TF-IDF matrix.

    Each passage lists its ``terms``, and its row is scaled to have norm ``weight``. As usual in
    latent semantic indexing, each component is divided by its singular value; otherwise the few
    that only separate languages would dominate cosine similarity. Singular values are clamped to
    at least ``least_value`` to avoid amplifying weak components instead.

    If ``docs`` is given, each text is split evenly into passages of at most ``passage_terms``
    terms, which are added as rows. These rows have equal norms whose squares sum to at most 1.
    """
    idf = np.append(idf, 0).astype(np.float32)
    shape = (len(idf), min(len(idf), rank + _OVERSAMPLING))
    sketch = np.random.default_rng(seed).standard_normal(shape, np.float32)
    with _passage_matrix(passages, docs, passage_terms, terms, idf) as row_blocks:
        for _ in range(_POWER_PASSES + 1):
            basis = np.linalg.qr(sketch).Q
            sketch = _gram_product(row_blocks, idf, basis)

    # The Nystrom method (section 5.4 of the paper) recovers the components from the last sketch
    # without another pass over the data.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    significant = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = sketch @ (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant]))
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    components = singular_vectors[:, :rank] / np.maximum(
        singular_values[:rank], least_value
    )
    return LatentSpace(terms, idf, idf[:, None] * components)


def _row_sums(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in batches that fit in the CPU cache."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for column_start in range(0, indices.shape[1], _SUM_BATCH_SIZE):
        batch_indices = indices.T[column_start : column_start + _SUM_BATCH_SIZE]
        ones = np.ones(len(batch_indices), table.dtype)
        step = _SUM_BATCH_SIZE // len(batch_indices)
        for row_start in range(0, len(indices), step):
            gathered = table.take(
                batch_indices[:, row_start : row_start + step], axis=0
            )
            total = ones @ gathered.reshape(len(ones), -1)
            sums[row_start : row_start + step] += total.reshape(gathered.shape[1:])
    return sums


def _run_sums(table: np.ndarray, indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Like :func:`_row_sums`, for runs of any positive ``sizes``. ``table[-1]`` must be zero."""
    group_counts = -(-sizes // _GROUP_SIZE)
    group_starts = run_offsets(group_counts)[:-1]
    padded_indices = np.full((group_counts.sum() + 1) * _GROUP_SIZE, -1)
    padded_indices[concat_ranges(group_starts * _GROUP_SIZE, sizes)] = indices
    partial_sums = _row_sums(table, padded_indices.reshape(-1, _GROUP_SIZE))
    sums = partial_sums[group_starts]
    is_long = group_counts > 1
    if is_long.any():
        sums[is_long] = _run_sums(
            partial_sums,
            concat_ranges(group_starts[is_long], group_counts[is_long]),
            group_counts[is_long],
        )
    return sums


def _row_block_dtypes(idf: np.ndarray) -> dict[str, np.dtype]:
    return {
        "columns": np.min_scalar_type(len(idf)),
        "sizes": np.int32,
        "scales": np.float32,
    }


def _encode_row_block(
    columns: np.ndarray, sizes: np.ndarray, weights: np.ndarray | float, idf: np.ndarray
) -> pa.RecordBatch:
    """Encode passages as one record of in-vocabulary terms and squared row scale factors."""
    in_vocabulary = columns >= 0
    rows = run_indices(sizes)[in_vocabulary]
    columns = columns[in_vocabulary]
    cells = (rows * len(idf) + columns).astype(
        np.min_scalar_type(len(sizes) * len(idf))
    )
    cells, counts = np.unique(cells, return_counts=True)
    cell_row, cell_column = np.divmod(cells, len(idf))
    squared_norms = np.bincount(
        cell_row, np.square(counts * idf[cell_column]), len(sizes)
    )
    values = {
        "columns": columns,
        "sizes": np.bincount(rows, minlength=len(sizes)),
        "scales": np.square(weights) / np.maximum(squared_norms, 1e-9),
    }
    encoded = {
        name: [values[name].astype(dtype).tobytes()]
        for name, dtype in _row_block_dtypes(idf).items()
    }
    return pa.record_batch({"passages": [len(sizes)], **encoded})


def _passage_sizes(sizes: np.ndarray, most: int) -> np.ndarray:
    """Split each size into the fewest near-equal passage sizes no larger than ``most``."""
    counts = np.maximum(-(-sizes // most), 1)
    size = np.repeat(sizes, counts)
    count = np.repeat(counts, counts)
    index = concat_ranges(0, counts)
    return size * (index + 1) // count - size * index // count


@contextmanager
def _passage_matrix(
    passages: DataFrame,
    docs: DataFrame | None,
    most: int,
    terms: np.ndarray,
    idf: np.ndarray,
) -> Iterator[DataFrame]:
    """Yield the passage matrix as row blocks, each with a ``share`` multiplier for its scales.

    Texts are split only once; their blocks are persisted to executor disk until the context exits.
    """

    def encode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes, sizes = list_values(batch["terms"])
            yield _encode_row_block(
                lookup_indices(hashes, terms), sizes, batch["weight"].to_numpy(), idf
            )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                hashes, sizes = term_ids(batch["text"][part])
                yield _encode_row_block(
                    lookup_indices(hashes, terms), _passage_sizes(sizes, most), 1.0, idf
                )

    passage_blocks = passages.mapInArrow(encode_passages, _ROW_BLOCK_SCHEMA).withColumn(
        "share", lit(1.0)
    )
    if docs is None:
        yield passage_blocks
        return
    doc_blocks = docs.select(clean_text().alias("text")).mapInArrow(
        encode_texts, _ROW_BLOCK_SCHEMA
    )
    doc_blocks.persist(StorageLevel.DISK_ONLY)
    try:
        (num_passages,) = doc_blocks.agg(F.sum("passages")).first()
        row_blocks = doc_blocks.withColumn("share", lit(1 / (num_passages or 1))).union(
            passage_blocks
        )
        # Each task emits a full-size partial product, so use no more tasks than can run at once.
        yield row_blocks.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    finally:
        doc_blocks.unpersist()


def _gram_product(
    row_blocks: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the passage matrix ``A``."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weighted = idf[:, None] * basis
        totals = np.zeros(basis.shape)
        for block in (block for batch in batches for block in batch.to_struct_array()):
            columns, sizes, scales = (
                np.frombuffer(block[name].as_py(), dtype)
                for name, dtype in _row_block_dtypes(idf).items()
            )
            # Append an empty passage to get the trailing zero row that _run_sums requires.
            padded_indices = to_padded_matrix(
                columns.astype(np.int64), np.append(sizes, 0), sizes.max(), -1
            )
            projections = _row_sums(weighted, padded_indices)
            projections[:-1] *= scales[:, None] * block["share"].as_py()
            rows_by_column = run_indices(sizes)[np.argsort(columns, kind="stable")]
            counts = np.bincount(columns)
            used_columns = np.flatnonzero(counts)
            totals[used_columns] += _run_sums(
                projections, rows_by_column, counts[used_columns]
            )
        product = (idf[:, None] * totals).T.astype(np.float32)
        parts = [part.tobytes() for part in np.array_split(product.ravel(), _SUM_PARTS)]
        yield pa.record_batch({"part": range(_SUM_PARTS), "values": parts})

    def sum_partials(parts: pa.Table) -> pa.Table:
        partials = (
            np.frombuffer(value.as_py(), np.float32) for value in parts["values"]
        )
        total = sum(partial.astype(float) for partial in partials)
        return pa.table(
            {"part": parts["part"][:1], "values": [total.astype(np.float32).tobytes()]}
        )

    schema = "part long, values binary"
    sums = (
        row_blocks.mapInArrow(multiply_partition, schema)
        .groupBy("part")
        .applyInArrow(sum_partials, schema)
        .collect()
    )
    flat = np.frombuffer(b"".join(values for _, values in sorted(sums)), np.float32)
    return flat.reshape(basis.shape[::-1]).T
