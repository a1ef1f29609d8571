"""Pack documents into training sequences of equal length and similar cost.

Attention does not cross document boundaries, so one long piece costs more than several short
ones, and a training step waits for its most expensive sequence. Pieces are therefore assigned
greedily in descending order of cost, each to the lowest-cost sequence with enough free capacity.

Each task packs its own documents, one bounded pool at a time. There is no shuffle, and a retried
task replaces only its own sequences.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm.arrays import text_slices
from skytally.llm.rows import clean_text
from skytally.llm.tokenizing import Encoder

SEQUENCE_TOKENS = 1024
POOL_BYTES = 32 << 20

_SEQUENCES = """
    sequence_id long, n_tokens long, cost double, token_ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""
_ID_BYTES = 4
_SEQUENCES_PER_BATCH = 512
# Tokenizing uses several times the text size in memory, so each pool is tokenized in chunks.
_PARTS_PER_POOL = 8


@dataclass(frozen=True)
class AttentionCost:
    """The compute cost of a transformer layer on one piece, relative to one token's linear cost.

    The dense matrix multiplications take 24 * width**2 operations per token, and attention takes
    4 * width per token pair.
    """

    width: int = 768

    def __call__(self, length: int) -> float:
        return length + length * length / (6 * self.width)


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[Piece]]:
    """Pack documents of the given ``lengths`` into the fewest sequences, balancing their cost.

    A piece that fits in no sequence is split: it fills the one with the most free capacity, and
    the remainder is requeued. Total padding is therefore less than one sequence.
    """
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    queue = [
        (-length, document, 0) for document, length in enumerate(lengths) if length
    ]
    heapq.heapify(queue)
    # Piece lengths never increase, so a sequence with enough capacity stays eligible until chosen.
    eligible = []
    by_free_space = [(-capacity, 0.0, index) for index in range(len(sequences))]

    while queue:
        neg_size, document, start = heapq.heappop(queue)
        length = -neg_size
        while by_free_space and (-by_free_space[0][0] >= length or not eligible):
            neg_size, total_cost, index = heapq.heappop(by_free_space)
            heapq.heappush(eligible, (total_cost, index, -neg_size))
        total_cost, index, free_space = heapq.heappop(eligible)
        num_packed = min(length, free_space)
        sequences[index].append(Piece(document, start, num_packed))
        if num_packed < free_space:
            heapq.heappush(
                by_free_space,
                (num_packed - free_space, total_cost + cost(num_packed), index),
            )
        if num_packed < length:
            heapq.heappush(queue, (num_packed - length, document, start + num_packed))
    return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return one row per packed sequence.

    ``token_ids`` holds the sequence's ``n_tokens`` ids as little-endian 32-bit integers, without
    padding. ``pieces`` lists each document span and its ``offset`` in the sequence. Sequence ids
    are unique but not consecutive. Pieces of equal length are assigned in input row order.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as
    needed. Every row is packed, even if its id is null or duplicated. Other columns are ignored,
    and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = Encoder(tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCES))
    end_token = np.array([end_id], "<u4")

    def build_sequence_row(
        sequence_id: int, pieces: list[Piece], doc_ids: list, tokens: list
    ) -> dict:
        piece_metadata, token_chunks, offset = [], [], 0
        for document, start, length in pieces:
            doc_tokens = tokens[document]
            piece_metadata.append(
                (doc_ids[document], start, length, len(doc_tokens) + 1, offset)
            )
            token_chunks.append(doc_tokens[start : start + length])
            if start + length > len(doc_tokens):
                token_chunks.append(end_token)
            offset += length
        total_cost = sum(cost(piece.length) for piece in pieces)
        return dict(
            zip(
                schema.names,
                (
                    sequence_id,
                    offset,
                    total_cost,
                    b"".join(token_chunks),
                    piece_metadata,
                ),
            )
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        next_id = _task_id(first_batch["row"][0].as_py()) << 32
        for doc_ids, tokens in _iter_token_pools(
            chain([first_batch], batches), encoder, pool_bytes
        ):
            plan = balance_sequences([len(ids) + 1 for ids in tokens], capacity, cost)
            for start in range(0, len(plan), _SEQUENCES_PER_BATCH):
                numbered = enumerate(
                    plan[start : start + _SEQUENCES_PER_BATCH], next_id + start
                )
                rows = [
                    build_sequence_row(*entry, doc_ids, tokens) for entry in numbered
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)
            next_id += len(plan)
            # Release this pool so that it does not stay in memory while the next one fills.
            del tokens, plan

    return docs.select(
        col("doc_id").cast("long"),
        clean_text().alias("text"),
        monotonically_increasing_id().alias("row"),
    ).mapInArrow(pack_partition, _SEQUENCES)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with ``sequence_id``, ``sequence_cost`` and its own token ids."""
    first_byte = col("offset") * _ID_BYTES + 1
    size = col("length") * _ID_BYTES
    return sequences.select(
        inline("pieces"), "sequence_id", col("cost").alias("sequence_cost"), "token_ids"
    ).withColumn(
        "token_ids", substring("token_ids", first_byte.cast("int"), size.cast("int"))
    )


def _task_id(first_row_id: int) -> int:
    """Derive a unique task id from the ``monotonically_increasing_id`` of the task's first row.

    That id encodes the partition index and the row offset. Tasks differ in partition index, except
    for local in-memory data, which Spark numbers as one partition before distributing it.
    """
    partition, row_offset = divmod(first_row_id, 1 << 33)
    return partition + row_offset


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, limit: int
) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield ids and tokens of consecutive documents, about ``limit`` bytes of text at a time."""
    doc_ids, tokens, pending, pool_size = [], [], [], 0
    for batch in batches:
        for part in text_slices(batch["text"], limit // 32):
            doc_ids += batch["doc_id"][part].to_pylist()
            pending.append(batch["text"][part])
            pool_size += pending[-1].nbytes
            if (
                pool_size >= limit
                or sum(texts.nbytes for texts in pending) >= limit // _PARTS_PER_POOL
            ):
                tokens += encoder.encode(pending)
                pending = []
            if pool_size >= limit:
                yield doc_ids, tokens
                doc_ids, tokens, pool_size = [], [], 0
    if pending:
        tokens += encoder.encode(pending)
    if doc_ids:
        yield doc_ids, tokens
