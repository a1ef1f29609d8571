import zlib
from collections import Counter, defaultdict
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm.packing import (
    AttentionCost,
    balance_sequences,
    pack_documents,
    explode_pieces,
)
from skytally.llm.queries import PACKING_TOKENIZER, run_packing
from skytally.llm.tokenizing import Encoder, tokenizer_file
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_rows,
    with_colliding_columns,
)

COST = AttentionCost()
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000'aé你😀7.“"]
FRAGMENTS += ["  ", "'s", " the", "<|endoftext|>", "x" * 300]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(PACKING_TOKENIZER)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(draw, name):
    texts = [
        "".join(draw.choices(FRAGMENTS, k=draw.randrange(12))) for _ in range(3000)
    ]
    texts += ["", " " * 200_000 + "a", "ab" * 50_000]
    actual = Encoder(tokenizer_file(name)).encode(
        [pa.array(texts)[:7], pa.array(texts)[7:]]
    )
    assert [ids.tolist() for ids in actual] == list(
        map(load_reference_encoder(tokenizer_file(name)), texts)
    )


def reference_balanced_packing(lengths, capacity):
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    queue = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while queue:
        neg_length, doc_index, start = queue.pop(queue.index(min(queue)))
        free_space = [
            capacity - sum(piece[2] for piece in pieces) for pieces in sequences
        ]
        piece_length = min(-neg_length, max(free_space))
        candidates = [
            pieces
            for pieces, free in zip(sequences, free_space)
            if free >= piece_length
        ]
        cheapest = min(
            candidates, key=lambda pieces: sum(piece[2] ** 2 for piece in pieces)
        )
        cheapest.append((doc_index, start, piece_length))
        if piece_length < -neg_length:
            queue.append((neg_length + piece_length, doc_index, start + piece_length))
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    assert balance_sequences(
        lengths, capacity, lambda n: n * n
    ) == reference_balanced_packing(lengths, capacity)


def test_balancing_has_lower_cost_variance_than_concatenation(draw):
    lengths = [draw.randrange(10, 500) for _ in range(2000)]
    token_doc_ids = np.repeat(np.arange(len(lengths)), lengths)
    chunks = token_doc_ids[: len(token_doc_ids) // 1024 * 1024].reshape(-1, 1024)
    concatenated_costs = [
        sum(map(COST, Counter(chunk.tolist()).values())) for chunk in chunks
    ]
    balanced_costs = [
        sum(COST(p.length) for p in pieces)
        for pieces in balance_sequences(lengths, 1024, COST)
    ]
    assert pstdev(balanced_costs) < pstdev(concatenated_costs) / 2


def test_packing_preserves_tokens_of_every_row(spark, draw, path):
    rows = [(doc_id, generate_text(draw, draw.randrange(60))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(draw, 30_000)),
        (None, "unnamed"),
        (-1, "twice"),
    ]
    docs = with_colliding_columns(
        spark.createDataFrame([*rows, rows[-1]], DOCUMENTS_SCHEMA).coalesce(3)
    )
    sequences = pack_documents(docs, path, capacity=64, end_id=7, pool_bytes=5000)

    actual = Counter()
    for piece in explode_pieces(sequences).collect():
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert len(ids) == piece.length
        actual.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    encode = load_reference_encoder(path)
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in [*rows, rows[-1]]
        for indexed_token in enumerate(encode(text) + [7])
    )
    packed = sequences.collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert all(len(row.token_ids) == 4 * row.n_tokens <= 4 * 64 for row in packed)


def test_packs_sample_with_minimal_padding_and_no_shuffle(spark, sample_dir, path):
    pieces = run_packing(spark, sample_dir)
    encode = load_reference_encoder(path)
    assert "Exchange" not in get_physical_plan(pieces)
    ids = {
        row["doc_id"]: encode(row["text"]) + [0]
        for row in read_rows(sample_dir, "documents")
    }

    seq_lengths = defaultdict(int)
    for piece in pieces.orderBy("offset").collect():
        expected_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids[piece.doc_id]),
        )
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 1024
    assert (
        sum(seq_lengths.values())
        == sum(map(len, ids.values()))
        > 1024 * (len(seq_lengths) - 1)
    )


def test_empty_input_returns_no_sequences(spark, path):
    assert pack_documents(documents(spark, []), path).collect() == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_sequence_ids_are_unique_across_tasks(spark, path, shuffled):
    docs = spark.createDataFrame(pa.table({"doc_id": range(6), "text": ["a b c"] * 6}))
    sequences = pack_documents(
        docs.repartition(3) if shuffled else docs, path, capacity=2
    )
    for result_df in (sequences, sequences.coalesce(1)):
        ids = [row.sequence_id for row in result_df.collect()]
        assert len(set(ids)) == len(ids) == 12
