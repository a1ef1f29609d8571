import math
import zlib
from collections import Counter

import numpy as np
import pytest

from skytally.llm.lattice import (
    SubwordModel,
    adapt_vocabulary,
    load_vocabulary,
    score_by_lattice,
)
from skytally.llm.queries import SUBWORD_VOCABULARY, run_language_scores
from skytally.llm.rows import read_corpus_table
from skytally.llm.tokenizing import tokenizer_file
from skytally.llm.word_model import score_by_words, word_counts
from tests.comparing import assert_rows
from tests.llm import corpus

PIECES = {
    b" a": 30,
    b"a": 20,
    b"b": 9,
    b"ab": 14,
    b" ab": 5,
    b"bab": 3,
    "é".encode(): 2,
    b"c": 1,
}
# All other bytes valid in a word get the minimum weight, as do the space and end-of-text marker.
WEIGHTS = {bytes([byte]): 1 for byte in range(256) if byte not in b"\t\v\f\r"} | PIECES
PROBABILITIES = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def tokens(text):
    return [b" " + word for word in (text or "").encode().lower().split()] + [b"\n"]


def segmentations(remaining):
    if not remaining:
        yield []
    for length in range(1, len(remaining) + 1):
        if remaining[:length] in WEIGHTS:
            yield from (
                [remaining[:length], *tail]
                for tail in segmentations(remaining[length:])
            )


def segmentation_probability(segmentation, probabilities):
    return math.prod(map(probabilities.get, segmentation))


def brute_force_score(text, probabilities):
    return math.log10(
        sum(
            segmentation_probability(s, probabilities)
            for s in segmentations(b"".join(tokens(text)))
        )
    )


def test_lattice_score_sums_over_all_segmentations(spark):
    rows = [
        (1, "abab"),
        (2, " AB\tbabé\n"),
        (3, "É\x00"),
        (4, ""),
        (5, None),
        *[(None, "a a")] * 2,
    ]
    docs = corpus.with_colliding_columns(
        spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA)
    ).coalesce(2)
    scored = score_by_lattice(docs, SubwordModel.of(PIECES)).collect()
    expected = [brute_force_score(text, PROBABILITIES) for _, text in rows]
    assert [row.score for row in scored] == pytest.approx(expected)
    corpus.assert_colliding_columns_preserved(scored)


def test_em_step_weights_piece_counts_by_segmentation_probability(spark):
    texts = ["abab ab ab", "bab c", None]
    expected_counts = Counter(
        {piece: 5 * probability for piece, probability in PROBABILITIES.items()}
    )
    for token in (token for text in texts for token in tokens(text)):
        candidates = list(segmentations(token))
        for segmentation in candidates:
            for piece in segmentation:
                expected_counts[piece] += segmentation_probability(
                    segmentation, PROBABILITIES
                ) / sum(segmentation_probability(s, PROBABILITIES) for s in candidates)
    updated_probabilities = {
        piece: count / expected_counts.total()
        for piece, count in expected_counts.items()
    }

    docs = corpus.documents(spark, texts)
    model = adapt_vocabulary(
        SubwordModel.of(PIECES), word_counts(docs), passes=1, prior_pieces=5
    )
    actual = [row.score for row in score_by_lattice(docs, model).collect()]
    assert actual == pytest.approx(
        [brute_force_score(text, updated_probabilities) for text in texts]
    )


def test_very_long_texts_and_words_do_not_underflow(spark):
    docs = corpus.documents(spark, ["c " * 500_000, "c" * 70_000])
    byte_log_probability = math.log10(PROBABILITIES[b"c"])
    actual = [
        row.score for row in score_by_lattice(docs, SubwordModel.of(PIECES)).collect()
    ]
    assert actual == pytest.approx(
        [1_000_001 * byte_log_probability, 70_002 * byte_log_probability]
    )


def reference_word_stats(text, counts):
    doc_tokens, total = tokens(text), counts.total()
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1))
        for token in doc_tokens
    )
    return len(doc_tokens), sum(token in counts for token in doc_tokens), total, score


def test_frequent_and_rare_word_scores_match_reference(spark, draw, either_join):
    train_texts = [corpus.generate_text(draw, 40) for _ in range(30)] + [
        None,
        "É " + "long" * 50,
    ]
    rows = [
        (1, None),
        (2, " \n"),
        (3, "é É\xa0ba BA\x0bde " + "LONG" * 50),
        (None, train_texts[0]),
    ]
    rows += [(4, corpus.generate_text(draw, 300))] * 2
    docs = corpus.with_colliding_columns(
        spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA)
    )
    scored = score_by_words(
        docs, word_counts(corpus.documents(spark, train_texts)), frequent_words=9
    )

    counts = Counter(token for text in train_texts for token in tokens(text))
    stats = scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert_rows(
        stats, [(doc_id, *reference_word_stats(text, counts)) for doc_id, text in rows]
    )
    corpus.assert_colliding_columns_preserved(scored.collect())


def test_training_on_sample_improves_held_out_likelihood(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = {
        row["doc_id"]: row["text"] for row in corpus.read_rows(data_dir, "documents")
    }
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    counts = Counter(
        token for n in texts.keys() - held_out_ids for token in tokens(texts[n])
    )
    rows = run_language_scores(spark, data_dir).collect()
    expected = [
        (n, n in held_out_ids, *reference_word_stats(text, counts))
        for n, text in texts.items()
    ]
    assert_rows([row[:-1] for row in rows], expected)

    vocabulary = load_vocabulary(tokenizer_file(SUBWORD_VOCABULARY))
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    baseline_rows = score_by_lattice(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).collect()
    baseline_score = sum(
        row.score for row in baseline_rows if row.doc_id in held_out_ids
    )
    trained_score = sum(row.score for row in rows if row.held_out)
    assert 0.7 * baseline_score < trained_score < 0


def test_empty_input_returns_no_rows_and_leaves_model_unchanged(spark):
    empty_docs = corpus.documents(spark, [])
    vocabulary = SubwordModel.of(PIECES)
    counts = word_counts(empty_docs)
    expected = pytest.approx(vocabulary.log_probabilities)
    assert adapt_vocabulary(vocabulary, counts).log_probabilities == expected
    assert (
        score_by_words(score_by_lattice(empty_docs, vocabulary), counts).collect() == []
    )
    assert (
        score_by_words(corpus.documents(spark, ["a"]), counts).first().base_score == 0
    )
