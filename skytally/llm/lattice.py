"""Score text with a unigram subword model, marginalising over all segmentations.

A tokenizer picks one segmentation of a word, but the model can generate any of them. The
segmentations form a lattice, which the forward algorithm sums in log space. No piece spans two
words, so a text's probability is the product over its words and the end token, and a repeated
word needs only one lattice. Byte fallback gives every text a nonzero probability.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from skytally.llm.arrays import (
    run_indices,
    slice_by_size,
    lookup_indices,
    concat_ranges,
    string_bytes,
)
from skytally.llm.rows import clean_text
from skytally.llm.word_model import END_TOKEN, dictionary_encode_tokens

PASSES = 2
# Total pseudo-count given to the vocabulary's original scores, in corpus pieces.
PRIOR_PIECES = 10_000.0

# Words are prefixed with a space. They never contain a newline, so it can encode the end token.
_END_PIECE = "\n"
_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SubwordModel:
    """A byte trie of subword pieces with their natural log probabilities."""

    # Trie transitions: steps[n - 1] leads to node n and is encoded as 256 * parent + byte.
    steps: np.ndarray
    # The id of the piece that ends at each node, or -1.
    pieces: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "SubwordModel":
        """Build a model by normalising ``weights``. Missing bytes get the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        weights = {
            piece: weight for piece, weight in weights.items() if _is_valid_piece(piece)
        }
        transitions, terminal_nodes = {}, []
        for piece in weights:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        pieces = np.full(len(transitions) + 1, -1, np.int32)
        pieces[terminal_nodes] = np.arange(len(weights))
        piece_weights = np.array(list(weights.values()))
        return cls(
            np.array(list(transitions), np.int64),
            pieces,
            np.log(piece_weights / piece_weights.sum()),
        )

    def log10_probability(self, text_col: str = "text") -> Column:
        """Return the marginal log10 probability of each text, treating null as empty."""

        @arrow_udf("double")
        def lattice_score(texts: pa.Array) -> pa.Array:
            scores = []
            for words, codes, starts in dictionary_encode_tokens(texts):
                marginals = [
                    _Lattice(words[part], self).marginals
                    for part in _word_slices(words)
                ]
                scores.append(np.add.reduceat(np.concatenate(marginals)[codes], starts))
            return pa.array(np.concatenate(scores) / math.log(10))

        return lattice_score(clean_text(text_col))


def load_vocabulary(path: str) -> SubwordModel:
    """Load the pieces of a SentencePiece model file, weighted by their scores.

    Unigram scores are log probabilities. BPE scores are negated merge ranks, which are converted
    to weights using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        n
        for n in range(len(processor))
        if not any(check(n) for check in reserved_checks)
    ]
    scores = np.array(processor.get_score(ids))
    weights = 1 / (1 - scores) if (scores == scores.round()).all() else np.exp(scores)
    pieces = (
        piece.replace(_WORD_MARK, " ").encode() for piece in processor.id_to_piece(ids)
    )
    return SubwordModel.of(dict(zip(pieces, weights)))


def adapt_vocabulary(
    vocabulary: SubwordModel,
    word_counts: DataFrame,
    passes: int = PASSES,
    prior_pieces: float = PRIOR_PIECES,
) -> SubwordModel:
    """Fit piece probabilities to rows of ``word`` and ``count`` by expectation maximisation.

    The set of pieces is unchanged. The input probabilities serve as both the initial estimate
    and the prior, and are returned if there are no counts.
    """
    prior = prior_pieces * np.exp(vocabulary.log_probabilities)
    model = vocabulary
    words = word_counts.repartition(
        int(word_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    for _ in range(passes):
        piece_counts = prior + _expected_piece_counts(words, model)
        model = replace(
            model, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return model


def score_by_lattice(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``score`` column with the log10 probability of each row's ``text``.

    Words are split as in :mod:`skytally.llm.word_model`. Null or blank text is scored as just the
    end token, and texts and words of any length get a finite score. Ids are unused and may be null
    or duplicated. An existing ``score`` is overwritten, and empty input gives empty output.
    """
    return docs.withColumn("score", model.log10_probability())


class _Lattice:
    """A segmentation lattice for a batch of words, with one edge per piece occurrence."""

    def __init__(self, words: pa.Array, model: SubwordModel):
        prefixed = pc.binary_join_element_wise("", words, " ")
        data, offsets = string_bytes(
            pc.if_else(pc.equal(words, END_TOKEN), _END_PIECE, prefixed)
        )
        sizes = np.diff(offsets)
        start, length, piece = _find_piece_occurrences(data, model)

        # Edges that start at the same offset within their words are independent of each other.
        depth = concat_ranges(0, sizes).astype(np.min_scalar_type(sizes.max()))[start]
        order = np.argsort(depth, kind="stable")
        self._layers = np.concatenate(([0], np.cumsum(np.bincount(depth)))).tolist()
        start, self._piece = start[order], piece[order]
        self._word = run_indices(sizes)[start]
        # Offset states by the word index so that each word has its own final state.
        self._source = start + self._word
        self._target = self._source + length[order]
        self._weight = model.log_probabilities[self._piece]
        self._last = offsets[1:] + np.arange(len(sizes))

        self._forward = self._sweep(self._last - sizes, self._source, self._target, 1)
        self.marginals = self._forward[self._last]

    def expected_uses(self, word_counts: np.ndarray, vocab_size: int) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        backward = self._sweep(self._last, self._target, self._source, -1)
        edge_log_probs = (
            self._forward[self._source] + self._weight + backward[self._target]
        )
        edge_counts = np.exp(
            edge_log_probs + (np.log(word_counts) - self.marginals)[self._word]
        )
        return np.bincount(self._piece, edge_counts, vocab_size)

    def _sweep(
        self, start_states: np.ndarray, src: np.ndarray, dst: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from ``start_states`` to each state."""
        sums = np.full(self._last[-1] + 1, -np.inf)
        sums[start_states] = 0
        for low, high in list(pairwise(self._layers))[::direction]:
            np.logaddexp.at(
                sums, dst[low:high], sums[src[low:high]] + self._weight[low:high]
            )
        return sums


def _is_valid_piece(piece: bytes) -> bool:
    rest = piece.removeprefix(b" ")
    return piece in (b" ", _END_PIECE.encode()) or rest.split() == [rest]


def _word_slices(words: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(words).to_numpy() + 1, _LATTICE_BYTES)


def _find_piece_occurrences(
    data: np.ndarray, model: SubwordModel
) -> Iterator[np.ndarray]:
    """Find the start, length and id of each piece in ``data``, with one trie traversal per byte."""
    # A space or newline can only be the first byte of a piece, so either one ends a traversal.
    data = np.append(data, np.uint8(ord(" ")))
    start = np.arange(len(data) - 1)
    node = 0
    matches = []
    for length in count(1):
        node = (
            lookup_indices(
                node * 256 + data[start + length - 1].astype(np.int64), model.steps
            )
            + 1
        )
        active = np.flatnonzero(node)
        if not len(active):
            return map(np.concatenate, zip(*matches))
        start, node = start[active], node[active]
        piece = model.pieces[node]
        terminal = np.flatnonzero(piece >= 0)
        matches.append(
            (start[terminal], np.full(len(terminal), length, np.int16), piece[terminal])
        )


def _expected_piece_counts(word_counts: DataFrame, model: SubwordModel) -> np.ndarray:
    vocab_size = len(model.log_probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size)
        for batch in batches:
            words = batch["word"]
            weights = batch["count"].to_numpy()
            for part in _word_slices(words):
                counts += _Lattice(words[part], model).expected_uses(
                    weights[part], vocab_size
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), vocab_size
    )
