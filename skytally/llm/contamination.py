"""Detect benchmark contamination: documents that contain an item verbatim or paraphrased.

Documents are split into overlapping passages, and items into parts. Both are projected into a
latent semantic space, where cosine similarity selects the candidate passages for each part. A
candidate is a leak if its context window contains most of the part's terms and shares a long
common subsequence with it. A shorter subsequence is enough if the window also contains the item's
answer, or if the subsequence is contiguous. Questions too short for these checks are matched
exactly, together with their provided answer.

The benchmark is processed in blocks of bounded size, each with its own latent space. Blocks are
grouped up to the broadcast limit, and each group shares one pass that reads and tokenizes the
documents. The search does not shuffle document text.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    reverse,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skytally.llm import arrays
from skytally.llm.latent import (
    LatentSpace,
    document_frequencies,
    fit_space,
    term_ids,
    normalize_rows,
)
from skytally.llm.rows import most_frequent, row_key, clean_text, left_join_as_struct
from skytally.operators.joins import can_broadcast
from skytally.operators.lineage import as_table, observe_metrics

_FINDINGS = "cosine double, overlap double, subsequence double, answer_found boolean"
_FINDING_TYPE = np.dtype(
    {
        "names": ["text", "part", "cosine", "overlap", "subsequence", "answer_found"],
        "formats": ["i8", "i8", "f8", "f8", "f8", "?"],
    }
)
# An item without an answer is treated as a completion task, with its last terms as the answer.
_CLOSING_TERMS = 4
_CANDIDATES_AT_ONCE = 1 << 14
_PASSAGES_AT_ONCE = 2048
_RUN_MULTIPLIER = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search parameters and match thresholds for leak detection."""

    # Stride in terms. A passage spans two strides, and an item part at most four.
    stride: int = 16
    # Shorter items are not evidence on their own. A provided answer counts towards this length.
    min_item_terms: int = 8
    block_parts: int = 1024
    # Each latent space is fitted on its block's parts and all corpus passages. Its vocabulary
    # includes every term in the parts, plus up to this many of the most frequent corpus terms.
    common_terms: int = 4096
    rank: int = 128
    min_cosine: float = 0.5
    # Fraction of a part's IDF weight that must appear near the passage, in any order.
    min_overlap: float = 0.45
    # Fraction of a part's terms that must appear in order, without and with the answer present.
    min_subsequence: float = 0.55
    min_subsequence_with_answer: float = 0.3
    # This many consecutive matching terms count as a quotation, which is a leak regardless of the
    # fraction of the part it covers. Recall is lower for quotations shorter than one stride.
    min_quote_terms: int = 16


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the scores of the best match.

    ``benchmark`` has an ``item_id``, a ``text`` and optionally an ``answer``. ``subsequence`` and
    ``overlap`` are the fractions described in :class:`LeakSearchConfig`; both are 1 for an exact
    copy. Matching ignores case and punctuation. One part of a long item, or a long quotation from
    a part, is enough for a leak. A question shorter than ``min_item_terms`` requires an answer. A
    document that contains both verbatim, at any distance, is a leak with all scores set to 1.

    Every passage of every document is searched. Null or empty documents and items never match.
    Rows with the same id, including null, are reported together. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    scores = struct("subsequence", "overlap", "answer_found", "cosine")
    return (
        _find_matches(docs, benchmark, _iter_search_passes(docs, benchmark, config))
        .groupBy(col("key.id").alias("doc_id"), "item_id")
        .agg(F.max(scores).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose own text has no :func:`find_leaks` match."""
    passes = _iter_search_passes(docs, benchmark, config)
    first_passes = list(islice(passes, 2))
    if len(first_passes) < 2:
        # A single pass can run as a filter, which avoids joining the results back.
        return (
            docs.filter(~first_passes[0].leaks_into(clean_text()))
            if first_passes
            else docs
        )
    contaminated_keys = (
        _find_matches(docs, benchmark, chain(first_passes, passes))
        .select("key")
        .distinct()
    )
    joined, leak_col = left_join_as_struct(docs, row_key(), contaminated_keys)
    return joined.filter(col(leak_col).isNull()).drop(leak_col)


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, storing each DP row as an integer bit vector."""
    position_masks = {}
    for index, term in enumerate(pattern):
        position_masks[term] = position_masks.get(term, 0) | 1 << index
    row = full_mask = (1 << len(pattern)) - 1
    for term in text:
        matched = row & position_masks.get(term, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(pattern) - row.bit_count()


class _LatentBlock:
    """A block of benchmark parts and their latent space, used for similarity search in a task."""

    def __init__(self, parts: pa.Table, space: LatentSpace, config: LeakSearchConfig):
        terms, self.sizes = arrays.list_values(parts["terms"].combine_chunks())
        columns = arrays.lookup_indices(terms, space.terms)
        self.columns = arrays.to_padded_matrix(
            columns, self.sizes, self.sizes.max(), -1
        )
        self.vectors, self.part_of = _build_probe_vectors(
            self.columns, self.sizes, space, config.stride
        )
        self.item_ids = parts["item_id"].combine_chunks()
        self.answers = parts["answer"].to_pylist()
        self.space, self.how = space, config
        buffers = (
            parts,
            self.columns,
            self.vectors,
            self.part_of,
            *vars(space).values(),
        )
        self.nbytes = sum(buffer.nbytes for buffer in buffers)

    def leaks(self, terms: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Yield the text index, part index and scores of each candidate that passes the checks."""
        config = self.how
        columns = arrays.lookup_indices(terms, self.space.terms)
        bounds = arrays.run_offsets(sizes)
        # Positional index of in-vocabulary terms, sorted by term and then by position.
        in_vocab = np.flatnonzero(columns >= 0)
        postings = np.append(
            np.sort(columns[in_vocab] << 32 | in_vocab), np.iinfo(np.int64).max
        )

        for text, offset, part, cosine in self._candidates(columns, sizes):
            start = bounds[text] + offset
            part_sizes = self.sizes[part]
            low = np.maximum(start - part_sizes, bounds[text])
            high = np.minimum(start + 2 * config.stride + part_sizes, bounds[text + 1])
            part_columns = self.columns[part]
            next_posting = postings[
                np.searchsorted(postings, (part_columns << 32) + low[:, None])
            ]
            in_window = next_posting < (part_columns << 32) + high[:, None]
            weights = self.space.idf[part_columns]
            overlap = (weights * in_window).sum(axis=1) / weights.sum(axis=1)

            meets_overlap = overlap >= config.min_overlap
            may_quote = _has_run(in_window, config.min_quote_terms)
            for n in np.flatnonzero(meets_overlap | may_quote):
                pattern = part_columns[n, : part_sizes[n]].tolist()
                window = columns[low[n] : high[n]].tolist()
                lcs_ratio = lcs_length(pattern, window) / len(pattern)
                answer_found = _contains_phrase(
                    terms[low[n] : high[n]], self.answers[part[n]]
                )
                min_ratio = (
                    config.min_subsequence_with_answer
                    if answer_found
                    else config.min_subsequence
                )
                is_paraphrase = meets_overlap[n] and lcs_ratio >= min_ratio
                if (
                    is_paraphrase
                    or may_quote[n]
                    and _has_common_ngram(pattern, window, config.min_quote_terms)
                ):
                    yield text[n], part[n], cosine[n], overlap[
                        n
                    ], lcs_ratio, answer_found

    def _candidates(self, columns: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Yield bounded batches of candidates: text index, passage offset, part index and cosine."""
        stride = self.how.stride
        # Pad each text by one stride so that no passage spans two texts.
        stride_counts = -(-sizes // stride) + 1
        grid = np.full(stride_counts.sum() * stride, -1)
        grid[
            arrays.concat_ranges(arrays.run_offsets(stride_counts)[:-1] * stride, sizes)
        ] = columns
        grid = grid.reshape(-1, stride)
        text = arrays.run_indices(stride_counts)
        offset = arrays.concat_ranges(0, stride_counts) * stride

        for batch_start in range(0, len(grid), _PASSAGES_AT_ONCE):
            stride_vectors = self.space.project(
                grid[batch_start : batch_start + _PASSAGES_AT_ONCE + 1]
            )
            cosines = (
                normalize_rows(stride_vectors[:-1] + stride_vectors[1:])
                @ self.vectors.T
            )
            hits = np.flatnonzero(cosines >= self.how.min_cosine)
            passage, probe = np.divmod(hits, len(self.vectors))
            passage = passage + batch_start
            part = self.part_of[probe]
            # A part's probes are contiguous. Keep the highest cosine per passage and part.
            group_starts = np.flatnonzero(
                np.diff(passage * len(self.sizes) + part, prepend=-1)
            )
            passage = passage[group_starts]
            part = part[group_starts]
            max_cosines = np.maximum.reduceat(cosines.flat[hits], group_starts)
            valid = np.flatnonzero(offset[passage] < sizes[text[passage]])
            for batch in np.array_split(valid, len(valid) // _CANDIDATES_AT_ONCE + 1):
                yield text[passage[batch]], offset[passage[batch]], part[
                    batch
                ], max_cosines[batch]


class _ShortQuestionBlock:
    """A block of short questions and their answers, used for exact matching in a task."""

    def __init__(self, items: pa.Table):
        terms, sizes = arrays.list_values(items["terms"].combine_chunks())
        self.longest = int(sizes.max())
        ngram_hashes = np.array(list(_ngram_hashes(terms, self.longest)))
        self.hashes = ngram_hashes[sizes - 1, arrays.run_offsets(sizes)[:-1]]
        self.items_asking = defaultdict(list)
        for item, question in enumerate(items["terms"].to_pylist()):
            self.items_asking[tuple(question)].append(item)
        self.item_ids = items["item_id"].combine_chunks()
        self.answers = items["answer"].to_pylist()
        self.nbytes = items.nbytes + self.hashes.nbytes

    def leaks(self, terms: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """Yield the text index, item index and scores for each question found with its answer."""
        bounds = arrays.run_offsets(sizes)
        text_indices = arrays.run_indices(sizes)
        question_starts = defaultdict(list)
        for length, ngram_hashes in enumerate(_ngram_hashes(terms, self.longest), 1):
            starts = np.flatnonzero(
                arrays.lookup_indices(ngram_hashes, self.hashes) >= 0
            )
            for start in starts[starts + length <= bounds[text_indices[starts] + 1]]:
                question_starts[
                    text_indices[start], tuple(terms[start : start + length].tolist())
                ].append(start)

        for (text, question), starts in question_starts.items():
            # Search outside the question, which may list its own answer among multiple choices.
            before = terms[bounds[text] : starts[-1]]
            after = terms[starts[0] + len(question) : bounds[text + 1]]
            for item in self.items_asking.get(question, ()):
                if _contains_phrase(after, self.answers[item]) or _contains_phrase(
                    before, self.answers[item]
                ):
                    yield text, item, 1.0, 1.0, 1.0, True


@dataclass(frozen=True)
class _SearchPass:
    """A group of benchmark blocks matched in a single pass over the documents."""

    blocks: Sequence[_LatentBlock | _ShortQuestionBlock]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "item_id", *_FINDING_TYPE.names[2:]]
        for batch in batches:
            for rows, block, matches in self._findings(batch["text"]):
                text, part, *scores = (
                    matches[name].copy() for name in matches.dtype.names
                )
                columns = [
                    batch["key"][rows].take(text),
                    block.item_ids.take(part),
                    *scores,
                ]
                yield pa.record_batch(columns, names)

    def leaks_into(self, text: Column) -> Column:
        @arrow_udf("boolean")
        def has_leak(texts: pa.Array) -> pa.Array:
            is_contaminated = np.zeros(len(texts), bool)
            for rows, _, matches in self._findings(texts):
                is_contaminated[rows][matches["text"]] = True
            return pa.array(is_contaminated)

        return has_leak(text)

    def _findings(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, _LatentBlock, np.ndarray]]:
        for rows in arrays.text_slices(texts):
            terms, sizes = term_ids(texts[rows])
            for block in self.blocks:
                yield rows, block, np.fromiter(block.leaks(terms, sizes), _FINDING_TYPE)


def _build_probe_vectors(
    columns: np.ndarray, sizes: np.ndarray, space: LatentSpace, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe vectors for candidate retrieval, and the part index of each.

    A quotation may have low similarity to its part as a whole, so parts longer than a passage
    also get a probe for each overlapping passage-length window.
    """
    window_counts = np.where(sizes > 2 * stride, -(-sizes // stride) - 1, 0)
    part = arrays.run_indices(window_counts + 1)
    window_index = arrays.concat_ranges(-1, window_counts + 1)[:, None]
    stride_offset = np.arange(columns.shape[1]) // stride - window_index
    in_window = (window_index < 0) | (stride_offset == 0) | (stride_offset == 1)
    return normalize_rows(space.project(np.where(in_window, columns[part], -1))), part


def _ngram_hashes(terms: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield per-position n-gram hashes for n from 1 to ``max_length``. N-grams wrap at the end."""
    hashes = np.zeros_like(terms)
    for offset in range(max_length):
        hashes = hashes * _RUN_MULTIPLIER + np.roll(terms, -offset)
        yield hashes


def _contains_phrase(terms: np.ndarray, phrase: list[int]) -> bool:
    if not 0 < len(phrase) <= len(terms):
        return False
    return bool((sliding_window_view(terms, len(phrase)) == phrase).all(axis=1).any())


def _has_run(flags: np.ndarray, length: int) -> np.ndarray:
    """Return whether each row of ``flags`` has ``length`` consecutive true values."""
    prefix_sums = np.pad(flags, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int32)
    return (prefix_sums[:, length:] - prefix_sums[:, :-length] == length).any(axis=1)


def _has_common_ngram(left: list[int], right: list[int], length: int) -> bool:
    left_ngrams, right_ngrams = (
        zip(*(terms[start:] for start in range(length))) for terms in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)


def _term_lists(text: Column) -> Column:
    @arrow_udf("array<long>")
    def tokenize(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in arrays.text_slices(texts))
        return pa.concat_arrays(
            [arrays.to_list_array(*term_ids(chunk)) for chunk in chunks]
        )

    return tokenize(text)


def _split_into_parts(df: DataFrame, max_terms: int) -> DataFrame:
    """Split each row's ``terms`` evenly into the fewest parts of at most ``max_terms`` terms."""
    size = F.size("terms").cast("long")
    num_parts = greatest(ceil(size / max_terms), lit(1))

    def slice_part(index: Column) -> Column:
        start, stop = (
            floor(size * n / num_parts).cast("int") for n in (index, index + 1)
        )
        return F.slice("terms", start + 1, stop - start)

    return df.withColumn(
        "terms", explode(transform(sequence(lit(0), num_parts - 1), slice_part))
    )


def _is_short_question(config: LeakSearchConfig) -> Column:
    return F.size("terms").between(1, config.min_item_terms - 1) & (
        F.size("answer") > 0
    )


def _materialize_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, int]:
    """Materialize each item's ``item_id``, ``terms`` and ``answer``, and count short questions."""
    answer_text = clean_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        "item_id",
        _term_lists(clean_text()).alias("terms"),
        _term_lists(answer_text).alias("answer"),
    )
    return observe_metrics(as_table, items, count_if(_is_short_question(config)))


def _materialize_parts(
    items: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, int]:
    """Materialize each part's ``item_id``, ``terms`` and ``answer``, and count the parts."""
    terms_with_answer = when(_is_short_question(config), concat("terms", "answer"))
    trailing_terms = reverse(F.slice(reverse("terms"), 1, _CLOSING_TERMS))
    items = (
        items.withColumn("terms", terms_with_answer.otherwise(col("terms")))
        .filter(F.size("terms") >= max(config.min_item_terms, 1))
        .withColumn(
            "answer",
            when(F.size("answer") > 0, col("answer")).otherwise(trailing_terms),
        )
    )
    return observe_metrics(
        as_table, _split_into_parts(items, 4 * config.stride).distinct(), F.count("*")
    )


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus statistics shared by the latent spaces of all blocks."""

    docs: DataFrame
    documents: int
    frequencies: DataFrame
    common: DataFrame


def _compute_corpus_stats(docs: DataFrame, config: LeakSearchConfig) -> _CorpusStats:
    frequencies = as_table(document_frequencies(docs))
    common_terms = most_frequent(frequencies, "documents", config.common_terms)
    return _CorpusStats(docs, docs.count(), frequencies, common_terms)


def _fit_block(
    parts: DataFrame, corpus: _CorpusStats, config: LeakSearchConfig
) -> _LatentBlock | None:
    """Fit a latent space, giving the parts the same total weight as all corpus passages."""
    table = parts.orderBy("item_id", "terms").toArrow()
    if not len(table):
        return None
    block_terms = broadcast(parts.select(explode("terms").alias("term")).distinct())
    frequencies = (
        corpus.frequencies.join(block_terms, "term", "left_semi")
        .union(corpus.common)
        .toArrow()
    )
    corpus_terms = frequencies["term"].to_numpy()
    terms = np.union1d(
        arrays.list_values(table["terms"].combine_chunks())[0], corpus_terms
    )
    doc_counts = np.append(frequencies["documents"], 0)[
        arrays.lookup_indices(terms, corpus_terms)
    ]
    idf = np.log((corpus.documents + 2) / (doc_counts + 1))

    weight = len(table) ** -0.5
    weighted_parts = parts.select("terms", lit(weight).alias("weight"))
    space = fit_space(
        weighted_parts,
        terms,
        idf,
        config.rank,
        weight,
        docs=corpus.docs,
        passage_terms=2 * config.stride,
    )
    return _LatentBlock(table, space, config)


def _split_into_batches(df: DataFrame, count: int, size: int) -> Iterator[DataFrame]:
    """Split the ``count`` rows of ``df`` by hash into batches of about ``size`` rows."""
    num_batches = math.ceil(count / size)
    for batch_index in range(num_batches):
        yield df.filter(pmod(xxhash64(*df.columns), lit(num_batches)) == batch_index)


def _iter_blocks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_LatentBlock | _ShortQuestionBlock]:
    """Lazily build blocks of short questions, followed by blocks of benchmark parts."""
    items, num_short = _materialize_items(benchmark, config)
    for batch in _split_into_batches(
        items.filter(_is_short_question(config)).distinct(),
        num_short,
        config.block_parts,
    ):
        if len(table := batch.toArrow()):
            yield _ShortQuestionBlock(table)
    parts, count = _materialize_parts(items, config)
    if not count:
        return
    corpus = _compute_corpus_stats(docs, config)
    for batch in _split_into_batches(parts, count, config.block_parts):
        if block := _fit_block(batch, corpus, config):
            yield block


def _iter_search_passes(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_SearchPass]:
    """Group blocks into passes within the broadcast limit. An oversized block gets its own pass."""
    group = []
    for block in _iter_blocks(docs, benchmark, config):
        size = sum(member.nbytes for member in (*group, block))
        if group and not can_broadcast(docs.sparkSession, size):
            yield _SearchPass(group)
            group = []
        group.append(block)
    if group:
        yield _SearchPass(group)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, passes: Iterable[_SearchPass]
) -> DataFrame:
    """Return the row ``key``, ``item_id`` and scores for every contaminated passage."""
    texts = docs.select(row_key().alias("key"), clean_text().alias("text"))
    key_type = dict(texts.dtypes)["key"]
    id_type = dict(benchmark.dtypes)["item_id"]
    schema = f"key {key_type}, item_id {id_type}, {_FINDINGS}"
    matches = (
        as_table(texts.mapInArrow(search_pass.search, schema)) for search_pass in passes
    )
    return reduce(
        DataFrame.union, matches, docs.sparkSession.createDataFrame([], schema).limit(0)
    )
