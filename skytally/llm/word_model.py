"""Word counts and an add-one smoothed unigram model, the baseline for other language models.

Texts are tokenized by lower-casing A-Z, splitting on ASCII whitespace and appending a single
end token.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from skytally.functions.rows import total_of
from skytally.llm.arrays import to_list_array, run_offsets, lookup_indices, text_slices
from skytally.llm.rows import (
    most_frequent,
    unused_column_name,
    clean_text,
    left_join_as_struct,
)
from skytally.operators.lineage import as_table

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""
FREQUENT_WORDS = 1 << 18

# Larger slices reduce repeated work on words that occur in more than one slice.
_SLICE_BYTES = 20 << 20
_FREQUENT_WORD_BYTES = 32


def dictionary_encode_tokens(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the token dictionary, token indices and text start offsets for each slice of ``texts``."""
    for batch_slice in text_slices(texts, _SLICE_BYTES):
        token_lists = [
            _tokenize(texts[batch_slice][sub_slice])
            for sub_slice in text_slices(texts[batch_slice])
        ]
        encoded = (
            pa.chunked_array(map(pc.list_flatten, token_lists))
            .dictionary_encode()
            .combine_chunks()
        )
        sizes = np.concatenate([pc.list_value_length(chunk) for chunk in token_lists])
        del token_lists
        yield encoded.dictionary, encoded.indices.to_numpy(), run_offsets(sizes)[:-1]


def word_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word``, including :data:`END_TOKEN`, using map-side aggregation."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, codes, _ in dictionary_encode_tokens(batch["text"]):
                yield pa.record_batch({"word": words, "count": np.bincount(codes)})

    partial_counts = docs.select(clean_text().alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    return as_table(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def score_by_words(
    docs: DataFrame, counts: DataFrame, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Score ``docs`` with the unigram model, replacing ``text`` with the metrics below.

    ``n_tokens`` is the token count and ``n_known`` the number of tokens found in ``counts``.
    ``train_tokens`` is the sum of all counts. ``base_score`` is the log10 probability of the
    tokens under add-one smoothing, with a single vocabulary entry for unknown words.

    Up to ``frequent_words`` common words are looked up map-side. The rest are joined with the
    full vocabulary, and none of them is frequent enough to be a hot key.

    A null or blank text is a single end token. Duplicate rows are each scored, and existing
    columns with the metric names are replaced. If ``counts`` is empty, every score is 0.
    """
    total_tokens, vocab_size = counts.agg(total_of(col("count")), count("*")).first()
    short_words = counts.filter(octet_length("word") <= _FREQUENT_WORD_BYTES)
    frequent_counts = most_frequent(short_words, "count", frequent_words).toArrow()
    stats_col = unused_column_name(docs)
    # Materialize the row ids so that they stay stable across task retries.
    stats_with_id = _lookup_frequent_words(clean_text(), frequent_counts).withField(
        "row", monotonically_increasing_id()
    )
    partially_scored = as_table(docs.withColumn(stats_col, stats_with_id).drop("text"))
    stats = col(stats_col)
    rare_stats = (
        partially_scored.select(
            stats["row"].alias("key"), explode(stats["rare"]).alias("word")
        )
        .join(counts.hint("merge"), "word")
        .groupBy("key")
        .agg(count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("weight"))
    )
    scored, rare_stats_col = left_join_as_struct(
        partially_scored, stats["row"], rare_stats
    )
    num_known, weight = (
        stats[f] + coalesce(col(rare_stats_col)[f], lit(0)) for f in ("known", "weight")
    )
    metrics = {
        "n_tokens": stats["tokens"],
        "n_known": num_known,
        "train_tokens": lit(total_tokens).cast("long"),
        "base_score": weight
        - stats["tokens"] * math.log10(total_tokens + vocab_size + 1),
    }
    return scored.withColumns(metrics).drop(stats_col, rare_stats_col)


def _tokenize(texts: pa.Array) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Splitting yields an empty string (the end token) after a trailing space, and for an empty text.
    suffix = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(trimmed, suffix, ""))


def _lookup_frequent_words(text: Column, frequent_counts: pa.Table) -> Column:
    """Look up each text's tokens in ``frequent_counts``.

    Return a struct of the token count (``tokens``), the number of matches (``known``), the sum
    of their smoothed log10 counts (``weight``) and the unmatched tokens (``rare``).
    """
    vocabulary = frequent_counts["word"].combine_chunks()
    weights = np.append(np.log10(frequent_counts["count"].to_numpy() + 1), 0)

    @arrow_udf("tokens long, known long, weight double, rare array<string>")
    def lookup_words(texts: pa.Array) -> pa.Array:
        results = []
        for words, codes, offsets in dictionary_encode_tokens(texts):
            vocab_indices = lookup_indices(words, vocabulary)
            is_known = (vocab_indices >= 0)[codes]
            num_tokens = np.diff(offsets, append=len(codes))
            num_known = np.add.reduceat(is_known, offsets, dtype=np.int64)
            weight = np.add.reduceat(weights[vocab_indices][codes], offsets)
            rare_words = to_list_array(
                words.take(codes[~is_known]), num_tokens - num_known
            )
            fields = {
                "tokens": num_tokens,
                "known": num_known,
                "weight": weight,
                "rare": rare_words,
            }
            results.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(results)

    return lookup_words(text)
