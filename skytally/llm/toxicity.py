"""Score documents for toxicity with a factorization machine over hashed terms.

A linear model sums one weight per term, so it cannot learn that an insult and a group name are
harmless separately but toxic together. A factorization machine's pairwise interactions can.

Each text is represented as the set of its hashed terms and stems; stems generalize across forms
of a word. Features encode presence rather than frequency, so long texts do not dilute abuse.
Spark hashes the examples, counts each hash by class and selects the features. The model is
trained on the executors, using one bit per example and feature. Spark then counts all hash pairs
in the examples with significant residuals and adds the pairs that explain them as features.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    explode,
    first,
    greatest,
    log,
    when,
    xxhash64,
)

from skytally.llm.arrays import (
    to_list_array,
    list_values,
    run_indices,
    slice_by_size,
    lookup_indices,
    text_slices,
)
from skytally.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
    in_shards,
    pair_residual_scores,
    significant_residuals,
)
from skytally.llm.rows import bounded_sample, clean_text
from skytally.llm.terms import hash_terms
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table, materialize, observe_metrics

MAX_FEATURES = 2048
THRESHOLD = 0.5

_HASH_BITS = 40
_STEM_BYTES = 4
# Among a million unrelated terms, chance alone gives a G statistic of about this size.
_FEATURE_SIGNIFICANCE_THRESHOLD = 25.0
_PAIR_SIGNIFICANCE_THRESHOLD = 50.0
_MIN_FEATURE_VALUE = 0.03
_HASHES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine with its feature ``hashes`` and their ``values``."""

    hashes: np.ndarray
    values: np.ndarray
    machine: FactorizationMachine

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full ``text`` is toxic. Null is treated as empty."""

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            values = self.values.astype(np.float64)
            for batch_slice in text_slices(texts):
                features = _featurize_texts(texts[batch_slice], self.hashes) * values
                scores[batch_slice] = self.machine.probabilities(features)
            return pa.array(scores)

        return predict_toxicity(clean_text(text))


@dataclass(frozen=True)
class _Residuals:
    """Examples with significant residuals, their count, and the count of the majority sign."""

    wrong: DataFrame
    count: int
    of_one_sign: int


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int | None = None,
    max_features: int = MAX_FEATURES,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    All labels are used unless ``max_examples`` limits a trial run to a sample, chosen by a hash
    of the id. Texts are deduplicated and labelled toxic if any duplicate is. Labels with a null
    id or value are ignored. With only toxic examples every score is 1; with no toxic examples, or
    no examples at all, every score is 0.

    The initial fit uses up to ``max_features`` hashes. All hash pairs that significantly explain
    its residuals are then added, regardless of their number or their individual significance.
    """
    toxic = col("toxic")
    valid_labels = (
        labels.select("doc_id", toxic.cast("int")).dropna().filter(toxic.isin(0, 1))
    )
    if max_examples is not None:
        valid_labels = bounded_sample(valid_labels, "doc_id", max_examples)
    examples, num_examples, num_positives = observe_metrics(
        as_table,
        docs.select("doc_id", "text")
        .join(broadcast_if_small(valid_labels), "doc_id")
        .withColumns(
            {"content": xxhash64(clean_text()), "hashes": _hash_sets(clean_text())}
        )
        .groupBy("content")
        .agg(F.max(toxic).alias("toxic"), first("hashes").alias("hashes")),
        F.count("*"),
        count_if(toxic == 1),
    )
    if num_positives in (0, num_examples):
        bias = np.array([np.inf if num_positives else -np.inf])
        machine = FactorizationMachine(bias, np.zeros(0), np.zeros((0, training.rank)))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), machine)

    def build_shards(hashes: np.ndarray) -> DataFrame:
        rows = examples.select(
            "content", toxic.alias("label"), _pack_feature_bits(hashes).alias("bits")
        )
        return materialize(in_shards(rows, num_examples, training))

    def fit(
        shards: DataFrame, values: np.ndarray
    ) -> tuple[FactorizationMachine, _Residuals]:
        machine = fit_factorization_machine(
            shards, values, num_positives, num_examples, training
        )
        residual_rows = significant_residuals(shards, machine, values)
        return machine, _Residuals(
            *observe_metrics(
                as_table, residual_rows, F.count("*"), _majority_class_count()
            )
        )

    hashes, values, doc_frequencies = _select_features(
        examples, num_positives, num_examples, max_features
    )
    shards = build_shards(hashes)
    machine, residuals = fit(shards, values)
    # Two terms may be predictive only in combination, so give them the full feature value too.
    has_interaction = _find_interaction_features(residuals, doc_frequencies)
    if (values[has_interaction] < 1).any():
        values[has_interaction] = 1
        machine, residuals = fit(shards, values)
    while True:
        new_hashes = np.setdiff1d(
            _find_interaction_hashes(examples, residuals), hashes[values == 1]
        )
        if not len(new_hashes):
            return ToxicityModel(hashes, values, machine)
        keep_mask = ~np.isin(hashes, new_hashes)
        hashes = np.concatenate((hashes[keep_mask], new_hashes))
        values = np.concatenate(
            (values[keep_mask], np.ones(len(new_hashes), np.float32))
        )
        machine, residuals = fit(build_shards(hashes), values)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1 to ``docs``, replacing any existing one.

    The score depends only on the text, so null ids and duplicate rows need no special handling.
    Null and empty texts are scored as having no known terms. Empty input gives empty output.
    """
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    return docs.filter(model.score() < threshold)


def _hash_terms_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every term and stem, and the index of the text it came from."""
    terms = hash_terms(texts)
    hashes = np.concatenate((terms.hashes, terms.stems(_STEM_BYTES))) & (
        (1 << _HASH_BITS) - 1
    )
    return hashes, np.tile(run_indices(terms.sizes), 2)


def _feature_matrix(
    hashes: np.ndarray, row_indices: np.ndarray, num_rows: int, features: np.ndarray
) -> np.ndarray:
    """Build a boolean matrix of which ``features`` are present in each row."""
    # Unknown hashes map to an extra last column, which is dropped.
    present = np.zeros((num_rows, len(features) + 1), bool)
    present[row_indices, lookup_indices(hashes, features)] = True
    return present[:, :-1]


def _featurize_texts(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    return _feature_matrix(*_hash_terms_and_stems(texts), len(texts), features)


def _hash_sets(text: Column) -> Column:
    @arrow_udf("array<long>")
    def build_hash_sets(texts: pa.Array) -> pa.Array:
        hash_sets = []
        for batch_slice in text_slices(texts):
            hashes, row_indices = _hash_terms_and_stems(texts[batch_slice])
            pairs = np.sort(row_indices << _HASH_BITS | hashes)
            row_indices, hashes = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], 1 << _HASH_BITS
            )
            hash_sets.append(
                to_list_array(
                    hashes,
                    np.bincount(
                        row_indices, minlength=batch_slice.stop - batch_slice.start
                    ),
                )
            )
        return pa.concat_arrays(hash_sets)

    return build_hash_sets(text)


def _pack_feature_bits(features: np.ndarray) -> Column:
    """Encode which ``features`` occur in an example's ``hashes`` as packed bits."""

    @arrow_udf("binary")
    def pack_bits(hash_sets: pa.Array) -> pa.Array:
        packed = []
        for batch_slice in slice_by_size(
            hash_sets.value_lengths().to_numpy() + len(features) // 8, _HASHES_PER_BATCH
        ):
            hashes, sizes = list_values(hash_sets[batch_slice])
            present = _feature_matrix(hashes, run_indices(sizes), len(sizes), features)
            packed += map(bytes, np.packbits(present, axis=1))
        return pa.array(packed, pa.binary())

    return pack_bits("hashes")


def _majority_class_count() -> Column:
    return greatest(*(count_if(col("label") == label) for label in (0, 1)))


def _find_interaction_features(
    residuals: _Residuals, doc_frequencies: np.ndarray
) -> np.ndarray:
    """Return a mask of the features whose pairwise interactions explain the residuals.

    ``doc_frequencies`` holds the fraction of examples that contain each feature.
    """
    # A pair's chi-square statistic is bounded by the number of residuals.
    if residuals.count <= _PAIR_SIGNIFICANCE_THRESHOLD:
        return np.zeros(len(doc_frequencies), bool)
    return (
        pair_residual_scores(residuals.wrong, residuals.count, doc_frequencies)
        > _PAIR_SIGNIFICANCE_THRESHOLD
    )


def _find_interaction_hashes(examples: DataFrame, residuals: _Residuals) -> np.ndarray:
    """Return all hashes, selected as features or not, in pairs with significantly biased residuals."""
    # A pair's chi-square is bounded by its count of same-sign residuals, so skip if there are too few.
    if residuals.of_one_sign <= _PAIR_SIGNIFICANCE_THRESHOLD:
        return np.zeros(0, np.int64)
    residual_examples = examples.join(
        broadcast_if_small(residuals.wrong.drop("bits")), "content"
    )
    candidates = (
        residual_examples.select("label", explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(_majority_class_count().alias("leaning"))
        .filter(col("leaning") > _PAIR_SIGNIFICANCE_THRESHOLD)
    )
    hashes = np.sort(candidates.select("hash").toArrow()["hash"].to_numpy())
    rows = residual_examples.select(
        "content", "error", _pack_feature_bits(hashes).alias("bits")
    )
    return hashes[
        pair_residual_scores(rows, residuals.count, np.zeros(len(hashes)))
        > _PAIR_SIGNIFICANCE_THRESHOLD
    ]


def _select_features(
    examples: DataFrame, num_positives: int, num_examples: int, max_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the hashes most associated with the label, plus the most frequent ones.

    Return the hashes, their feature values and the fraction of examples that contain each.
    Values grow with the G statistic. Combined with weight decay, this keeps the model from
    overfitting to rare words in its few toxic examples.
    """
    doc_count = col("seen")
    toxic_count = col("hits")

    def g_test_term(observed: Column, row_total: Column, column_total: int) -> Column:
        return when(
            observed > 0,
            observed * log(observed * num_examples / (row_total * column_total)),
        ).otherwise(0.0)

    g_statistic = 2 * (
        g_test_term(toxic_count, doc_count, num_positives)
        + g_test_term(doc_count - toxic_count, doc_count, num_examples - num_positives)
        + g_test_term(
            num_positives - toxic_count, num_examples - doc_count, num_positives
        )
        + g_test_term(
            num_examples - num_positives - doc_count + toxic_count,
            num_examples - doc_count,
            num_examples - num_positives,
        )
    )
    hash_stats = as_table(
        examples.select("toxic", explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("seen"), F.sum("toxic").alias("hits"))
        .filter(doc_count > 1)
        .select("hash", doc_count, g_statistic.alias("evidence"))
    )
    most_significant = (
        hash_stats.orderBy(desc("evidence"), "hash")
        .limit(max_features - max_features // 4)
        .collect()
    )
    most_common = (
        hash_stats.orderBy(desc("seen"), "hash").limit(max_features // 4).collect()
    )
    g_scores = {row.hash: row.evidence for row in most_significant + most_common}
    doc_frequencies = np.array(
        list(
            {
                row.hash: row.seen / num_examples
                for row in most_significant + most_common
            }.values()
        )
    )
    values = np.clip(
        np.square(np.array(list(g_scores.values())) / _FEATURE_SIGNIFICANCE_THRESHOLD),
        _MIN_FEATURE_VALUE,
        1,
    )
    return (
        np.array(list(g_scores), np.int64),
        values.astype(np.float32),
        doc_frequencies,
    )
