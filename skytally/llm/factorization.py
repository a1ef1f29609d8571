"""A second-order factorization machine for binary classification (Rendle, 2010).

Examples are rows with a unique ``content`` hash, a ``label`` of 0 or 1, and their features as
packed ``bits``. They stay in Spark, in shards of bounded size. Training uses iterative parameter
mixing (McDonald, Hall and Mann, 2010): in each round, every shard resumes training from the same
model, and Spark averages the resulting parameters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    try_divide,
)

_EXAMPLES_AT_ONCE = 1024
_NEGLIGIBLE_ERROR = 0.1
# Feature pairs are aggregated in tiles: two feature blocks over one bucket of examples.
_BLOCK_FEATURES = 512
_LOT_EXAMPLES = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam on the log loss, with weight decay."""

    rank: int = 8
    steps: int = 1000
    batch_size: int = 128
    weight_rate: float = 0.1
    # A factor update affects every feature pair in an example, so its learning rate must be small.
    factor_rate: float = 0.005
    # Precision of a Gaussian prior on each parameter, so regularization weakens with more examples.
    weight_penalty: float = 0.02
    factor_penalty: float = 0.2
    # Maximum dropout rate for an example's features in each step. Without dropout, features
    # that usually co-occur would each learn too little weight to be predictive alone.
    dropout: float = 0.5
    seed: int = 0
    # Target shard size. Every shard runs all the steps, and sees all its examples in each round.
    shard_examples: int = 8192
    rounds: int = 5


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a weight and a factor vector per feature. Pairs interact by dot product."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        # The sum of pairwise interactions is (square of the sum - sum of the squares) / 2.
        squared_sum = np.square(features @ self.factors).sum(axis=1)
        sum_of_squares = np.square(features) @ np.square(self.factors).sum(axis=1)
        logits = (
            self.bias + features @ self.weights + (squared_sum - sum_of_squares) / 2
        )
        return np.exp(-np.logaddexp(0, -logits))

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss for the bias, weights and factors."""
        errors = (self.probabilities(features) - labels) / len(labels)
        squared_sum_grad = features.T @ (errors[:, None] * (features @ self.factors))
        self_interaction_grad = (errors @ np.square(features))[:, None] * self.factors
        return [
            errors.sum(),
            errors @ features,
            squared_sum_grad - self_interaction_grad,
        ]


def in_shards(
    examples: DataFrame, num_examples: int, training: TrainingConfig
) -> DataFrame:
    """Repartition the examples into one shard per partition, regardless of input partitioning."""
    num_shards = math.ceil(num_examples / training.shard_examples)
    return examples.repartitionById(
        num_shards, pmod("content", lit(num_shards)).cast("int")
    )


def fit_factorization_machine(
    shards: DataFrame,
    values: np.ndarray,
    num_positives: int,
    num_examples: int,
    training: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model on all examples, as partitioned by :func:`in_shards`. Both classes must occur.

    A feature takes its entry in ``values`` when present, and is zero otherwise.
    """
    rng = np.random.default_rng(training.seed)
    num_features = len(values)
    # Row 0 holds the flattened parameters. Rows 1 and 2 hold Adam's moment estimates.
    state = np.zeros((3, 1 + num_features * (1 + training.rank)), np.float32)
    model = _model_from_parameters(state[0], num_features)
    positive_rate = np.float32(num_positives / num_examples)
    model.bias[:] = np.log(positive_rate / (1 - positive_rate))
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)

    num_rounds = min(
        training.rounds if num_examples > training.shard_examples else 1, training.steps
    )
    for start, stop in pairwise(
        np.linspace(1, training.steps + 1, num_rounds + 1, dtype=int)
    ):
        state = _train_averaging_round(
            shards, values, num_examples, training, state, range(start, stop), rng
        )
        (rng,) = rng.spawn(1)
    return _model_from_parameters(state[0], num_features)


def significant_residuals(
    examples: DataFrame, model: FactorizationMachine, values: np.ndarray
) -> DataFrame:
    """Return the examples with a non-negligible ``error`` (label minus predicted probability)."""

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in _chunks(batch)):
            features = (
                np.unpackbits(
                    _to_packed_matrix(chunk["bits"]), axis=1, count=len(values)
                )
                * values
            )
            errors = chunk["label"].to_numpy().astype(np.float32) - model.probabilities(
                features
            )
            yield chunk.append_column("error", pa.array(errors)).filter(
                abs(errors) > _NEGLIGIBLE_ERROR
            )

    schema = "content long, label int, bits binary, error float"
    return examples.select("content", "label", "bits").mapInArrow(
        compute_residuals, schema
    )


def pair_residual_scores(
    residuals: DataFrame, count: int, centres: np.ndarray
) -> np.ndarray:
    """Return each feature's highest chi-square score for residual bias over all its feature pairs.

    ``residuals`` holds ``count`` examples with their ``error``. Each feature bit is centred by
    subtracting its entry in ``centres``.
    """
    block_size = _BLOCK_FEATURES
    num_blocks = math.ceil(len(centres) / block_size)
    num_buckets = math.ceil(count / _LOT_EXAMPLES)
    if not num_blocks * num_buckets:
        return np.zeros(len(centres))
    block_centres = (
        np.pad(centres, (0, -len(centres) % block_size))
        .astype(np.float32)
        .reshape(num_blocks, block_size)
    )

    def sum_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        low, high, _ = (scalar.as_py() for scalar in key)
        sums = np.zeros((2, block_size, block_size), np.float32)
        for chunk in _chunks(bucket):
            left, right = (
                np.unpackbits(_to_packed_matrix(chunk[name]), axis=1, count=block_size)
                - block_centres[block]
                for name, block in (("left", low), ("right", high))
            )
            right *= chunk["error"].to_numpy()[:, None]
            sums[0] += left.T @ right
            sums[1] += np.square(left).T @ np.square(right)
        return pa.table({"low": [low], "high": [high], "sums": [sums.tobytes()]})

    def score_tile(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        low, high = (scalar.as_py() for scalar in key)
        partial_sums = (scalar.as_py() for batch in batches for scalar in batch["sums"])
        sums = sum(
            np.frombuffer(buffer, np.float32).astype(float) for buffer in partial_sums
        )
        scores, variances = sums.reshape(2, block_size, block_size)
        if low == high:
            np.fill_diagonal(scores, 0)
        chi_square = np.square(scores) / (variances + 1)
        for block, axis in ((low, 1), (high, 0)):
            features = block * block_size + np.arange(block_size)
            yield pa.record_batch(
                {"feature": features, "leaning": chi_square.max(axis=axis)}
            )

    def slice_block_bits(block_col: str) -> Column:
        return substring(
            "bits", col(block_col) * (block_size // 8) + 1, block_size // 8
        )

    feature_scores = (
        residuals.withColumn("low", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn("high", explode(sequence("low", lit(num_blocks - 1))))
        .withColumns(
            {"left": slice_block_bits("low"), "right": slice_block_bits("high")}
        )
        .withColumn("lot", pmod("content", lit(num_buckets)))
        .select("low", "high", "lot", "left", "right", "error")
        .groupBy("low", "high", "lot")
        .applyInArrow(sum_bucket, "low long, high long, sums binary")
        .groupBy("low", "high")
        .applyInArrow(score_tile, "feature long, leaning double")
        .groupBy("feature")
        .agg(F.max("leaning").alias("leaning"))
    )
    return (
        feature_scores.toArrow()
        .sort_by("feature")["leaning"]
        .to_numpy()[: len(centres)]
    )


def _model_from_parameters(
    parameters: np.ndarray, num_features: int
) -> FactorizationMachine:
    """Return a model backed by views of the flat ``parameters``, so it reflects in-place updates."""
    bias, weights, factors = np.split(parameters, [1, 1 + num_features])
    return FactorizationMachine(
        bias,
        weights,
        factors.reshape(num_features, len(factors) // (num_features or 1)),
    )


def _to_packed_matrix(bits: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array([np.frombuffer(row, np.uint8) for row in bits.to_pylist()])


def _chunks(rows: pa.Table | pa.RecordBatch) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        rows.slice(n, _EXAMPLES_AT_ONCE) for n in range(0, len(rows), _EXAMPLES_AT_ONCE)
    )


def _sample_minibatches(
    rng: np.random.Generator, count: int, size: int, steps: int
) -> Iterator[np.ndarray]:
    """Yield a random minibatch for each step.

    Examples not sampled in the first half of the steps are added to the batches of the second half.
    """
    unseen = np.ones(count, bool)
    for _ in range(steps // 2):
        batch = rng.integers(count, size=size)
        unseen[batch] = False
        yield batch
    for extra_indices in np.array_split(np.flatnonzero(unseen), steps - steps // 2):
        yield np.append(rng.integers(count, size=size), extra_indices)


def _train_averaging_round(
    shards: DataFrame,
    values: np.ndarray,
    num_examples: int,
    training: TrainingConfig,
    state: np.ndarray,
    steps: range,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train each shard for ``steps`` and return the weighted average of the resulting states.

    For each feature, a shard is weighted by its number of examples with that feature. Otherwise
    the updates to a rare feature would be diluted by the shards that never see it.
    """
    num_features = len(values)
    sizes = (1, num_features, num_features * training.rank)
    penalties = (
        0,
        training.weight_penalty / num_examples,
        training.factor_penalty / num_examples,
    )
    learning_rates = np.array(
        (training.weight_rate, training.weight_rate, training.factor_rate)
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (nonempty_batches := list(filter(len, batches))):
            return
        shard = pa.Table.from_batches(nonempty_batches).sort_by("content")
        packed_bits = _to_packed_matrix(shard["bits"])
        labels = shard["label"].to_numpy().astype(np.float32)
        parameters, first_moment, second_moment = local_state = state.copy()
        model = _model_from_parameters(parameters, num_features)
        penalty = np.repeat(np.float32(penalties), sizes)
        for step, batch in zip(
            steps,
            _sample_minibatches(rng, len(labels), training.batch_size, len(steps)),
        ):
            features = (
                np.unpackbits(packed_bits[batch], axis=1, count=num_features) * values
            )
            dropout_rates = rng.uniform(0, training.dropout, (len(batch), 1))
            features *= rng.random(features.shape, np.float32) >= dropout_rates
            gradient = np.concatenate(
                model.gradients(features, labels[batch]), axis=None
            )
            gradient += penalty * parameters
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (np.square(gradient) - second_moment)
            learning_rate = np.repeat(
                np.float32((1 - step / (training.steps + 1)) * learning_rates), sizes
            )
            parameters -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
        counts = np.unpackbits(packed_bits, axis=1, count=num_features).sum(
            axis=0, dtype=np.int64
        )
        weights = np.tile(
            np.concatenate(([len(labels)], counts, counts.repeat(training.rank))),
            len(local_state),
        )
        yield pa.record_batch(
            {
                "place": np.arange(local_state.size),
                "value": local_state.ravel(),
                "votes": weights,
            }
        )

    shard_states = shards.mapInArrow(train_shard, "place long, value float, votes long")
    weighted_mean = try_divide(
        F.sum(col("value").cast("double") * col("votes")), F.sum("votes")
    )
    means = (
        shard_states.groupBy("place")
        .agg(coalesce(weighted_mean, avg("value")).alias("mean"))
        .toArrow()
    )
    return (
        means.sort_by("place")["mean"]
        .to_numpy()
        .astype(np.float32)
        .reshape(state.shape)
    )
