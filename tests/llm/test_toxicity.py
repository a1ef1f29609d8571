"""Toxicity classifier tests. All insults and target groups are synthetic."""

import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from skytally.llm import factorization
from skytally.llm.factorization import FactorizationMachine, TrainingConfig
from skytally.llm.queries import run_toxicity_scores
from skytally.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"


def predict_scores(spark, model, texts):
    scored_df = score_toxicity(corpus.documents(spark, texts), model).orderBy("doc_id")
    return np.array([row.score for row in scored_df.collect()])


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 5, (5, 3))))
    x = rng.normal(size=(4, 5)) / 2
    labels = np.array([0, 1, 1, 0])
    pairs = combinations(range(5), 2)
    logits = fm.bias + x @ fm.weights
    logits += sum(fm.factors[i] @ fm.factors[j] * x[:, i] * x[:, j] for i, j in pairs)
    assert fm.probabilities(x) == pytest.approx(1 / (1 + np.exp(-logits)))

    def log_loss():
        return -np.log(abs(1 - labels - fm.probabilities(x))).mean()

    gradient = fm.gradients(x, labels)[2][1, 2]
    initial_loss = log_loss()
    fm.factors[1, 2] += 1e-6
    assert (log_loss() - initial_loss) / 1e-6 == pytest.approx(gradient, rel=1e-3)


def test_learns_interactions_that_are_not_linearly_separable(spark, draw):
    # Each insult is toxic when paired with one group and non-toxic with the other (XOR).
    pairs = [("snorp", "elves", 1), ("snorp", "gnomes", 0)]
    pairs += [("yuck", "gnomes", 1), ("yuck", "elves", 0)]
    cases = pairs * 400
    texts = [
        f"{insult} {corpus.generate_text(draw, 12)} {group}"
        for insult, group, _ in cases
    ]
    y_true = np.array([case[2] for case in cases])
    labels = spark.createDataFrame(
        list(enumerate(y_true[:1200].tolist())), LABELS_SCHEMA
    )

    def evaluate_accuracy(rank):
        model = fit_toxicity_model(
            corpus.documents(spark, texts), labels, training=TrainingConfig(rank)
        )
        return (
            (predict_scores(spark, model, texts[1200:]) >= 0.5) == y_true[1200:]
        ).mean()

    assert evaluate_accuracy(TrainingConfig().rank) > 0.95
    assert evaluate_accuracy(0) < 0.8


def test_learns_interactions_of_terms_ranked_low_by_frequency_and_label_correlation(
    spark, draw
):
    pairs = [
        ("snorp elves", 1),
        ("snorp gnomes", 0),
        ("yuck gnomes", 1),
        ("yuck elves", 0),
    ] * 400
    # Over 512 terms are more frequent than these four, and over 1,536 correlate more strongly
    # with the label by chance.
    common_terms = " ".join(f"w{n}" for n in range(600))
    texts = [
        " ".join((pair, common_terms, *draw.sample(corpus.WORDS, 12)))
        for pair, _ in pairs
    ]
    y_true = np.array([toxic for _, toxic in pairs])
    labels = spark.createDataFrame(
        list(enumerate(y_true[:1200].tolist())), LABELS_SCHEMA
    )
    model = fit_toxicity_model(corpus.documents(spark, texts), labels)
    assert (
        (predict_scores(spark, model, texts[1200:]) >= 0.5) == y_true[1200:]
    ).mean() > 0.95


def test_learns_interactions_across_shards(spark, draw):
    pairs = [
        ("snorp elves", 1),
        ("snorp gnomes", 0),
        ("yuck gnomes", 1),
        ("yuck elves", 0),
    ] * 400
    texts = [f"{pair} {corpus.generate_text(draw, 12)}" for pair, _ in pairs]
    y_true = np.array([toxic for _, toxic in pairs])
    labels = spark.createDataFrame(
        list(enumerate(y_true[:1200].tolist())), LABELS_SCHEMA
    )
    config = TrainingConfig(shard_examples=300)
    model = fit_toxicity_model(corpus.documents(spark, texts), labels, training=config)
    assert (
        (predict_scores(spark, model, texts[1200:]) >= 0.5) == y_true[1200:]
    ).mean() > 0.95


def test_every_example_updates_weights_even_with_few_steps(spark):
    rows = [(n, n % 2, bytes(np.packbits(np.arange(90) == n))) for n in range(90)]
    config = TrainingConfig(steps=4, batch_size=2, shard_examples=30, rounds=2)
    examples = spark.createDataFrame(rows, "content long, label int, bits binary")
    shards = factorization.in_shards(examples, 90, config)
    values = np.ones(90, np.float32)
    fm = factorization.fit_factorization_machine(
        shards, values, 45, 90, replace(config, dropout=0)
    )
    assert np.sign(fm.weights).tolist() == [-1, 1] * 45


def test_pair_residual_scores_aggregate_across_batches_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(factorization, "_LOT_EXAMPLES", 70)
    rng = np.random.default_rng(2)
    features = rng.random((200, 601)) < 0.3
    residuals = rng.uniform(-1, 1, 200)
    rows = zip(
        range(200), residuals.tolist(), map(bytes, np.packbits(features, axis=1))
    )
    residuals_df = spark.createDataFrame(
        list(rows), "content long, error float, bits binary"
    )

    centred = features - features.mean(axis=0)
    weighted = centred * residuals[:, None]
    expected = np.square(centred.T @ weighted) / (
        np.square(centred).T @ np.square(weighted) + 1
    )
    np.fill_diagonal(expected, 0)
    actual = factorization.pair_residual_scores(
        residuals_df, 200, features.mean(axis=0)
    )
    assert actual == pytest.approx(expected.max(axis=0), rel=1e-4)


def test_ranks_held_out_sample_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pd.DataFrame(corpus.read_rows(sample_dir, "labels"))
    scored_df = (
        run_toxicity_scores(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("doc_id")
    )
    test_df = scored_df[scored_df["held_out"]].merge(labels)
    toxic_scores, clean_scores = (
        test_df["score"][test_df["toxic"] == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85
    assert (test_df["predicted"] == test_df["toxic"]).mean() > 0.9

    held_out = np.array(
        [zlib.crc32(str(n).encode()) % 5 == 0 for n in labels["doc_id"]]
    )
    labels["toxic"] ^= held_out
    docs = pd.DataFrame(corpus.read_rows(sample_dir, "documents"))[["doc_id", "text"]]
    rescored_df = run_toxicity_scores(
        spark, corpus.write_tables(tmp_path, documents=docs, labels=labels)
    )
    assert [row.score for row in sorted(rescored_df.collect())] == pytest.approx(
        scored_df["score"].tolist()
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, draw):
    texts = [
        corpus.generate_text(draw, 30) + " snorp yuck" * (n % 5 == 0)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
    ]
    train_df = corpus.documents(spark, [*texts, "Snorp!", None])
    model = fit_toxicity_model(
        train_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=250
    )

    filler = f"{texts[1]} " * 10_000
    rows = [
        (1, None),
        (2, ""),
        (3, filler),
        (4, filler + "“SNORP” yuck"),
        *[(None, texts[2])] * 2,
    ]
    docs = corpus.with_colliding_columns(
        spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA)
    )
    non_toxic_rows = drop_toxic(docs, model).collect()
    assert [row.doc_id for row in non_toxic_rows] == [1, 2, 3, None, None]
    corpus.assert_colliding_columns_preserved(non_toxic_rows)
    assert len(predict_scores(spark, model, [])) == 0


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 0), (1, 1)], 0.5)],
)
def test_insufficient_labels_produce_constant_score(spark, labels, expected):
    docs = corpus.documents(spark, ["one", "two"])
    model = fit_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert predict_scores(spark, model, ["one", None]) == pytest.approx(
        [expected] * 2, abs=0.05
    )
