"""Tests for benchmark contamination detection, using synthetic items and perturbed copies."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.contamination import (
    LeakSearchConfig,
    lcs_length,
    drop_leaks,
    find_leaks,
)
from skytally.llm.latent import fit_space, term_ids
from skytally.llm.queries import run_benchmark_leaks
from tests.comparing import assert_rows
from tests.llm import corpus

ITEMS_SCHEMA = "item_id long, text string"


def collect_leak_pairs(leaks):
    return {(row.doc_id, row.item_id) for row in leaks.collect()}


def paraphrase(rng, text, edit_rate):
    """Replace, drop or add a filler after each word with probability ``edit_rate``."""
    edits = (
        lambda word: corpus.generate_text(rng, 1),
        lambda word: "",
        lambda word: f"{word} indeed",
    )
    return " ".join(
        rng.choice(edits)(w) if rng.random() < edit_rate else w for w in text.split()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_length_matches_dynamic_programming_reference(pattern, text):
    dp = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, left in enumerate(pattern):
        for j, right in enumerate(text):
            best_without_match = max(dp[i, j + 1], dp[i + 1, j])
            dp[i + 1, j + 1] = max(dp[i, j] + (left == right), best_without_match)
    assert lcs_length(pattern, text) == dp[-1, -1]


def test_randomised_svd_recovers_top_singular_vectors(spark, draw):
    topics = [draw.sample(range(90), 6) for _ in range(4)]
    passages = (
        draw.choices(draw.choice(topics), k=20) + [draw.randrange(95)]
        for _ in range(300)
    )
    rows = [(passage, 0.5) for passage in passages]
    terms, idf = np.arange(90), np.linspace(1, 2, 90)
    space = fit_space(
        spark.createDataFrame(rows, ["terms", "weight"]), terms, idf, rank=4
    )

    matrix = np.array([np.bincount(row, minlength=95)[:90] for row, _ in rows]) * idf
    _, singular_values, right_vectors = np.linalg.svd(
        0.5 * matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    components = space.loadings[:-1] / idf[:, None] * singular_values[:4]
    assert abs(right_vectors[:4] @ components) == pytest.approx(np.eye(4), abs=1e-2)


def test_latent_space_is_fitted_on_all_document_passages(spark, draw):
    words = [f"w{n}" for n in range(45)]
    texts = [draw.choices(range(45), k=draw.randrange(100)) for _ in range(700)]
    docs = corpus.documents(spark, [" ".join(words[n] for n in text) for text in texts])
    terms = term_ids(pa.array(words[:40]))[0]
    idf = np.linspace(1, 2, 40)
    empty_term_lists = spark.createDataFrame([], "terms array<long>, weight double")
    space = fit_space(
        empty_term_lists, terms, idf, rank=40, docs=docs, passage_terms=32
    )

    passages = []
    for text in texts:
        length, num_passages = len(text), max(-(-len(text) // 32), 1)
        passages += [
            text[length * n // num_passages : length * (n + 1) // num_passages]
            for n in range(num_passages)
        ]
    matrix = (
        np.array([[row.count(term) for term in range(40)] for row in passages]) * idf
    )
    matrix /= (
        np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
        * len(passages) ** 0.5
    )
    left_vectors = matrix @ (space.loadings[:-1] / idf[:, None])
    assert left_vectors.T @ left_vectors == pytest.approx(np.eye(40), abs=1e-4)


def test_cosine_similarity_is_independent_of_other_document_ids(spark, draw):
    item = draw.sample(corpus.WORDS, 20)
    benchmark = spark.createDataFrame([(0, " ".join(item))], ITEMS_SCHEMA)
    clean_texts = [" ".join(draw.choices(item, k=5)) for _ in range(1500)]

    def compute_cosine(other_texts):
        docs = corpus.documents(spark, [" ".join(item[:17]), *other_texts])
        (leak,) = find_leaks(docs, benchmark).collect()
        return leak.cosine

    assert compute_cosine(clean_texts) == pytest.approx(
        compute_cosine(clean_texts[::-1]), abs=2e-6
    )


@pytest.mark.parametrize("items", [60, 1000])
def test_retrieval_reaches_90_percent_recall_against_exhaustive_search(
    spark, draw, items
):
    texts = [corpus.generate_text(draw, draw.randint(15, 60)) for _ in range(items)]
    injected_texts = [
        paraphrase(draw, texts[n % 60], n % 4 / 10) for n in range(120)
    ] + [""] * 120
    doc_texts = [
        f"{corpus.generate_text(draw, 70)} {text} {corpus.generate_text(draw, 50)}"
        for text in injected_texts
    ]
    docs = corpus.documents(spark, doc_texts)
    benchmark = spark.createDataFrame(list(enumerate(texts)), ITEMS_SCHEMA)

    retrieved_pairs = collect_leak_pairs(find_leaks(docs, benchmark))
    exhaustive_pairs = collect_leak_pairs(
        find_leaks(docs, benchmark, LeakSearchConfig(min_cosine=-2))
    )
    assert retrieved_pairs <= exhaustive_pairs <= {(n, n % 60) for n in range(120)}
    assert (
        len(retrieved_pairs) >= 0.9 * len(exhaustive_pairs)
        and len(exhaustive_pairs) >= 110
    )
    assert {(n, n % 60) for n in range(0, 120, 4)} <= retrieved_pairs


def test_loose_paraphrase_is_flagged_only_with_answer(spark, draw):
    clauses = [" ".join(draw.sample(corpus.WORDS[300:], 8)) for _ in range(3)]
    reordered = " ".join(reversed(clauses))
    docs = corpus.documents(
        spark, [f"{reordered}? Forty-two!", f"{reordered}? Nine.", "Forty two"]
    )
    item = ("q", " ".join(clauses), "forty two")
    benchmark = spark.createDataFrame([item], ["item_id", "text", "answer"])
    leaks = find_leaks(docs, benchmark).select(
        "doc_id", "item_id", "subsequence", "answer_found"
    )
    assert_rows(leaks, [(0, "q", 1 / 3, True)])


def test_short_question_is_flagged_only_with_answer(spark, draw):
    items = [(0, "Who rules Zorblat?", "Queen Quixley"), (1, "Red or blue?", "blue")]
    items += [
        (2, "Who rules Zorblat?", None),
        (3, "Name five moons", "Ax, Ex, Ix, Ox and Ux"),
    ]
    filler = corpus.generate_text(draw, 200)
    contaminated_texts = [
        f"{filler} WHO rules Zorblat? Answer: Queen Quixley",
        f"Red or blue? {filler} Blue",
    ]
    contaminated_texts += ["Name the five moons: Ax, Ex, Ix, Ox, Ux"]
    clean_texts = [
        "Who rules Zorblat? A queen.",
        "Queen Quixley, who rules",
        "Zorblat",
        "Red or blue?",
    ]
    docs = corpus.documents(spark, contaminated_texts + clean_texts)
    benchmark = spark.createDataFrame(items, f"{ITEMS_SCHEMA}, answer string")
    assert collect_leak_pairs(find_leaks(docs, benchmark)) == {(0, 0), (1, 1), (2, 3)}
    decontaminated = drop_leaks(docs, benchmark.filter("item_id < 3"))
    assert_rows(
        decontaminated.select("text"),
        [(text,) for text in (contaminated_texts[2], *clean_texts)],
    )


def test_quotation_is_flagged_unless_too_short_or_reordered(spark, draw):
    items = [draw.sample(corpus.WORDS[300:], 60) for _ in range(40)]
    quote_length = 16
    quotes = [item[n : n + quote_length] for n, item in enumerate(items)]
    negatives = [*(quote[1:] for quote in quotes), *(quote[::-1] for quote in quotes)]
    texts = [
        " ".join(
            (
                corpus.generate_text(draw, draw.randrange(40, 60)),
                *words,
                corpus.generate_text(draw, 50),
            )
        )
        for words in quotes + negatives
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    actual = collect_leak_pairs(find_leaks(corpus.documents(spark, texts), benchmark))
    assert actual == {(n, n) for n in range(len(items))}


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalised_texts(table_name, id_column):
        rows = corpus.read_rows(sample_dir, table_name)
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    docs = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    expected = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    assert (
        collect_leak_pairs(run_benchmark_leaks(spark, sample_dir)) == expected != set()
    )


def test_handles_edge_case_rows_with_multi_block_benchmark(spark, draw, either_join):
    short_item, long_item, filler = (
        corpus.generate_text(draw, num_words) for num_words in (12, 300, 100_000)
    )
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, filler),
        (4, "too short"),
        *[(None, "nothing here")] * 2,
    ]
    contaminated_rows = [
        (3, f"{filler} {short_item}"),
        (None, short_item.upper().replace(" ", "!\n")),
        (5, long_item[:700]),
    ]
    docs = spark.createDataFrame(
        [*clean_rows, *contaminated_rows, contaminated_rows[-1]],
        corpus.DOCUMENTS_SCHEMA,
    )
    benchmark = corpus.with_colliding_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA)
    )

    docs = corpus.with_colliding_columns(docs)
    decontaminated = drop_leaks(
        docs, benchmark, LeakSearchConfig(block_parts=3)
    ).collect()
    assert_rows([(row.doc_id, row.text) for row in decontaminated], clean_rows)
    corpus.assert_colliding_columns_preserved(decontaminated)


def test_blocks_within_broadcast_limit_run_in_single_pass(spark, draw):
    texts = [" ".join(draw.sample(corpus.WORDS, 20)) for _ in range(8)]
    clean_text = corpus.generate_text(draw, 50)
    docs = corpus.documents(spark, [*texts, clean_text])
    benchmark = spark.createDataFrame(list(enumerate(texts)), ITEMS_SCHEMA)

    decontaminated = drop_leaks(docs, benchmark, LeakSearchConfig(block_parts=4))
    assert_rows(decontaminated, [(8, clean_text)])
    plan = decontaminated._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


def test_handles_empty_documents_or_benchmark(spark, draw):
    docs = corpus.documents(spark, [corpus.generate_text(draw, 20)])
    empty_docs = corpus.documents(spark, [])
    assert find_leaks(empty_docs, docs.toDF("item_id", "text")).collect() == []
    assert drop_leaks(docs, empty_docs.toDF("item_id", "text")).count() == 1
