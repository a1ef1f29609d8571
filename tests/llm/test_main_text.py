"""Tests for main text extraction, using synthetic pages, some of them deliberately malformed."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from skytally.llm import main_text
from skytally.llm.queries import run_main_texts
from skytally.llm.rows import read_corpus_table
from skytally.llm.tree_model import Forest, TreeModel
from tests.comparing import assert_rows
from tests.llm import corpus

PAGES_SCHEMA = "page_id long, html string, expected string"

LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}</header>{start}"
    "<aside>{short}</aside>{rest}<footer>{short}</footer></article>"
    "<section id=comments><article><p>{long}</p></article></section></main>"
    "<footer>{short}</footer>",
    "<div class=page><div id=topMenu>{menu}</div><div class='post has-comments'>{title}{start}"
    "<span class=sponsored>{short}</span>"
    "<div class='ad-slot'>{short}</div>{rest}<form><p>{short}</p><input></form></div>"
    "<div class=comments><p>{long}<p>{long}</div></div><div class=cookie-notice>{short}</div>",
    "<div class=x1>{menu}</div><div class=x2><div class=x3>{title}{start}{rest}</div>"
    "<div class=x4><h3>{short}</h3>{menu}</div><div class=x5><div><p>{long}</div></div></div>",
    "<table><tr><td>{menu}<td>{title}{start}{rest}<td>{short}<tr><td colspan=3>{short}</table>",
    "<form><div>{menu}</div><div>{title}<section>{start}</section><section>{rest}</section></div>"
    "<div>{short}</div></form>",
]


def generate_labelled_pages(rng, num_pages):
    rows = []
    for page_id in range(num_pages):
        blocks = [
            corpus.generate_text(rng, num_words)
            for num_words in (6, 60, 2, 40, 4, 5, rng.randrange(30, 90))
        ]
        page = LAYOUTS[page_id % len(LAYOUTS)].format(
            title=f"<h1>{blocks[0]}</h1>",
            start="<p>{}</p><p>{}</p>".format(*blocks[1:3]),
            rest="<p>{}<ul><li>{}<li>{}</ul><p>{}</p>".format(*blocks[3:]),
            menu="<ul>"
            + "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(5))
            + "</ul>",
            short=corpus.generate_text(rng, 9),
            long=corpus.generate_text(rng, rng.randrange(20, 70)),
        )
        rows.append((page_id, page, "\n".join(blocks)))
    return rows


def compute_accuracy(pages, model):
    rows = main_text.extract_main_text(pages, model).collect()
    return sum(row.text == row.expected for row in rows) / len(rows)


@pytest.fixture(scope="module")
def sample_model(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages")
    return main_text.fit_extractor(pages, main_text.semantic_main_text())


def test_sum_product_marginals_match_brute_force():
    rng = np.random.default_rng(5)
    parents = np.array([-1, 0, 1, 1, 3, 0, -1, -1, 7])
    features = rng.integers(6, size=(9, 2))
    types = rng.integers(3, size=9)
    model = TreeModel(rng.normal(size=6), rng.normal(size=(3, 2, 2)))

    states = np.array(list(product((0, 1), repeat=9)))
    children = np.flatnonzero(parents >= 0)
    pairwise_scores = model.couplings[
        types[children], states[:, parents[children]], states[:, children]
    ]
    probabilities = np.exp(
        states @ model.weights[features].sum(axis=1) + pairwise_scores.sum(axis=1)
    )
    probabilities /= probabilities.sum()

    node_marginals, edge_marginals = model.marginals(Forest(parents, features, types))
    assert node_marginals == pytest.approx(probabilities @ states)
    only_parent_positive = states[:, parents[children]] * (1 - states[:, children])
    assert edge_marginals[children, 1, 0] == pytest.approx(
        probabilities @ only_parent_positive
    )


def test_model_trains_from_scratch_on_labelled_pages(spark, draw):
    train_pages, held_out_pages = (
        spark.createDataFrame(generate_labelled_pages(draw, 100), PAGES_SCHEMA)
        for _ in range(2)
    )
    untrained_model = main_text.blank_model()
    assert compute_accuracy(held_out_pages, untrained_model) == 0
    assert (
        compute_accuracy(
            held_out_pages,
            main_text.fit_extractor(train_pages, col("expected"), untrained_model),
        )
        > 0.95
    )


def test_sample_model_generalises_to_unseen_layouts(spark, draw, sample_model):
    assert (
        compute_accuracy(
            spark.createDataFrame(generate_labelled_pages(draw, 100), PAGES_SCHEMA),
            sample_model,
        )
        > 0.95
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in corpus.read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(run_main_texts(spark, sample_dir), expected)


def test_handles_edge_case_and_malformed_html(spark, sample_model):
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("just  text", "just text"),
        ("<title>T</title><script>'</p>'</script><style>p{}</style><!-- <p>no -->", ""),
        ("<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>", ""),
        ("<P>a &lt;b&gt;&nbsp;&#233;&#x1F600;", "a <b> é😀"),
        ("<p>w<B>or</b>d\n 1 < 2<br>next<span hidden>no</span>", "word 1 < 2\nnext"),
        (
            "<p title='a > b'>in<svg><text>no</text></svg>line<button>Go</button></div>",
            "inline",
        ),
        (
            "<article><p>kept<p hidden>unseen</p><p>too</article><script>open",
            "kept\ntoo",
        ),
        ("<p>&#" + "9" * 5000 + "; &#0000000065;", "\ufffd A"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>start" + "<a b='" * 100_000, "start"),
        ("<article>" + "<p>again" * 30_000, "\n".join(["again"] * 30_000)),
    ]
    pages = spark.createDataFrame([(None, *case) for case in cases], PAGES_SCHEMA)
    rows = main_text.extract_main_text(
        corpus.with_colliding_columns(pages), sample_model
    ).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]
    corpus.assert_colliding_columns_preserved(rows)


def test_empty_input_returns_prior_model_and_no_rows(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    model = main_text.fit_extractor(pages, main_text.semantic_main_text())
    assert (model.weights == main_text.prior_model().weights).all()
    assert main_text.extract_main_text(pages, model).collect() == []
