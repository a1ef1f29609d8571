"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node is classified as content or boilerplate from its own features and a pairwise potential
that encourages parent and child to agree. As a result, a two-word paragraph inside an article is
kept, while a long reader comment inside a boilerplate container is dropped.
"""

from collections.abc import Iterable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from skytally.llm import dom
from skytally.llm.arrays import run_offsets, text_slices
from skytally.llm.rows import bounded_sample, clean_text
from skytally.llm.tree_model import Forest, TreeModel, fit_tree_model

MAX_PAGES = 500
STEPS = 60
PRIOR_PRECISION = 0.05

_FEATURE_OFFSETS = dict(
    zip(dom.FEATURES, run_offsets(np.array(list(dom.FEATURES.values()))))
)
_WEIGHT_COUNT = sum(dom.FEATURES.values())

# Prior log odds that a node is content, by feature and value.
_PRIOR_ODDS = {
    "kind": {dom.FURNITURE: -4},
    "name": {dom.NAMED_FURNITURE: -4},
    "place": {
        dom.BEFORE: -2,
        dom.AROUND: -4,
        dom.CORE: 14,
        dom.FENCED: -6,
        dom.AFTER: -2,
    },
    "links": {2: -1},
}
_PRIOR_DISAGREEMENT = -4.0


def blank_model() -> TreeModel:
    """Return a zero-initialised model for training on labelled pages alone."""
    return TreeModel(np.zeros(_WEIGHT_COUNT), np.zeros((dom.FEATURES["kind"], 2, 2)))


def prior_model() -> TreeModel:
    """Return the heuristic prior, which decides cases that the labelled pages do not cover."""
    model = blank_model()
    for feature, odds_by_value in _PRIOR_ODDS.items():
        for value, odds in odds_by_value.items():
            model.weights[_FEATURE_OFFSETS[feature] + value] = odds
    model.couplings[:, 0, 1] = model.couplings[:, 1, 0] = _PRIOR_DISAGREEMENT
    return model


def semantic_main_text(html_col: str = "html") -> Column:
    """Extract the main text of pages that mark it with a single ``article`` or ``main`` element.

    Returns null for all other pages. The result provides training labels without manual annotation.
    """

    def extract_semantic_text(page: str) -> str | None:
        nodes = dom.parse(page)
        in_boilerplate = [False]
        for node in nodes[1:]:
            in_boilerplate.append(
                in_boilerplate[node.parent] or dom.is_boilerplate(node)
            )
        articles, mains = (
            [
                n
                for n, node in enumerate(nodes)
                if node.kind == kind and not in_boilerplate[n]
            ]
            for kind in (dom.ARTICLE, dom.MAIN)
        )
        content_indices = set(articles or mains)
        if len(content_indices) != 1:
            return None
        for n, node in enumerate(nodes):
            if node.parent in content_indices and not in_boilerplate[n]:
                content_indices.add(n)
        return _join_node_text(nodes[n] for n in sorted(content_indices))

    @arrow_udf("string")
    def extract_semantic_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_semantic_text(page.as_py()) for page in pages], pa.string()
        )

    return extract_semantic_texts(clean_text(html_col))


def fit_extractor(
    pages: DataFrame,
    main_text: Column,
    prior: TreeModel | None = None,
    max_pages: int = MAX_PAGES,
    prior_precision: float = PRIOR_PRECISION,
    steps: int = STEPS,
) -> TreeModel:
    """Train on the ``html`` of up to ``max_pages`` pages, sampled by a hash of ``page_id``.

    ``main_text`` holds a page's content blocks, one per line, or null if it is unlabelled. Each
    page is used twice: as is, and without semantic tags and names, to mimic sites that use neither.
    If no pages are labelled, returns ``prior``, which defaults to :func:`prior_model`.
    """

    @arrow_udf("array<binary>")
    def build_examples(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(htmls.to_pylist(), texts.to_pylist())
        examples = [
            [] if text is None else _build_training_examples(html, text)
            for html, text in pairs
        ]
        return pa.array(examples, pa.list_(pa.binary()))

    sample = bounded_sample(pages, "page_id", max_pages)
    rows = sample.select(build_examples(clean_text("html"), main_text)).collect()
    width = len(dom.FEATURES) + 2
    examples = sorted(example for (page_examples,) in rows for example in page_examples)
    trees = [
        np.frombuffer(example, np.int32).reshape(-1, width) for example in examples
    ]
    if not trees:
        return prior or prior_model()
    forest = _build_forest([tree[:, :-1] for tree in trees])
    labels = np.concatenate(trees)[:, -1]
    return fit_tree_model(
        forest, labels, prior or prior_model(), prior_precision, steps
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with each page's blocks whose content probability exceeds 0.5.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines in document order. A ``br`` element ends a block.

    Null or empty ``html`` gives empty text. Long, deeply nested and malformed pages are parsed in
    full, in linear time. Ids are unused and may be null or duplicated. An existing ``text`` is
    overwritten, other columns pass through, and empty input gives empty output.
    """

    @arrow_udf("string")
    def extract_texts(htmls: pa.Array) -> pa.Array:
        texts = []
        for part in text_slices(htmls):
            trees = [dom.parse(html) for html in htmls[part].to_pylist()]
            marginals, _ = model.marginals(
                _build_forest([_node_feature_table(nodes) for nodes in trees])
            )
            is_content = iter((marginals > 0.5).tolist())
            texts += [
                _join_node_text(node for node in nodes if next(is_content))
                for nodes in trees
            ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_texts(clean_text("html")))


def _join_node_text(nodes: Iterable[dom.Node]) -> str:
    return "\n".join(node.text for node in nodes if node.text)


def _node_feature_table(nodes: list[dom.Node]) -> np.ndarray:
    """Return one row per node: its parent index followed by its features."""
    return np.column_stack(([node.parent for node in nodes], dom.features(nodes)))


def _build_forest(tables: list[np.ndarray]) -> Forest:
    sizes = np.array(list(map(len, tables)))
    rows = np.concatenate(tables)
    parents = np.where(
        rows[:, 0] < 0, -1, rows[:, 0] + np.repeat(run_offsets(sizes)[:-1], sizes)
    )
    # Use the child node's kind as the edge type.
    return Forest(parents, rows[:, 1:] + list(_FEATURE_OFFSETS.values()), rows[:, 1])


def _build_training_examples(html: str, main_text: str) -> list[bytes]:
    """Serialise a page's feature table and label column, with and without semantic markup."""
    nodes = dom.parse(html)
    semantic_kinds = (dom.ARTICLE, dom.MAIN, dom.FURNITURE)
    stripped_nodes = [
        replace(
            node,
            name=dom.UNNAMED,
            kind=dom.CONTAINER if node.kind in semantic_kinds else node.kind,
        )
        for node in nodes
    ]
    labels = _label_nodes(
        nodes, {" ".join(line.split()) for line in main_text.split("\n")}
    )
    tables = (
        np.column_stack((_node_feature_table(variant), labels))
        for variant in (nodes, stripped_nodes)
    )
    return [table.astype(np.int32).tobytes() for table in tables]


def _label_nodes(nodes: list[dom.Node], blocks: set[str]) -> list[bool]:
    """Label ``blocks`` and their ancestors, up to the lowest common ancestor, as content."""
    match_counts = [
        int(node.kind == dom.TEXT and node.text in blocks) for node in nodes
    ]
    for n in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[n].parent] += match_counts[n]
    wrappers = {
        node.parent
        for node, count in zip(nodes, match_counts)
        if count == match_counts[0]
    }
    return [count > 0 and n not in wrappers for n, count in enumerate(match_counts)]
