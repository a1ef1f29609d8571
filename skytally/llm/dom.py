"""Parse HTML into a tree of block elements and text blocks, and extract features for each node.

Inline markup is flattened into the surrounding text. Content that browsers do not render as
text, such as scripts, styles and form controls, is dropped.
"""

import re
from bisect import bisect
from dataclasses import dataclass
from html import unescape

PARAGRAPH, HEADLINE, CONTAINER, ARTICLE, MAIN, FURNITURE, TEXT = range(7)

_TAG_KINDS = {
    **dict.fromkeys(
        """address blockquote caption dd dl dt figcaption h2 h3 h4 h5 h6 li ol p pre summary
        ul""".split(),
        PARAGRAPH,
    ),
    "h1": HEADLINE,
    **dict.fromkeys(
        "center details div figure hgroup section table tbody td tfoot th thead tr".split(),
        CONTAINER,
    ),
    "article": ARTICLE,
    "main": MAIN,
    **dict.fromkeys(
        "aside dialog fieldset footer form header menu nav".split(), FURNITURE
    ),
}
_BREAK_TAGS = frozenset("body br hr".split())
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.I)
    for name in "iframe noscript script style textarea title".split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that prevent closing them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
# As in browsers, elements that are nested deeper than this become siblings.
_MAX_DEPTH = 256

# Every alternative can also end at the end of input, so malformed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.S,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Modifier classes such as has-comments do not describe the element's role.
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_][\w-]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"(?:^|[\"'])\s+hidden(?![^\s=/])|display\s*:\s*none|visibility\s*:\s*hidden"
)

# Attribute keywords that commonly identify boilerplate and article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
UNNAMED, NAMED_ARTICLE, NAMED_FURNITURE = range(3)

BEFORE, AROUND, CORE, INSIDE, FENCED, AFTER = range(6)
_LENGTH_THRESHOLDS = (25, 100, 400)
_LINK_DENSITY_THRESHOLDS = (0.3, 0.7)

# Node features and their cardinalities.
FEATURES = {"kind": 7, "name": 3, "place": 6, "length": 4, "links": 3, "headline": 2}


@dataclass(slots=True)
class Node:
    parent: int
    kind: int
    name: int = UNNAMED
    text: str = ""
    # These three fields are aggregated over the node and its descendants.
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with parents before children and the root first."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        closing, tag, attributes = match.groups("")
        tag, position = tag.lower(), match.end()
        if closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_END:
            position = _RAW_TEXT_END[tag].search(html, position).end()
        else:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_block()

    nodes = builder.nodes
    for node in nodes[:0:-1]:
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.has_headline |= node.has_headline
    return nodes


def is_boilerplate(node: Node) -> bool:
    """Return whether the node's tag or attributes mark it as boilerplate, such as a menu or ad."""
    return node.kind == FURNITURE or node.name == NAMED_FURNITURE


def features(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return a tuple of :data:`FEATURES` values for each node."""
    return [
        (
            node.kind,
            node.name,
            position,
            bisect(_LENGTH_THRESHOLDS, node.chars),
            bisect(_LINK_DENSITY_THRESHOLDS, node.link_chars / (node.chars or 1)),
            node.has_headline,
        )
        for node, position in zip(nodes, _classify_positions(nodes))
    ]


def _classify_positions(nodes: list[Node]) -> list[int]:
    """Classify each node's position relative to the content root.

    Boilerplate subtrees inside the content root are marked ``FENCED``.
    """
    root = _find_content_root(nodes)
    positions = [BEFORE] * root + [CORE] + [AFTER] * (len(nodes) - root - 1)
    for index in range(root + 1, len(nodes)):
        node = nodes[index]
        if node.parent < root:
            break
        positions[index] = (
            FENCED
            if positions[node.parent] == FENCED or is_boilerplate(node)
            else INSIDE
        )
    while root:
        root = nodes[root].parent
        positions[root] = AROUND
    return positions


def _find_content_root(nodes: list[Node]) -> int:
    """Find the element with the most direct body text, expanded to its article or headline."""
    weights = [1.0] * len(nodes)
    text_scores = [0.0] * len(nodes)
    containers = [0] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        is_content = node.kind in (ARTICLE, MAIN) or node.name == NAMED_ARTICLE
        weights[index] = weights[node.parent] * (
            0.001 if is_boilerplate(node) else 4 if is_content else 1
        )
        is_text_block = node.kind in (PARAGRAPH, HEADLINE, TEXT)
        containers[index] = containers[node.parent] if is_text_block else index
        if node.kind == TEXT:
            container = nodes[containers[index]]
            # Treat a plain container that wraps a single block as a paragraph.
            is_plain = (container.kind, container.name) == (CONTAINER, UNNAMED)
            is_wrapper = is_plain and container.chars == node.chars
            target = max(container.parent, 0) if is_wrapper else containers[index]
            text_scores[target] += (node.chars - node.link_chars) * weights[index]

    def score_node(index: int) -> float:
        return text_scores[index] * (4 if index and nodes[index].has_headline else 1)

    best = max(range(len(nodes)), key=score_node)
    # Boilerplate can be the root (a form may wrap the whole page), but not a short footer snippet.
    if (
        weights[best] < 1
        and not nodes[best].has_headline
        and nodes[best].chars < _LENGTH_THRESHOLDS[-1]
    ):
        return 0
    ancestor_path, index = [], best
    while index > 0:
        ancestor_path.append(index)
        index = nodes[index].parent
    articles = (n for n in ancestor_path if nodes[n].kind == ARTICLE)
    headline_or_main = (
        n for n in ancestor_path[:3] if nodes[n].has_headline or nodes[n].kind == MAIN
    )
    return next(articles, next(headline_or_main, best))


def _decode_entities(raw: str) -> str:
    # Python rejects integers with thousands of digits. Truncated to eight, they stay out of range.
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", raw))


def _classify_attributes(attributes: str) -> int:
    if not attributes:
        return UNNAMED
    names = _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if words & _BOILERPLATE_WORDS or _HIDDEN.search(attributes):
        return NAMED_FURNITURE
    return NAMED_ARTICLE if words & _ARTICLE_WORDS else UNNAMED


class _TreeBuilder:
    """Builds the node tree from tags and text, tolerating malformed nesting."""

    def __init__(self):
        self.nodes = [Node(-1, CONTAINER)]
        # Stack of open elements: (tag, index of the node its children attach to, is visible).
        self._open = [("", 0, True)]
        self._depths: dict[str, list[int]] = {}
        self._pending = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw: str) -> None:
        if self._open[-1][2]:
            self._pending.append(_decode_entities(raw) if "&" in raw else raw)
            if self._in_link:
                self._link_chars += len(self._pending[-1].strip())

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                link_chars = min(self._link_chars, len(text))
                self.nodes.append(
                    Node(self._open[-1][1], TEXT, UNNAMED, text, len(text), link_chars)
                )
            self._pending, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _TAG_KINDS:
            self._open_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _NON_TEXT_TAGS and not attributes.endswith("/"):
            self._push(tag, self._open[-1][1], False)
        elif tag == "span":
            self._open_span(attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _TAG_KINDS and self._open[-1][2]:
            self.end_block()
        if depth := self._depth(tag):
            if self._open[depth - 1][1] != self._open[-1][1]:
                self.end_block()
            self._close_from(depth)

    def _open_span(self, attributes: str) -> None:
        """Open a span as inline, unless it is marked as boilerplate and appears between blocks."""
        _, node, is_visible = self._open[-1]
        at_start = (
            not self._pending or len(self._pending) == 1 and self._pending[0].isspace()
        )
        between_blocks = at_start and self.nodes[node].kind not in (PARAGRAPH, HEADLINE)
        if between_blocks and _classify_attributes(attributes) == NAMED_FURNITURE:
            self._open_block("span", attributes)
        else:
            self._push("span", node, is_visible and not _HIDDEN.search(attributes))

    def _open_block(self, tag: str, attributes: str) -> None:
        if not self._open[-1][2]:
            return self._push(tag, self._open[-1][1], False)
        self.end_block()
        if paragraph_depth := self._depth("p"):
            self._close_from(paragraph_depth)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        # A header inside an article contains the article's title, so it is not site boilerplate.
        is_plain = tag == "span" or tag == "header" and self._depth("article")
        kind = CONTAINER if is_plain else _TAG_KINDS[tag]
        parent = self._open[-1][1]
        self.nodes.append(
            Node(
                parent,
                kind,
                _classify_attributes(attributes),
                has_headline=kind == HEADLINE,
            )
        )
        self._push(
            tag, len(self.nodes) - 1 if len(self._open) < _MAX_DEPTH else parent, True
        )

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _push(self, tag: str, node: int, is_visible: bool) -> None:
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node, is_visible))

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop()[0]
            self._depths[tag].pop()
            self._in_link &= tag not in _TAG_KINDS
