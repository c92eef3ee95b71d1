"""Main text of web pages by boosted trees over DOM nodes.

Every element and every run of text becomes a node with features of its subtree
(text, links and tags in it), its attributes, its depth and its siblings.
Gradient-boosted trees give each node the probability that it belongs to the
article.  Decoding then picks, for whole trees at once, the likeliest labels in
which nothing below a dropped node is kept.

The trees learn from pages that mark their article themselves (``article`` or
``main``); that mark is not a feature, so other pages are read alike.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.llm.columns import hash_sample

#: Pages that the trees are fitted on, picked by a hash, and the longest of them.
TRAIN_PAGES = 600
TRAIN_CHARS = 50_000
TREES = 10
TREE_DEPTH = 4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    # Quotes enclose a value only right after the equals sign; elsewhere they are letters like any other.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s<>\"'][^\s<>]*+)?+)*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end when another of their kind begins.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_MAIN = frozenset(["article", "main"])
#: Elements whose ids are often made from the words of a heading, so that they say nothing about their place on the page.
_HEADED = frozenset("section article main h1 h2 h3 h4 h5 h6".split())
#: Element names and parts of class, id and role values that customarily mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs button comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer discussion footer form header legal links masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo promoted promotion recommended related reply replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe tags toolbar widget".split()
)


class Node(NamedTuple):
    parent: int
    marked: bool  # names itself as surroundings
    main: bool
    text: str | None  # of a run of text; None for an element
    linked: int = 0  # characters of the text that lie in links
    id_marked: bool = False  # its id has a word that marks surroundings


def parse(page: str) -> list[Node]:
    """Block elements and runs of text of a page, parents before children."""
    nodes = [Node(-1, False, False, None)]
    stack: list[tuple[str, int]] = [("", 0)]  # open elements: name, node
    run: list[str] = []
    linked: list[str] = []
    in_link = False

    def flush() -> None:
        text, link = (" ".join(html.unescape("".join(x)).split()) if x else "" for x in (run, linked))
        run.clear()
        linked.clear()
        if text:
            nodes.append(Node(stack[-1][1], False, False, text, min(len(link), len(text))))

    done = 0
    for m in _TOKEN.finditer(page):
        if m.start() > done:
            run.append(page[done : m.start()])
            if in_link:
                linked.append(run[-1])
        done = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                run.append(" ")
            elif name == "a":
                in_link = not m[2] and "href" in m[4].lower()
            continue
        flush()
        if m[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at:
                del stack[at:]
            continue
        if name in _SELF_CLOSING and stack[-1][0] == name:
            stack.pop()
        by_id = by_class = False
        for attribute, *value in _ATTRIBUTE.findall(m[4]) if m[4] else ():
            if not SURROUNDINGS.isdisjoint(_PART.findall("".join(value).lower())):
                by_id, by_class = by_id or attribute.lower() == "id", by_class or attribute.lower() != "id"
        marked = name in SURROUNDINGS or by_class or (by_id and name not in _HEADED)
        nodes.append(Node(stack[-1][1], marked, name in _MAIN, None, id_marked=by_id))
        if name not in _VOID and not m[4].endswith("/"):
            stack.append((name, len(nodes) - 1))
    run.append(page[done:])
    if in_link:
        linked.append(run[-1])
    flush()
    return nodes


def describe(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray | None]:
    """Features of every node, and whether it belongs to the article (None if the page does not mark one)."""
    n = len(nodes)
    below = np.zeros((n, 4))  # characters, characters in links, runs of text, elements
    children = np.zeros(n, np.int64)
    place, depth = np.zeros(n, np.int64), np.zeros(n, np.int64)
    marked, main = np.zeros(n, bool), np.zeros(n, bool)
    for i, node in enumerate(nodes):
        if i:
            depth[i], place[i] = depth[node.parent] + 1, children[node.parent]
            children[node.parent] += 1
            marked[i] = marked[node.parent] or node.marked
            main[i] = main[node.parent] or node.main
        length = len(node.text or "")
        below[i] = length, node.linked, node.text is not None, node.text is None
    kept = main & ~marked
    for i in range(n - 1, 0, -1):
        parent = nodes[i].parent
        below[parent] += below[i]
        kept[parent] |= kept[i] and not marked[parent]
    up = np.array([max(0, x.parent) for x in nodes])
    text = np.array([x.text is not None for x in nodes])
    stops = np.array([sum(map((x.text or "").count, ".,!?")) for x in nodes])
    own = np.array([x.marked for x in nodes])
    chars = np.maximum(below[:, 0], 1)
    columns = [
        np.log1p(below[:, 0]), below[:, 1] / chars, below[:, 0] / (below[:, 2] + below[:, 3]), below[:, 2], below[:, 3],
        own, marked, depth, place / np.maximum(children[up], 1), children[up], text, stops / chars, [x.id_marked for x in nodes],
    ]
    return np.column_stack(columns).astype(np.float64), kept if any(x.main for x in nodes) else None


class Trees(NamedTuple):
    """Complete binary trees: feature (-1 at a leaf), threshold and value of every place, and each tree's weight."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    weight: np.ndarray


def train(pages: DataFrame, html_col: str = "html") -> Trees | None:
    """Fit boosted trees on the nodes of at most ``TRAIN_PAGES`` pages that mark their article.

    None if there are no such pages, or nothing but articles on them.
    """

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0).to_pylist():
                features, kept = describe(parse(page))
                if kept is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(list(features)), pa.array(kept.astype(np.float64))], ["features", "label"])

    marked = pages.select(F.col(html_col).alias("html")).where((F.length("html") <= TRAIN_CHARS) & F.col("html").rlike("(?i)<(article|main)[ >]"))
    picked = hash_sample(marked, "html", TRAIN_PAGES).repartition(1).sortWithinPartitions("html")  # a fixed order gives fixed trees
    sample = picked.mapInArrow(nodes, "features array<double>, label double")
    rows = sample.select(array_to_vector("features").alias("features"), "label").cache()
    try:
        if rows.agg(F.count_distinct("label")).first()[0] < 2:
            return None
        model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=1).fit(rows)
    finally:
        rows.unpersist()
    places = 2 ** (TREE_DEPTH + 1)
    trees = Trees(np.full((TREES, places), -1), np.zeros((TREES, places)), np.zeros((TREES, places)), np.array(model.treeWeights))
    for t, tree in enumerate(model.trees):
        left = [(1, tree._call_java("rootNode"))]
        while left:
            at, node = left.pop()
            trees.value[t, at] = node.prediction()
            if node.subtreeDepth():
                trees.feature[t, at], trees.threshold[t, at] = node.split().featureIndex(), node.split().threshold()
                left += [(2 * at, node.leftChild()), (2 * at + 1, node.rightChild())]
    return trees


def _probability(trees: Trees | None, features: np.ndarray) -> np.ndarray:
    if trees is None:
        return np.where(features[:, 6] > 0, 0.01, 0.99)
    margin = np.zeros(len(features))
    every = np.arange(len(features))
    for feature, threshold, value, weight in zip(*trees, strict=True):
        at = np.ones(len(features), np.int64)
        for _ in range(TREE_DEPTH):
            asked = feature[at]
            down = 2 * at + (features[every, asked] > threshold[at])
            at = np.where(asked >= 0, down, at)
        margin += weight * value[at]
    return np.clip(1 / (1 + np.exp(-2 * margin)), 1e-6, 1 - 1e-6)


def decode(nodes: list[Node], p: np.ndarray) -> str:
    """The text under the likeliest labels, where a dropped node drops all below it."""
    keep, drop = np.log(p).tolist(), np.log1p(-p).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i].parent
        keep[parent] += max(keep[i], drop[i])
        drop[parent] += drop[i]
    kept, out = [True] * len(nodes), []
    for i, node in enumerate(nodes[1:], 1):
        kept[i] = kept[node.parent] and keep[i] > drop[i]
        if kept[i] and node.text is not None:
            out.append(node.text)
    return "\n".join(out)


def extract_text(pages: DataFrame, trees: Trees | None, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page, one line per block.

    White space inside a block is one space, character references are decoded.
    A null or empty page, or one without an article, has an empty text.  A column
    that already has the name ``text_col`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out: list[str] = []
            for k in range(0, len(column), 256):
                parsed = [parse(x or "") for x in column.slice(k, 256).to_pylist()]
                p = _probability(trees, np.vstack([describe(x)[0] for x in parsed]))
                ends = np.cumsum([len(x) for x in parsed])
                out += [decode(x, p[end - len(x) : end]) for x, end in zip(parsed, ends, strict=True)]
            yield pa.array(out, pa.string())

    return pages.withColumn(text_col, extract(html_col))
