"""The main text of web pages, found by a graphical model over the tree of their elements.

Each element of a page either belongs to the main text or stands apart from it
(menus, headers, footers, sidebars, notices, adverts, forms, comments).  An
element has evidence of its own: its tag, the words of its class, id, role and item property,
and how long, linked and punctuated its own text is.  Potentials between parent
and child say how likely both are on the same side.  Sum-product messages pass
up the tree and down again and give every element the exact probability of
being main text, given the whole page.

The weights are learnt from labelled pages: an element with ``data-main="1"``
is main text with all it holds, down to elements with ``data-main="0"``, and the
rest of the page is not.  Training compares the labels with the probabilities
that the same messages give, and uses ``LABELLED_PAGES`` pages at most.

Texts of the elements kept are joined in page order: white space within a block
becomes one space, and so does the gap between blocks.

Defined results: a null or empty page, and one without main text, give an empty
text; unclosed, misnested and cut-off markup is read much as a browser does; a
page without any labelled element trains the model as one without main text;
repeated rows each give their text; all columns are kept, and one that has the
name of the result is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import arrays

#: Labelled pages that the model is trained from, at most.
LABELLED_PAGES = 500
PASSES = 120
STEP_SIZE = 1.0
#: How strongly weights are drawn to zero.
PRIOR = 0.05
WEIGHTS = 1 << 12

MARKUP = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)
        |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
        |[!?/][^>]*>
        |[a-zA-Z!?/][^>]*\Z)""",
    re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role|itemprop|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements within a line of text; they open no block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var".split()
)
#: Elements without content; a line break is white space.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup and never shown as text.
HIDDEN = set("iframe noembed noframes noscript script style textarea title".split())
#: Elements that hold text and not a part of the page.
TEXT = set("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
#: Elements that end where the next one like them starts.
ENDED_BY_NEXT = set("dd dt li option td th tr".split())


def feature(name: str) -> int:
    return crc32(name.encode()) % WEIGHTS


def name_features(tag: str, names: str) -> tuple[int, ...]:
    """Evidence from an element's tag and the words of its names."""
    words = {word.lower().removesuffix("s") for word in NAME_WORD.findall(names)}
    return tuple(feature(name) for name in [f"tag {tag}", *sorted(f"name {word}" for word in words)])


@dataclass
class Tree:
    """The elements of a page in order, each after its parent, and the pieces of its text."""

    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    #: 0 for an element of text, 1 for a plain ``div``, 2 for one that is named by its tag or attributes.
    kind: list[int] = field(default_factory=lambda: [0])
    main: list[int] = field(default_factory=lambda: [0])
    features: list[tuple[int, ...]] = field(default_factory=lambda: [()])
    #: Element, block, whether within a link, and text.
    pieces: list[tuple[int, int, bool, str]] = field(default_factory=list)

    def add(self, parent: int, tag: str, attributes: str) -> int:
        found = {name.lower(): value.strip("\"'") for name, value in NAMES.findall(attributes)} if "=" in attributes else {}
        main = found.pop("data-main", None)
        names = " ".join(found.values())
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.kind.append(2 if names or tag not in TEXT | {"div"} else int(tag == "div"))
        self.main.append(self.main[parent] if main is None else int(main == "1"))
        self.features.append(name_features(tag, names))
        return len(self.parent) - 1

    def text_features(self) -> None:
        """Evidence from each element's own text."""
        own: dict[int, list[int]] = {}
        for element, _, linked, text in self.pieces:
            size = len(text.strip())
            seen = own.setdefault(element, [0, 0, 0])
            seen[0] += size
            seen[1] += size * linked
            seen[2] += text.count(".") + text.count(",")
        for element, (size, linked, marks) in own.items():
            if size:
                kinds = [f"size {min(size.bit_length(), 10) // 2}", f"linked {2 * linked > size}", f"marks {min(marks, 3)}"]
                self.features[element] += tuple(feature(kind) for kind in kinds)


def read_page(html: str) -> Tree:
    """The element tree of a page."""
    tree, open_elements, links, block, at = Tree(), [("", 0)], 0, 0, 0

    def add_text(text: str) -> None:
        if text:
            tree.pieces.append((open_elements[-1][1], block, links > 0, unescape(text) if "&" in text else text))

    while found := MARKUP.search(html, at):
        add_text(html[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in EMPTY:
            add_text(" " if tag in ("br", "hr") else "")
        elif tag in INLINE:
            if tag == "a":
                links = int(not found["end"])
        elif found["end"]:
            block += 1
            if any(tag == name for name, _ in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
                links = 0
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        else:
            block += 1
            last = open_elements[-1][0]
            if last == "p" or (last == tag and tag in ENDED_BY_NEXT):
                open_elements.pop()
            open_elements.append((tag, tree.add(open_elements[-1][1], tag, found["attributes"])))
    add_text(html[at:])
    tree.text_features()
    return tree


class Forest:
    """The elements of several pages as arrays, level by level."""

    def __init__(self, trees: list[Tree]):
        sizes = [len(tree.parent) for tree in trees]
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.parent = np.concatenate([np.array(t.parent) + start for t, start in zip(trees, self.first, strict=False)])
        self.kind = np.concatenate([t.kind for t in trees])
        self.main = np.concatenate([t.main for t in trees])
        features = [own for tree in trees for own in tree.features]
        self.owner = np.repeat(np.arange(len(features)), [len(own) for own in features])
        self.feature = np.array([f for own in features for f in own], np.int64)
        depth = np.concatenate([t.depth for t in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def __len__(self) -> int:
        return len(self.parent)


@dataclass
class PageModel:
    """Weights of the evidence for main text, and log potentials by (kind of child, parent main, child main)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(WEIGHTS))
    potentials: np.ndarray = field(default_factory=lambda: np.zeros((3, 2, 2)))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each element to be main text, and of each (parent, child) pair of sides."""
        n = len(forest)
        below = np.zeros((n, 2))
        below[:, 1] = np.bincount(forest.owner, self.weights[forest.feature], n)
        pair = self.potentials[forest.kind]
        up, above = np.zeros((n, 2)), np.zeros((n, 2))
        for own in reversed(forest.levels[1:]):
            joint = pair[own] + below[own][:, None, :]
            up[own] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            np.add.at(below, forest.parent[own], up[own])
        # The page itself is no main text.
        above[forest.levels[0], 1] = -1e9
        both = np.zeros((n, 2, 2))
        for own in forest.levels[1:]:
            parent = forest.parent[own]
            rest = (below[parent] + above[parent] - up[own])[:, :, None] + pair[own]
            above[own] = np.logaddexp(rest[:, 0], rest[:, 1])
            joint = rest + below[own][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            both[own] = joint / joint.sum(axis=(1, 2), keepdims=True)
        return both[:, :, 1].sum(axis=1), both

    def learn(self, forest: Forest) -> None:
        """Raise the likelihood of the labels by steps along its gradient, each weight at its own pace."""
        child = np.concatenate([np.zeros(0, np.int64), *forest.levels[1:]])
        labels = (forest.kind[child], forest.main[forest.parent[child]], forest.main[child])
        seen = np.zeros((3, 2, 2))
        np.add.at(seen, labels, 1.0)
        pace, pair_pace = np.full(WEIGHTS, 1e-6), np.full((3, 2, 2), 1e-6)
        for _ in range(PASSES):
            main, both = self.marginals(forest)
            slope = np.bincount(forest.feature, (forest.main - main)[forest.owner], WEIGHTS) - PRIOR * self.weights
            expected = np.stack([both[child][forest.kind[child] == kind].sum(axis=0) for kind in range(3)])
            pair_slope = seen - expected - PRIOR * self.potentials
            pace += slope**2
            pair_pace += pair_slope**2
            self.weights = self.weights + STEP_SIZE * slope / np.sqrt(pace)
            self.potentials = self.potentials + STEP_SIZE * pair_slope / np.sqrt(pair_pace)


def sample_pages(pages: DataFrame, most: int) -> DataFrame:
    """At most so many different pages, those with the lowest hashes; only hashes are ordered."""
    known = pages.select("html").filter(F.col("html").isNotNull())
    lowest = known.select(F.xxhash64("html").alias("hash")).distinct().orderBy("hash").limit(most)
    last = lowest.agg(F.max("hash")).first()[0]
    return known.filter(F.xxhash64("html") <= F.lit(last)).distinct()


def train_model(labelled: DataFrame, html: str = "html") -> PageModel:
    """A model from pages whose main text is marked, ``LABELLED_PAGES`` of them at most."""
    sample = sample_pages(labelled.select(F.col(html).alias("html")), LABELLED_PAGES).toArrow()["html"].to_pylist()
    model = PageModel()
    if sample:
        model.learn(Forest([read_page(page) for page in sorted(sample)]))
    return model


def main_text(tree: Tree, main: np.ndarray) -> str:
    """The text of the elements that are more likely main text than not, one space between blocks."""
    parts, last = [], None
    for element, block, _, text in tree.pieces:
        if main[element] > 0.5:
            if block != last:
                parts.append(" ")
            parts.append(text)
            last = block
    return " ".join("".join(parts).split())


def extract_text(pages: DataFrame, model: PageModel, html: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of every page."""
    arrays.ready(pages.sparkSession)
    kept = [name for name in pages.columns if name != into]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, html):
            trees = [read_page(page or "") for page in block.column(html).to_pylist()]
            forest = Forest(trees)
            main = model.marginals(forest)[0]
            texts = [main_text(tree, main[start:]) for tree, start in zip(trees, forest.first, strict=False)]
            yield pa.RecordBatch.from_arrays([*[block.column(name) for name in kept], pa.array(texts, pa.string())], [*kept, into])

    schema = pages.select(*kept, F.lit("").alias(into)).schema
    return pages.mapInArrow(extract, schema)
