"""Finds benchmark items that stand in training documents.

The items are the index and the documents are the queries.  An item's BM25
term weights are divided by their sum, so a score is the share of the item that
a document covers, and one threshold fits short and long items.  Items lie in
blocks with the largest weight of every term; a block is opened only if the
document's terms could lift some item of it over the threshold.

A document is queried as a whole first: its score is an upper bound for each of
its passages.  For the few items above the threshold, the passages are
searched for one that holds both the question and the answer.

Documents are never shuffled.  The index is built from at most
``ITEMS_PER_INDEX`` items and sent to the tasks; more items make more indexes,
each of which sees all documents.

Defined results: null or empty documents match nothing, and neither do items
without words; repeated items each match; repeated documents each match; an
empty item table matches nothing; all columns of the documents are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm import arrays

K1, B = 1.2, 0.75
BLOCK_ITEMS = 64
ITEMS_PER_INDEX = 4096
#: Share of an item's BM25 weight that a document must cover.
MIN_SCORE = 0.6
#: Shares of the three-word runs of question and answer that one passage must hold.
MIN_QUESTION = 0.6
MIN_ANSWER = 0.5
RUN = 3

WORDS = re.compile(r"\w+")
MATCH = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
    )
)
MATCH_DDL = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def tokenize(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def runs(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of ``RUN`` words; a shorter text is one run."""
    return {tuple(words[i : i + RUN]) for i in range(max(1, len(words) - RUN + 1))} if words else set()


class ItemIndex:
    """Inverted index of benchmark items with block maxima."""

    def __init__(self, items: list[tuple[int | None, str | None, str | None]]):
        parts = [(i, tokenize(q), tokenize(a)) for i, q, a in items]
        parts = [x for x in parts if x[1] or x[2]]
        self.ids = [i for i, _, _ in parts]
        self.sizes = np.array([len(q) + len(a) for _, q, a in parts])
        self.questions = [runs(q) for _, q, _ in parts]
        self.answers = [runs(a) for _, _, a in parts]
        self.terms: dict[str, int] = {}
        bags = [Counter(q + a) for _, q, a in parts]
        seen = Counter(t for bag in bags for t in bag)
        term, item, weight = [], [], []
        for n, bag in enumerate(bags):
            norm = K1 * (1 - B + B * self.sizes[n] / self.sizes.mean())
            scores = {
                t: np.log(1 + (len(bags) - seen[t] + 0.5) / (seen[t] + 0.5)) * tf * (K1 + 1) / (tf + norm)
                for t, tf in bag.items()
            }
            whole = sum(scores.values())
            for t, score in scores.items():
                term.append(self.terms.setdefault(t, len(self.terms)))
                item.append(n)
                weight.append(score / whole)
        term, item, weight = np.array(term, np.int64), np.array(item, np.int64), np.array(weight)
        blocks = len(parts) // BLOCK_ITEMS + 1
        self.largest = np.zeros((blocks, len(self.terms)))
        np.maximum.at(self.largest, (item // BLOCK_ITEMS, term), weight)
        self.blocks = []
        for b in range(blocks):
            own = item // BLOCK_ITEMS == b
            order = np.argsort(term[own], kind="stable")
            starts = np.searchsorted(term[own][order], np.arange(len(self.terms) + 1))
            self.blocks.append((starts, item[own][order] - b * BLOCK_ITEMS, weight[own][order]))

    def search(self, words: list[str]) -> list[tuple[int, float]]:
        """Every item whose score reaches the threshold, with its score."""
        known = np.array([self.terms[w] for w in self.terms.keys() & set(words)], np.int64)
        if not len(known):
            return []
        found = []
        for b in np.flatnonzero(self.largest[:, known].sum(axis=1) >= MIN_SCORE):
            starts, item, weight = self.blocks[b]
            at = arrays.expand(starts[known], starts[known + 1] - starts[known])
            scores = np.bincount(item[at], weight[at], BLOCK_ITEMS)
            found += [(int(i) + int(b) * BLOCK_ITEMS, float(scores[i])) for i in np.flatnonzero(scores >= MIN_SCORE)]
        return found

    def verify(self, words: list[str], item: int) -> tuple[float, float] | None:
        """Overlap with question and answer in the best passage, if both are high enough.

        A passage is twice as long as the item and starts where a run of the
        item does; only places of such runs are compared.
        """
        question, answer, size = self.questions[item], self.answers[item], int(self.sizes[item])
        wanted, best = question | answer, None
        places = []
        for width in {len(run) for run in wanted}:
            found = zip(*(words[k:] for k in range(width)), strict=False)
            places += [(at, run) for at, run in enumerate(found) if run in wanted]
        places.sort()
        last = 0
        for n, (first, _) in enumerate(places):
            if n and last == len(places) and best:
                break
            while last < len(places) and places[last][0] < first + 2 * size:
                last += 1
            held = {run for _, run in places[n:last]}
            q = len(question & held) / len(question) if question else 1.0
            a = len(answer & held) / len(answer) if answer else 1.0
            if q >= MIN_QUESTION and a >= MIN_ANSWER:
                best = max(best or (q, a), (q, a))
        return best

    def matches(self, text: str | None) -> list[dict]:
        words, out = tokenize(text), []
        for item, score in self.search(words):
            if overlap := self.verify(words, item):
                out.append(dict(zip(MATCH.value_type.names, (self.ids[item], score, *overlap), strict=True)))
        return out


def _search_with(index: ItemIndex, text: str) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.matches(t.as_py()) for t in texts], MATCH)

    return F.arrow_udf(search, MATCH_DDL)(F.col(text))


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", into: str = "leaks") -> DataFrame:
    """``docs`` with an array of the items each text holds.

    ``items`` has (item_id, question, answer).
    """
    arrays.ready(docs.sparkSession)
    items = items.select("item_id", "question", "answer")
    parts = 1 + items.count() // ITEMS_PER_INDEX
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))
    indexes = (ItemIndex([tuple(r) for r in items.filter(part == n).collect()]) for n in range(parts))
    found = [_search_with(index, text) for index in indexes if index.ids]
    return docs.withColumn(into, reduce(F.concat, found) if found else F.array().cast(MATCH_DDL))


def split_items(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Items whose question and answer share one text: its last quarter is taken as the answer."""
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * 0.75).cast("int")
    return benchmark.select(
        "item_id",
        F.concat_ws(" ", F.slice(words, F.lit(1), cut)).alias("question"),
        F.concat_ws(" ", F.slice(words, cut + 1, F.size(words))).alias("answer"),
    )
