"""Ranked search against scoring every text for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from candlewick.llm import arrays, search
from candlewick.llm.search import search_texts
from tests.llm.conftest import prose

QUERIES = "item_id bigint, text string"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def score_all(docs: list[tuple], queries: list[tuple], most: int) -> set[tuple]:
    """(query, rank, id, score) from every pair of a text and a query."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_texts = sum(bool(c) for _, c in counted)
    n_all = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    ranked = []
    for query, text in set(queries):
        rows = []
        for i, c in counted:
            factor = 75 + 25 * c.total() * n_texts // max(n_all, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * factor))
                for t in terms(text)
            )
            rows.append((-score, -math.inf if i is None else i))
        best = sorted(r for r in rows if r[0] < 0)[:most]
        ranked += [(query, k + 1, None if i == -math.inf else i, -score) for k, (score, i) in enumerate(best)]
    return sorted(ranked, key=repr)


@pytest.fixture(scope="module")
def queries():
    # Texts made up for the test: copies, passages, odd characters, repeats, and queries nothing answers.
    return [
        (1, prose(1, 30)),
        (2, prose(2, 60)),
        (3, "Again, AGAIN one RÉ ré"),
        (4, None),
        (5, " .,! "),
        (6, "nowhere-to-be-found"),
        (7, "ba no ti"),
        (7, "ba no ti"),
        (None, "su ke"),
    ]


@pytest.mark.parametrize("most", [1, 5, 1000])
def test_equals_scoring_all_texts(spark, docs, documents, queries, most):
    asked = spark.createDataFrame(queries, QUERIES)
    got = sorted((tuple(r) for r in search_texts(docs, asked, most).collect()), key=repr)
    assert got == score_all([(d[0], d[1]) for d in documents], queries, most)


def test_small_sketches_and_parts_change_nothing(spark, docs, documents, queries, monkeypatch):
    """Bounds of crowded coordinates are loose, and many parts of queries are united."""
    monkeypatch.setattr(search, "WIDTH", 8)
    monkeypatch.setattr(search, "BLOCK_TEXTS", 3)
    monkeypatch.setattr(search, "SCORED_AT_ONCE", 1)
    monkeypatch.setattr(search, "QUERY_BYTES", 200)
    got = sorted((tuple(r) for r in search_texts(docs, spark.createDataFrame(queries, QUERIES), 4).collect()), key=repr)
    assert got == score_all([(d[0], d[1]) for d in documents], queries, 4)


def test_bounds_are_never_below_scores(documents):
    import numpy as np
    import pyarrow as pa

    found = search.find_terms(pa.array([d[1] for d in documents]))
    n = np.bincount(found.text, minlength=len(documents))
    block = search.Sketches(found, search.length_factor(n, len(documents), len(found.text)))
    wanted = np.unique(found.hash)[::7]
    weights = np.arange(1, len(wanted) + 1)
    every = np.arange(len(documents))
    assert (block.bounds(wanted, weights) >= block.scores(every, wanted, weights)).all()


def test_empty_tables(spark, docs, queries):
    nothing = docs.limit(0)
    assert search_texts(nothing, spark.createDataFrame(queries, QUERIES)).count() == 0
    assert search_texts(docs, spark.createDataFrame([], QUERIES)).count() == 0
    assert arrays.BLOCK_TEXTS >= search.BLOCK_TEXTS
