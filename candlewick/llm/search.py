"""Ranked lexical search: the highest-scoring texts for every query, found through hashed max-sketches.

A term is a longest run of ASCII letters, digits and non-ASCII characters, with
A to Z lower-cased.  A query scores a text by the sum, over its terms with
repeats, of ``weight(term) * impact(frequency, length)``, all in whole numbers.

The impacts of a text are folded into a sketch of ``WIDTH`` coordinates: each
keeps the largest impact among the terms hashed to it.  Looking up a query's
terms in the sketches of a block of texts gives an upper bound of every score
at once.  Texts are then scored exactly by descending bound until the next
bound is below the lowest score still ranked.  So the result is exact, and a
text that cannot rank costs no more than the lookup.

Texts are read in place and never shuffled: a task keeps the best texts of
each query, and only those are ranked together.  Queries are taken in parts of
about ``QUERY_BYTES``; each part reads the texts twice, once for the counts.

Defined results: a null text has no terms and never ranks; a query without
terms, or whose terms stand nowhere, has no rows; equal rows of queries count
once, equal rows of texts each take a rank; a null id ranks before others of
equal score; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm import arrays

#: Coordinates of a sketch, a power of two.
WIDTH = 4096
#: Texts whose sketches are held at once, and texts scored exactly between two looks at the bounds.
BLOCK_TEXTS = 512
SCORED_AT_ONCE = 64
#: Query text that one pass over the texts answers.
QUERY_BYTES = 4 << 20

NO_ID = np.iinfo(np.int64).min


def _term_bytes() -> np.ndarray:
    """What each byte is read as: letters and digits as they are or lower-cased, the rest of ASCII as a space."""
    kept = np.arange(256, dtype=np.uint8)
    for code in range(128):
        kept[code] = ord(chr(code).lower()) if chr(code).isalnum() else 32
    return kept


TERM_BYTES = _term_bytes()


def find_terms(texts: pa.Array) -> arrays.Words:
    """The terms of several texts in order."""
    data, offsets = arrays.text_bytes(texts)
    return arrays.find_words(TERM_BYTES[data], offsets)


def place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` values are in the ordered ``keys``, and whether they are."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def term_weight(n_texts: int, n_holding: int) -> int:
    """The rarer a term, the more it weighs."""
    return math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n_holding + 1)))


def length_factor(n_terms: np.ndarray, n_texts: int, n_all: int) -> np.ndarray:
    """100 for a text of mean length, 75 at least; in Python's integers, since the product can pass 64 bits."""
    return np.array([75 + 25 * int(n) * n_texts // max(n_all, 1) for n in n_terms], np.int64)


def impact(frequency: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Grows with a term's frequency in a text, ever more slowly, and is less in a longer text."""
    return 1_000_000_000 * frequency // (1000 * frequency + 12 * factor)


@dataclass
class Queries:
    """Some queries: their ids, all their different terms in order, and the terms of each with its repeats."""

    ids: pa.Array
    terms: np.ndarray
    of_query: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        found = find_terms(texts)
        terms, at = np.unique(found.hash, return_inverse=True)
        ends = np.searchsorted(found.text, np.arange(len(texts) + 1))
        parts = (at[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))
        return cls(ids, terms, [np.unique(part, return_counts=True) for part in parts])


class Sketches:
    """Term frequencies of a block of texts, and the sketch of each."""

    def __init__(self, found: arrays.Words, factor: np.ndarray):
        self.factor = factor
        #: A term of a text is found by its hash crossed with that of the text's number.
        self.text_hash = arrays.mix(np.arange(1, len(factor) + 1, dtype=np.uint64))
        self.keys, first, self.frequency = np.unique(
            found.hash ^ self.text_hash[found.text], return_index=True, return_counts=True
        )
        largest = np.zeros((WIDTH, len(factor)), np.int64)
        np.maximum.at(largest, (self.coordinate(found.hash[first]), found.text[first]), self.frequency)
        # The impact grows with the frequency, so the largest frequency has the largest impact.
        self.sketch = impact(largest, factor)

    @staticmethod
    def coordinate(term: np.ndarray) -> np.ndarray:
        return (term % np.uint64(WIDTH)).astype(np.int64)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """At least the score of every text."""
        return weights @ self.sketch[self.coordinate(terms)]

    def scores(self, texts: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of some texts."""
        at, known = place(self.keys, (self.text_hash[texts][:, None] ^ terms).ravel())
        frequency = np.where(known, self.frequency[at] if len(self.keys) else 0, 0).reshape(len(texts), len(terms))
        return impact(frequency, self.factor[texts][:, None]) @ weights


class Best:
    """The ``most`` highest-scoring texts of one query so far, equal scores by ascending id."""

    def __init__(self, most: int):
        self.most = most
        self.score = self.id = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still rank."""
        return int(self.score[-1]) if len(self.score) == self.most else 1

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        fit = score >= self.least
        score, ids = np.concatenate([self.score, score[fit]]), np.concatenate([self.id, ids[fit]])
        order = np.lexsort((ids, -score))[: self.most]
        self.score, self.id = score[order], ids[order]

    def search(self, sketches: Sketches, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        """Score the texts of a block by descending bound until no other can rank."""
        bound = sketches.bounds(terms, weights)
        able = np.flatnonzero(bound >= self.least)
        able = able[np.argsort(-bound[able], kind="stable")]
        for k in range(0, len(able), SCORED_AT_ONCE):
            if bound[able[k]] < self.least:
                return
            texts = able[k : k + SCORED_AT_ONCE]
            self.add(sketches.scores(texts, terms, weights), ids[texts])


def _count(texts: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many texts have terms, how many terms all have, and how many texts hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for block in arrays.text_blocks(batches, "text"):
            found = find_terms(block.column("text"))
            at, known = place(terms, found.hash)
            held = np.unique(found.text[known] * len(terms) + at[known])
            total[:-2] += np.bincount(held % max(len(terms), 1), minlength=len(terms))
            total[-2:] += len(np.unique(found.text)), len(found.text)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    counted = texts.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).toArrow()
    total = np.zeros(len(terms) + 2, np.int64)
    total[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _candidates(texts: DataFrame, queries: Queries, most: int, id_type: str) -> DataFrame:
    """The best texts of each query in every task: (query, query_id, id, score)."""
    n_texts, n_all, holding = _count(texts, queries.terms)
    weight = np.array([term_weight(n_texts, int(n)) for n in holding], np.int64)
    wanted = [(queries.terms[at], weight[at] * repeats) for at, repeats in queries.of_query]
    ids = queries.ids

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in wanted]
        for whole in arrays.text_blocks(batches, "text"):
            for block in (whole.slice(k, BLOCK_TEXTS) for k in range(0, len(whole), BLOCK_TEXTS)):
                found = find_terms(block.column("text"))
                n_terms = np.bincount(found.text, minlength=len(block))
                sketches = Sketches(found, length_factor(n_terms, n_texts, n_all))
                text_ids = block.column("id").fill_null(NO_ID).to_numpy()
                for own, (terms, weights) in zip(best, wanted, strict=True):
                    if len(terms):
                        own.search(sketches, text_ids, terms, weights)
        query = np.repeat(np.arange(len(best)), [len(own.id) for own in best])
        if len(query):
            text_id = np.concatenate([own.id for own in best])
            score = np.concatenate([own.score for own in best])
            columns = [pa.array(query), ids.take(pa.array(query)), pa.array(text_id, mask=text_id == NO_ID), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "query_id", "id", "score"])

    return texts.mapInArrow(search, f"query bigint, query_id {id_type}, id bigint, score bigint")


def search_texts(
    docs: DataFrame, queries: DataFrame, most: int = 20, id_column: str = "doc_id", query_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``most`` highest-scoring rows of ``docs`` for every row of ``queries``: query id, rank, id and score.

    Ids of ``docs`` are whole numbers; ``text`` is read in both tables.
    """
    arrays.ready(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(text).alias("text")).distinct()
    id_type = asked.schema["query_id"].dataType.simpleString()
    total = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + total // QUERY_BYTES
    part = F.pmod(F.xxhash64("query_id", "text"), F.lit(parts))
    found = None
    for k in range(parts):
        rows = asked.filter(part == k).toArrow().combine_chunks()
        own = Queries.of(*(pa.concat_arrays(rows[name].chunks or [pa.array([], rows[name].type)]) for name in ("query_id", "text")))
        best = _candidates(texts, own, most, id_type).withColumn("part", F.lit(k))
        found = best if found is None else found.unionByName(best)
    by_score = Window.partitionBy("part", "query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= most)
    return ranked.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_column), "score")
