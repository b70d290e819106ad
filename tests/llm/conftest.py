"""Small documents, made up for the tests, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in lines of a sentence each."""
    draw = random.Random(seed)
    words = ["".join(draw.choice(["ba", "no", "ti", "ré", "su", "ke"]) for _ in range(draw.randint(1, 5))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) + "." for i in range(0, n, 12))


def odd_documents() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and ids, copies and near copies."""
    base, passage = prose(1, 150), prose(2, 60)
    texts = [(i, prose(10 + i, 40 + 15 * i)) for i in range(12)]
    texts += [(20, base), (21, base), (22, base.upper()), (21, base), (None, base)]
    texts += [(30 + i, base.replace("\n", f" extra{i}\n", 1 + i % 3)) for i in range(6)]
    texts += [(40 + i, prose(60 + i, 80) + "\n" + passage + "\n" + prose(70 + i, 30)) for i in range(5)]
    texts += [(50, None), (51, ""), (52, " \t\n"), (53, "one"), (54, "one two three"), (54, "one two three"), (None, None)]
    texts += [(60, "again " * 3000), (61, prose(5, 6000)), (62, "a | b | c | d\n" * 30), (7, prose(90, 55))]
    return [(i, t, "xx", "hot" if n % 3 else f"s{n}", len(t or ""), "kept") for n, (i, t) in enumerate(texts)]


@pytest.fixture(scope="session")
def documents():
    return odd_documents()


@pytest.fixture(scope="session")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(5)
