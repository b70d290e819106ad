"""The manifest against a tree built node by node, and rows that changed on their way."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candlewick.llm import manifest
from tests.llm.conftest import SCHEMA

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of some nodes, and the siblings of each node on the way up."""
    paths, owner = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, leaves in enumerate(owner):
            first = k - k % 3
            for leaf in leaves:
                paths[leaf].append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + 3])))
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        owner = [sum(owner[k : k + 3], []) for k in range(0, len(owner), 3)]
    return nodes[0], paths


def follow(node: str, path: list[tuple[str, str]]) -> str:
    for left, right in path:
        node = digest(left, node, right)
    return node


def whole_manifest(rows: list[dict], received) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        leaf, back = (leaf_of(*[r[f] for f in FIELDS]) for r in (row, row | {"text": received(row)}))
        groups[row["source"]].append((row["doc_id"] is not None, row["doc_id"], leaf, back))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {source: climb([leaf for *_, leaf, _ in sorted(groups[source], key=repr_id)]) for source in order}
    root, above = climb([tops[source][0] for source in order])
    out = []
    for source, upper in zip(order, above, strict=True):
        subroot, paths = tops[source]
        for (_, doc_id, leaf, back), path in zip(sorted(groups[source], key=repr_id), paths, strict=True):
            path = path + upper
            folded = follow(back, path)
            out.append((doc_id, leaf, subroot, root, digest(*[x + y for x, y in path]), folded, folded == root))
    return sorted(out, key=repr)


def repr_id(row: tuple) -> tuple:
    known, doc_id, leaf, back = row
    return known, doc_id or 0, leaf, back


def without_breaks(row: dict) -> str | None:
    """What the tests make of some texts: line breaks lost on the way."""
    return row["text"].replace("\n", "") if row["text"] and (row["doc_id"] or 0) % 2 else row["text"]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_tree_built_node_by_node(spark, docs, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FAN**levels)
    lost = F.when(F.coalesce("doc_id", F.lit(0)) % 2 == 1, F.translate("text", "\n", "")).otherwise(F.col("text"))
    one_missing = F.when(F.col("source") == "s9", F.lit(None)).otherwise(F.col("source"))
    rows = docs.withColumn("source", one_missing).withColumn("back", lost)
    got = manifest.prove_rows(rows, FIELDS, "source", "doc_id", {"text": "back"})
    want = whole_manifest([r.asDict() for r in rows.collect()], without_breaks)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want
    assert {r[-1] for r in want} == {True, False}


def test_unchanged_rows_belong_to_the_root(docs):
    proved = manifest.prove_rows(docs, FIELDS, "source", "doc_id")
    assert proved.filter("verified").count() == docs.count()


def test_single_row_and_empty_table(spark, documents):
    one = manifest.prove_rows(spark.createDataFrame(documents[:1], SCHEMA), FIELDS, "source", "doc_id").first()
    assert one.leaf == one.subroot == one.root == one.folded_root
    assert one.proof_sha256 == digest()
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA), FIELDS, "source", "doc_id").count() == 0
