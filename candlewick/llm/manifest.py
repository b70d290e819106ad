"""A Merkle manifest of a table: one root for all rows, and a proof that ties each row to it.

Every row is a leaf, the SHA-256 of its fields.  The leaves of a group (such as
a source) ascend by id; every ``FAN`` consecutive nodes become one parent, the
SHA-256 of their hexadecimal digests, until one is left, the group's subroot.
Subroots in the order of their groups give the root in the same way.

A parent keeps a copy of its hash state from before each child.  Folding a
changed row takes the state before its place, adds the new digest and only the
siblings to its right, and so on upwards; nothing to its left is hashed again.

Rows get their exact positions from a range partitioning and the row counts of
its parts, so a group of any size is spread over tasks.  One task then folds
``FAN ** LEVELS`` neighbours at most, and each round of such tasks leaves that
many times fewer nodes.  On the way back the hash states above each block come
down to it, and its rows are proved together.

Defined results: a null field is written as ``-``, so it differs from an empty
one; rows without a group are the first group, rows without an id lead their
group; equal ids are ordered by their digests, so repeated rows are leaves of
their own with a defined place; an empty table has no rows and no root; columns
that are not named as fields don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from candlewick.llm import arrays
from candlewick.session import stage_table

#: Children of a node, and levels that one task folds.
FAN = 3
LEVELS = 7
BLOCK = FAN**LEVELS

PATH = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of some fields, each as its length in bytes, a colon and its value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def height(nodes: int) -> int:
    """Levels between so many nodes and the one above them all."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


class Level(NamedTuple):
    """Neighbouring nodes, and their parents' hash states from before each of them."""

    nodes: list[bytes]
    states: list

    def siblings(self, place: int) -> tuple[bytes, bytes]:
        """The digests left and right of a node under the same parent."""
        first = place - place % FAN
        return b"".join(self.nodes[first:place]), b"".join(self.nodes[place + 1 : first + FAN])


def fold(nodes: list[bytes], levels: int) -> tuple[list[Level], bytes]:
    """So many levels above some nodes, and the digest on top of them."""
    found = []
    for _ in range(levels):
        states, parents = [], []
        for k in range(0, len(nodes), FAN):
            state = sha256()
            for node in nodes[k : k + FAN]:
                states.append(state.copy())
                state.update(node)
            parents.append(state.hexdigest().encode())
        found.append(Level(nodes, states))
        nodes = parents
    return found, nodes[0]


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``position`` in its ``tree``, by ``order``, and the tree's number of rows ``n``."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The high bits of this number are the partition, the low ones the place in it.
    placed = stage_table(ordered.withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("row", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    numbered = placed.withColumn("part", part).join(parts, ["tree", "part"])
    return numbered.withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """Neighbouring nodes of each tree as one row: ``tree``, ``n``, ``block`` and ``nodes`` in order."""
    block = F.floor(F.col("position") / BLOCK).alias("block")
    return nodes.groupBy("tree", "n", block).agg(F.sort_array(F.collect_list(F.struct("position", *columns))).alias("nodes"))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _digests(block: dict) -> list[bytes]:
    return [node["digest"].encode() for node in block["nodes"]]


def _levels(n: int, done: int) -> int:
    """Levels that the next round folds in a tree of ``n`` leaves."""
    return min(LEVELS, max(0, height(n) - done))


def ascend(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees after each round of folding, from the leaves to one top per tree."""
    layers = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    for done in range(0, max(height(most), 1), LEVELS):

        def parents(batches: Iterator[pa.RecordBatch], done: int = done) -> Iterator[pa.RecordBatch]:
            for block in _each(batches):
                top = fold(_digests(block), _levels(block["n"], done))[1].decode()
                yield pa.RecordBatch.from_pylist(
                    [{"tree": block["tree"], "n": block["n"], "position": block["block"], "digest": top}]
                )

        folded = _blocks(layers[-1], "digest").mapInArrow(parents, "tree string, n bigint, position bigint, digest string")
        layers.append(stage_table(folded, "manifest-nodes"))
    return layers


def descend(layers: list[DataFrame], paths: DataFrame, to: int) -> DataFrame:
    """The siblings above each node of layer ``to``, level by level, from those above the tops: (tree, position, path)."""
    for layer in range(len(layers) - 2, to - 1, -1):

        def extend(batches: Iterator[pa.RecordBatch], done: int = layer * LEVELS) -> Iterator[pa.RecordBatch]:
            for block in _each(batches):
                levels = fold(_digests(block), _levels(block["n"], done))[0]
                rows = []
                for k, node in enumerate(block["nodes"]):
                    own = [level.siblings(k // FAN**up) for up, level in enumerate(levels)]
                    path = [{"left": left.decode(), "right": right.decode()} for left, right in own] + block["path"]
                    rows.append({"tree": block["tree"], "position": node["position"], "path": path})
                yield pa.RecordBatch.from_pylist(rows, path_schema)

        path_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        path_schema = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("path", path_type)])
        blocks = _blocks(layers[layer], "digest").join(paths.withColumnRenamed("position", "block"), ["tree", "block"])
        paths = blocks.mapInArrow(extend, f"tree string, position bigint, path {PATH}")
    return paths


def prove_rows(
    rows: DataFrame, fields: list[str], group: str, id_column: str, received: dict[str, str] | None = None
) -> DataFrame:
    """The digests and the proof of every row, and whether the row as received still belongs to the root.

    ``received`` names the columns that hold fields as they came back, by
    field; without it the rows are checked as they are.  Returned are the id,
    ``leaf``, its ``subroot``, the ``root``, ``proof_sha256`` (of all siblings
    on the way up, from left to right), ``folded_root`` (what the received row
    gives with these siblings) and ``verified``.
    """
    arrays.ready(rows.sparkSession)
    back = {**{name: name for name in fields}, **(received or {})}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0")).alias("tree"),
        F.col(id_column).alias("id"),
        row_digest(*[F.col(name) for name in fields]).alias("digest"),
        row_digest(*[F.col(back[name]) for name in fields]).alias("received"),
    )
    leaves = number_rows(leaves, "id", "digest", "received")
    layers = ascend(leaves)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    forest = number_rows(subroots, "group")
    upper = ascend(forest)
    top = upper[-1].first()
    root = top["digest"] if top else ""

    above_all = upper[-1].select("tree", "position", F.array().cast(PATH).alias("path"))
    above_groups = descend(upper, above_all, 0).join(forest, ["tree", "position"])
    groups = stage_table(above_groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path"), "manifest-groups")
    paths = descend(layers, groups.select("tree", F.lit(0).cast("bigint").alias("position"), "path"), 1)
    id_type = leaves.schema["id"].dataType

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each(batches):
            levels = fold(_digests(block), _levels(block["n"], 0))[0]
            above = [(sha256(step["left"].encode()), step["right"].encode()) for step in block["path"]]
            siblings_above = "".join(step["left"] + step["right"] for step in block["path"]).encode()
            proofs, roots = [], []
            for place, row in enumerate(block["nodes"]):
                proof, node = sha256(), row["received"].encode()
                for level in levels:
                    left, right = level.siblings(place)
                    proof.update(left + right)
                    state = level.states[place].copy()
                    state.update(node + right)
                    node, place = state.hexdigest().encode(), place // FAN
                for before, right in above:
                    state = before.copy()
                    state.update(node + right)
                    node = state.hexdigest().encode()
                proof.update(siblings_above)
                proofs.append(proof.hexdigest())
                roots.append(node.decode())
            columns = {
                "id": pa.array([row["id"] for row in block["nodes"]], to_arrow_type(id_type)),
                "leaf": pa.array([row["digest"] for row in block["nodes"]]),
                "subroot": pa.array([block["subroot"]] * len(roots)),
                "proof_sha256": pa.array(proofs),
                "folded_root": pa.array(roots),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    blocks = _blocks(leaves, "digest", "received", "id").join(paths.withColumnRenamed("position", "block"), ["tree", "block"])
    proved = blocks.join(groups.select("tree", "subroot"), "tree").mapInArrow(
        prove, f"id {id_type.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    return proved.select(
        F.col("id").alias(id_column),
        "leaf",
        "subroot",
        F.lit(root).alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
