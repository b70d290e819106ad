"""Connected components of a large graph by joins on its edges.

Two steps alternate: every vertex points its larger neighbours to its smallest
neighbour, then its smaller neighbours and itself.  Each step keeps the graph
connected as it was and makes it shallower, until every component is a star
around its smallest vertex.  No step gathers the neighbours of a vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import stage_table

#: Edges in one file of an intermediate table, so that a small graph isn't spread over a file per shuffle partition.
EDGES_PER_FILE = 1 << 16


def _directed(edges: DataFrame) -> DataFrame:
    """Edges from the larger vertex ``a`` to the smaller ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _directed(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _directed(moved.unionByName(least.select("a", F.col("m").alias("b")))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (a, b); the component is its smallest vertex."""
    edges = stage_table(_directed(edges), "edges")
    state = _state(edges)
    while state[0]:
        edges = stage_table(_small_star(_large_star(edges)).coalesce(1 + state[0] // EDGES_PER_FILE), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    members = edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
