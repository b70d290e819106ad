"""Links documents whose word n-gram sets have a Jaccard similarity over a threshold, exactly.

The universe of n-grams is cut into segments by hash.  Two sets of at most
``u`` n-grams that pass the threshold differ in at most ``H`` n-grams, so of
``H + 1`` segments at least one is equal in both: sets are filed under every
segment's content, and only sets that share a segment are compared.  The
number of segments depends on the size band; a set near the upper end of its
band is filed for the next band too.

An empty segment would match half the corpus.  It gets no signature; instead,
as many other segments also get their one-deletion neighbourhoods, which find
segments that differ by one n-gram.  That costs one row per n-gram of the
segment, so it is spent only where an empty segment forces it.  With ``e``
empty segments, the first ``e`` segments of two or more n-grams suffice: if
each of them differed by two and every other by one, the sets would differ in
more than ``H`` n-grams.  Sets too lopsided for that are also filed under
their first n-grams by hash, enough of them that two similar sets share one.

Copies count once: documents with equal sets are one vertex.  Where vertices
share a segment, parity bits of their sets are compared first: two sets differ
in at least as many n-grams as their bits differ, so pairs over the limit are
ruled out without their sets.  Of the pairs that remain, each segment first
puts forward only a shortest spanning forest, which is verified on the full
sets; afterwards, all remaining pairs between different components.  So a large
group of near copies costs a few comparisons each, and no link is lost.

Defined results: a null or empty text has an empty set and no links; fewer
words than an n-gram form one n-gram; equal rows share a component; a null id
counts as the largest; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm import arrays
from candlewick.llm.components import connected_components
from candlewick.session import fewer_parts, stage_table

#: Bits of an n-gram hash; the rest of a 64-bit key holds the text's number in its block.
GRAM_BITS = 52
GRAM_MASK = np.uint64((1 << GRAM_BITS) - 1)
#: Ratio of neighbouring band limits that gives the fewest signatures for thresholds around 0.85.
BAND_RATIO = 1.55
LARGEST_SET = 1 << 31
#: Fewest parity bits of a set; large sets have one or two for each n-gram.
PARITY_BITS = 1024
#: Pairs that a task holds before it hands them on.
PAIRS_AT_ONCE = 1 << 17
#: Rows of the table that rules texts out by a hash of their id, at most; each holds 64 bits.
FILTER_ROWS = 1 << 19
#: Stands for a null id.
LAST_ID = (1 << 63) - 1


class Sets:
    """N-gram sets of a block of texts: ``gram`` holds them one after another, each in order."""

    def __init__(self, texts: pa.Array, width: int):
        data, offsets = arrays.text_bytes(texts)
        words = arrays.find_words(data, offsets, lower=True)
        n_words = np.bincount(words.text, minlength=len(texts))
        begin = np.cumsum(n_words) - n_words
        runs = np.where(n_words > 0, np.maximum(1, n_words - width + 1), 0)
        first = arrays.expand(begin, runs)
        owner = np.repeat(np.arange(len(texts)), runs)
        last = np.minimum(first + width, (begin + n_words)[owner])
        grams = arrays.Ranges(words.hash, arrays.WORD_BASES[0]).hash(first, last)
        key = np.sort((owner.astype(np.uint64) << np.uint64(GRAM_BITS)) | (grams >> np.uint64(64 - GRAM_BITS)))
        if len(key):
            key = key[np.append(True, key[1:] != key[:-1])]
        self.owner, self.gram = (key >> np.uint64(GRAM_BITS)).astype(np.int64), key & GRAM_MASK
        self.size = np.bincount(self.owner, minlength=len(texts))
        self.end = np.cumsum(self.size)
        self.value = arrays.mix(self.gram + np.uint64(1))
        sums = np.zeros(len(key) + 1, np.uint64)
        np.cumsum(self.value, out=sums[1:])
        self.node = arrays.mix(sums[self.end] - sums[self.end - self.size]).view(np.int64)


def band_limits(num: int, den: int) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in one band or in neighbours."""
    limits, ratio = [1], max(BAND_RATIO, den / num)
    while limits[-1] < LARGEST_SET:
        limits.append(max(limits[-1] + 1, math.ceil(limits[-1] * ratio)))
    return np.array(limits)


def signatures(sets: Sets, chosen: np.ndarray, band: np.ndarray, limits: np.ndarray, num: int, den: int):
    """Signatures of the ``chosen`` sets in ``band``, and the set of each."""
    largest = limits[band + 1] - 1
    segments = 2 * largest * (den - num) // (den + num) + 1
    place = np.full(len(sets.size), -1)
    place[chosen] = np.arange(len(chosen))
    inside = np.flatnonzero(place[sets.owner] >= 0)
    who, value = place[sets.owner[inside]], sets.value[inside]
    offset = np.cumsum(segments) - segments
    draw = arrays.mix(value + np.uint64(7)) >> np.uint64(33)
    segment = offset[who] + ((draw * segments[who].astype(np.uint64)) >> np.uint64(31)).astype(np.int64)
    total = int(segments.sum())
    count = np.bincount(segment, minlength=total)
    content = np.zeros(total, np.uint64)
    np.add.at(content, segment, value)
    owner = np.repeat(np.arange(len(chosen)), segments)
    number = np.arange(total) - offset[owner]
    salt = arrays.mix((band[owner].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64))

    filled = count > 0
    found, of = [arrays.mix(content[filled] + salt[filled])], [owner[filled]]
    empty = segments - np.bincount(owner[filled], minlength=len(chosen))
    wide = count > 1
    seen = np.cumsum(wide) - wide
    seen = seen - seen[offset][owner]
    near = wide & (seen < empty[owner])
    t = np.flatnonzero(near[segment])
    found.append(arrays.mix(content[segment[t]] - value[t] + salt[segment[t]]))
    of.append(who[t])

    lopsided = np.bincount(owner[wide], minlength=len(chosen)) < empty
    size = sets.size[chosen]
    prefix = np.where(lopsided, size + (-size * num) // den + 1, 0)
    at = arrays.expand((sets.end - sets.size)[chosen], prefix)
    found.append(arrays.mix(sets.gram[at] + (np.repeat(band, prefix).astype(np.uint64) << np.uint64(56)) + np.uint64(1)))
    of.append(np.repeat(np.arange(len(chosen)), prefix))
    return np.concatenate(found), chosen[np.concatenate(of)]


def block_signatures(texts: pa.Array, width: int, limits: np.ndarray, num: int, den: int) -> pa.RecordBatch:
    """(sig, node) of every different set of a block."""
    sets = Sets(texts, width)
    first = np.unique(sets.node, return_index=True)[1]
    first = first[sets.size[first] > 0]
    band = np.searchsorted(limits, sets.size[first], side="right") - 1
    up = sets.size[first] * den >= limits[band + 1] * num
    parts = [
        signatures(sets, first, band, limits, num, den),
        signatures(sets, first[up], band[up] + 1, limits, num, den),
    ]
    sig, of = (np.concatenate(x) for x in zip(*parts, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(sig.view(np.int64)), pa.array(sets.node[of])], ["sig", "node"])


def parity_bits(sets: Sets) -> list[bytes]:
    """For each set, whether an odd number of its n-grams falls on each bit.

    The number of bits is a power of two, and the lower half folded on the
    upper one gives the bits of half the length.
    """
    bits = np.maximum(PARITY_BITS, 1 << np.ceil(np.log2(np.maximum(1, sets.size))).astype(np.int64))
    offset = np.cumsum(bits) - bits
    draw = (sets.value >> np.uint64(8)).astype(np.int64)
    odd = np.bincount(offset[sets.owner] + (draw & (bits - 1)[sets.owner]), minlength=int(bits.sum())) & 1
    packed = np.packbits(odd.astype(bool)).tobytes()
    return [packed[a // 8 : (a + n) // 8] for a, n in zip(offset.tolist(), bits.tolist(), strict=True)]


def _vertices(texts: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, node, parity) of every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, "text"):
            sets = Sets(block.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(sets.size), pa.array(sets.node), pa.array(parity_bits(sets), pa.binary())],
                ["id", "n_shingles", "node", "parity"],
            )

    return texts.mapInArrow(count, "id bigint, n_shingles bigint, node bigint, parity binary")


class Group:
    """Vertices that share a segment."""

    def __init__(self, node: np.ndarray, size: np.ndarray, parity: list[bytes], num: int, den: int):
        width = min(map(len, parity))
        self.bits = np.stack([self._fold(p, width) for p in parity])
        self.node, self.size, self.num, self.den = node, size, num, den

    @staticmethod
    def _fold(parity: bytes, width: int) -> np.ndarray:
        return np.bitwise_xor.reduce(np.frombuffer(parity, np.uint64).reshape(-1, width // 8), axis=0)

    def distances(self, i: int) -> np.ndarray:
        """Differing bits of vertex ``i`` and each vertex; -1 if the sets differ too much to link."""
        apart = np.bitwise_count(self.bits ^ self.bits[i]).sum(axis=1, dtype=np.int64)
        most = (self.size + self.size[i]) * (self.den - self.num) // (self.den + self.num)
        return np.where(apart <= most, apart, -1)

    def forest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Edges of a shortest spanning forest (Prim's method).

        Equal distances are ordered by the pair, so that segments shared by
        the same vertices put forward the same edges.
        """
        far = np.iinfo(np.int64).max
        best, parent = np.full(len(self.node), far), np.full(len(self.node), -1)
        edges, i, left = [], 0, np.ones(len(self.node), bool)
        for _ in range(len(self.node) - 1):
            left[i] = False
            apart = self.distances(i)
            draw = arrays.mix((self.node ^ self.node[i]).view(np.uint64)) >> np.uint64(32)
            key = np.where(apart >= 0, (apart << 32) | draw.astype(np.int64), far)
            nearer = left & (key < best)
            best[nearer], parent[nearer] = key[nearer], i
            i = int(np.argmin(np.where(left, best, far)))
            if not left[i] or best[i] == far:
                i = int(np.argmax(left))
            else:
                edges.append((parent[i], i))
        if edges:
            ends = self.node[np.array(edges)]
            yield ends[:, 0], ends[:, 1]

    def between(self, component: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of different components that may link, those of one vertex at a time."""
        for i in range(len(self.node) - 1):
            near = (self.distances(i)[i + 1 :] >= 0) & (component[i + 1 :] != component[i])
            if near.any():
                others = self.node[i + 1 :][near]
                yield np.full(len(others), self.node[i]), others


def different_pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Each pair once, the smaller vertex first."""
    ends = np.sort(np.stack([np.concatenate(side) for side in zip(*found, strict=True)], axis=1), axis=1)
    ends = ends[np.lexsort((ends[:, 1], ends[:, 0]))]
    first = np.append(True, (ends[1:] != ends[:-1]).any(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(ends[first, 0]), pa.array(ends[first, 1])], ["a", "b"])


def _candidates(shared: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs (a, b) to verify among vertices that share a segment.

    ``shared`` has (sig, node, n_shingles, parity, component); without
    components each segment gives a spanning forest, with them all pairs
    between components.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            sig = rest["sig"].to_numpy()
            cuts = np.flatnonzero(np.diff(sig)) + 1
            if len(cuts):
                yield rest.slice(0, cuts[-1]), np.append(0, cuts)
                rest = rest.slice(cuts[-1])
        if rest is not None:
            yield rest, np.array([0, len(rest)])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in groups(batches):
            node, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
            parity, component = table["parity"].to_pylist(), table["component"].to_numpy()
            found, waiting = [], 0
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                group = Group(node[a:b], size[a:b], parity[a:b], num, den)
                for pair in group.forest() if np.isnan(component[a]) else group.between(component[a:b]):
                    found.append(pair)
                    waiting += len(pair[0])
                    if waiting >= PAIRS_AT_ONCE:
                        yield different_pairs(found)
                        found, waiting = [], 0
            if found:
                yield different_pairs(found)

    ordered = shared.repartition("sig").sortWithinPartitions("sig", "node")
    return ordered.mapInArrow(propose, "a bigint, b bigint").distinct()


def _grams(texts: DataFrame, width: int) -> DataFrame:
    """(node, grams) of every row."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, "text"):
            sets = Sets(block.column("text"), width)
            ends = np.concatenate([[0], sets.end]).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(sets.gram.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(sets.node), grams], ["node", "grams"])

    return texts.mapInArrow(gather, "node bigint, grams array<bigint>")


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``.

    Few texts are asked for, so most are ruled out where they are read: a small
    table of bits, the same size for any number of ids, goes to every task.
    Only what passes it is shuffled for the exact join.
    """
    draw = F.xxhash64("id")
    row, bit = F.pmod(draw, F.lit(FILTER_ROWS)), F.shiftrightunsigned(draw, 58).cast("int")
    marks = ids.groupBy(row.alias("_row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    likely = texts.withColumns({"_row": row, "_bit": bit}).join(F.broadcast(marks), "_row")
    # A semi-join would be moved before the filter, and shuffle all texts.
    return likely.filter(F.getbit("_bits", "_bit") == 1).select(*texts.columns).join(ids.distinct(), "id")


def _verify(pairs: DataFrame, facts: DataFrame, texts: DataFrame, rows: int, width: int, num: int, den: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets, taken from the ``rows`` texts, pass the threshold."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = facts.join(nodes, "node").select("id")
    grams = _grams(_with_ids(texts, ids), width).join(nodes, "node", "left_semi").dropDuplicates(["node"])
    grams = stage_table(fewer_parts(grams, rows), "shingles")
    left = grams.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    right = grams.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    close = F.size(F.array_intersect("x", "y")) * (num + den) >= (F.size("x") + F.size("y")) * num
    return fewer_parts(pairs.join(left, "a").join(right, "b").filter(close).select("a", "b"), rows)


def link_documents(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 4, num: int = 85, den: int = 100
) -> DataFrame:
    """(id, n_shingles, component_id) per row; sets link from similarity ``num / den`` on.

    ``component_id`` is the smallest id that links reach, the row's own included.
    """
    arrays.ready(docs.sparkSession)
    limits = band_limits(num, den)
    texts = docs.select(F.coalesce(id_column, F.lit(LAST_ID)).alias("id"), F.col(text).alias("text"))
    vertices = stage_table(_vertices(texts, width), "shingle-sets")
    rows = vertices.count()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, "text"):
            yield block_signatures(block.column("text"), width, limits, num, den)

    filed = texts.select("text").mapInArrow(file, "sig bigint, node bigint")
    same = Window.partitionBy("sig")
    shared = (
        filed.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)})
        .filter("low != high")
        .select("sig", "node")
        .distinct()
    )
    shared = stage_table(fewer_parts(shared, rows), "shared-segments")
    smallest = vertices.groupBy("node").agg(F.min("id").alias("id"))
    facts = vertices.groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity"), F.min("id").alias("id")
    )
    facts = stage_table(fewer_parts(facts.join(shared, "node", "left_semi"), rows), "shared-sets")
    described = facts.drop("id")

    tried = _candidates(shared.join(described, "node").withColumn("component", F.lit(None).cast("bigint")), num, den)
    tried = stage_table(fewer_parts(tried, rows), "pairs")
    links = stage_table(_verify(tried, facts, texts, rows, width, num, den), "links")
    group = connected_components(links)
    placed = shared.join(group.withColumnRenamed("vertex", "node"), "node", "left").select(
        "sig", "node", F.coalesce("component", "node").alias("component")
    )
    apart = (
        placed.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same)})
        .filter("low != high")
        .drop("low", "high")
    )
    rest = _candidates(apart.join(described, "node"), num, den).join(tried, ["a", "b"], "left_anti")
    rest = stage_table(fewer_parts(rest, rows), "pairs")
    if not rest.isEmpty():
        group = connected_components(links.unionByName(_verify(rest, facts, texts, rows, width, num, den)))
    group = group.withColumnRenamed("vertex", "node")

    members = smallest.join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = members.groupBy("component").agg(F.min("id").alias("component_id"))
    named = members.join(heads, "component").select("node", "component_id")
    named = stage_table(fewer_parts(named, rows), "components")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return vertices.join(named, "node").select(
        F.nullif("id", F.lit(LAST_ID)).alias(id_column),
        "n_shingles",
        F.nullif(component, F.lit(LAST_ID)).alias("component_id"),
    )
