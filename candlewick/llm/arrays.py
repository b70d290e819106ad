"""NumPy work on whole Arrow columns of text: words, their hashes and ragged ranges.

Functions here take a block of texts at once and never loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from candlewick.session import portable_udfs, worker_cache

#: Text bytes handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Longest run of powers that is computed once.
KEPT_POWERS = 1 << 18
#: Words that are hashed together.
HASHED_WORDS = 1 << 15
#: Texts in a block at most, so that a text number fits the bits that packed keys leave it.
BLOCK_TEXTS = 4096

#: Odd multipliers of the polynomial hashes over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


def ready(spark: SparkSession) -> None:
    """Prepare a session for functions over Arrow batches of text.

    Long texts make large batches; a batch is held by Spark and by Python at
    once, so it is kept to a few blocks.
    """
    portable_udfs()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 * BLOCK_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, out=p)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base², … modulo 2⁶⁴; not to be changed, since short runs are kept."""
    if n > KEPT_POWERS:
        return _powers(base, n)
    kept = worker_cache("powers")
    if base not in kept:
        kept[base] = _powers(base, KEPT_POWERS)
    return kept[base][:n]


class Ranges:
    """Hashes of arbitrary ranges of a sequence, from one running sum."""

    def __init__(self, values: np.ndarray, base: int):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(powers(base, n) * values, out=self.sums[1:])
        self.shift = powers(pow(base, -1, 1 << 64), n + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


class Words(NamedTuple):
    """The words of several texts in order: text number, byte range and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets of each; null is empty."""
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def byte_ranges(data: np.ndarray, lower: bool = False) -> Ranges:
    """Hashes of any byte range; ``lower`` reads A to Z as a to z."""
    code = np.arange(256, dtype=np.uint64)
    if lower:
        code[65:91] += np.uint64(32)
    return Ranges(mix(code + np.uint64(BYTE_BASE))[data], BYTE_BASE)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words (runs of anything but ASCII white space) of the texts at ``offsets``."""
    n = len(data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    hashes = np.zeros(len(start), np.uint64)
    # Hashing takes many times the memory of its bytes, so it goes by stretches of text.
    for k in range(0, len(start), HASHED_WORDS):
        own_start, own_end = start[k : k + HASHED_WORDS], end[k : k + HASHED_WORDS]
        first = own_start[0]
        hashes[k : k + HASHED_WORDS] = byte_ranges(data[first : own_end[-1]], lower).hash(own_start - first, own_end - first)
    return Words(text, start, end, hashes)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` text bytes."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
            last = min(last, first + BLOCK_TEXTS)
            yield batch.slice(first, last - first)
            first = last


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start+1, … for each range, one after another."""
    total = int(counts.sum())
    steps = np.ones(total, np.int64)
    filled = counts > 0
    starts, counts = starts[filled], counts[filled]
    if not total:
        return steps
    heads = np.cumsum(counts)[:-1]
    steps[0] = starts[0]
    steps[heads] = starts[1:] - (starts[:-1] + counts[:-1] - 1)
    return np.cumsum(steps)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
