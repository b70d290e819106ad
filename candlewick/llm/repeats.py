"""Removes passages that already stand in an earlier document.

A window is a fixed number of consecutive words.  Every word covered by a
window that also starts in a document with a smaller id goes; windows are
judged on the input, so the result does not depend on the order of removal.

Method: each window is filed under its minimiser, the word of the window that
comes first in a fixed order (long words first, then by hash).  Neighbouring
windows mostly share it and travel as one packed string to the bucket of that
word, so a text is shuffled about three times over, not once per window.  In
the bucket, the windows are sorted, and the smallest document of each is known.

Before the shuffle, a packed string seen in several documents of one block is
settled for all but the first of them.  So a passage in a third of all
documents sends one string per block of text, not one per document.

Defined results: a null or empty text has no words; a text shorter than a
window keeps all; a null id counts as the largest; rows with equal ids never
remove words from each other; all input columns stay, the added ones are named
by ``ADDED`` and replace columns of that name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm import arrays
from candlewick.llm.texts import WORD
from candlewick.session import fewer_parts, stage_table

WINDOW = 13
#: Packed text of one bucket; it bounds the memory of a task.
BUCKET_BYTES = 8 << 20
#: Tasks that the buckets are dealt to, at most; a task takes its buckets one after another.
BUCKET_TASKS = 20_000
#: Packed text per byte of input, for windows of any width.
SPREAD = 3

ADDED = ("n_words", "n_removed", "kept_text")
CUT_DDL = "struct<n_removed: bigint, kept_text: string>"
#: Bytes of one block of input, the reach of the combining step.
BLOCK_BYTES = 2 << 20
LAST_ID = np.iinfo(np.int64).max

SPANS = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
PACKED = pa.schema([("bucket", pa.int32()), ("text_size", pa.int64()), ("text", pa.binary()), ("facts", pa.binary())])


def _spans(ids: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, keys, first, last)], schema=SPANS)


def pack_windows(ids: np.ndarray, keys: np.ndarray, texts: pa.Array, window: int, buckets: int) -> pa.RecordBatch:
    """The packed strings of one block of documents, one row per bucket.

    ``facts`` holds, per string, its byte length, document, text key and word
    position.  Rows without text hold spans that are settled already.
    """
    data, offsets = arrays.text_bytes(texts)
    words = arrays.find_words(data, offsets)
    n = len(words.start)
    empty = pa.RecordBatch.from_arrays([pa.array([], f.type) for f in PACKED], schema=PACKED)
    if n < window:
        return empty
    long = np.uint64(15) - np.minimum(words.end - words.start, 15).astype(np.uint64)
    order = (long << np.uint64(60)) | (words.hash >> np.uint64(4))
    least = arrays.sliding_min(order, window)
    whole = words.text[: n - window + 1] == words.text[window - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (words.text[1 : n - window + 1] != words.text[: n - window])
    first = np.flatnonzero(new)
    if not len(first):
        return empty
    windows = np.add.reduceat(whole.astype(np.int64), first)
    last = first + windows + window - 1
    text = words.text[first]
    word_no = first - np.searchsorted(words.text, text)
    print_1, print_2 = (arrays.Ranges(words.hash, b).hash(first, last) for b in arrays.WORD_BASES)
    rank = np.lexsort((ids[text], print_2, print_1))
    p1, p2, doc = print_1[rank], print_2[rank], ids[text][rank]
    head = np.ones(len(rank), bool)
    head[1:] = (p1[1:] != p1[:-1]) | (p2[1:] != p2[:-1])
    smallest = doc[np.flatnonzero(head)][np.cumsum(head) - 1]
    settled, sent = rank[doc > smallest], rank[doc == smallest]

    bucket = (arrays.mix(least[first]) % np.uint64(buckets)).astype(np.int32)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    raw, codec = data.tobytes(), pa.Codec("zstd", compression_level=1)
    begin, end = words.start[first], words.end[last - 1]
    facts = np.stack([end - begin, ids[text], keys[text], word_no])
    out = {name: [] for name in PACKED.names}

    def add(where: int, body: bytes, about: np.ndarray) -> None:
        out["bucket"].append(where)
        out["text_size"].append(len(body))
        out["text"].append(codec.compress(body, asbytes=True))
        out["facts"].append(np.ascontiguousarray(about).tobytes())

    cuts = np.flatnonzero(np.diff(bucket[sent])) + 1
    for group in np.split(sent, cuts):
        pieces = zip(begin[group].tolist(), end[group].tolist(), strict=True)
        add(int(bucket[group[0]]), b"".join([raw[a:b] for a, b in pieces]), facts[:, group])
    if len(settled):
        about = facts[:, settled]
        about[0] = windows[settled] + window - 1
        add(int(ids[text[settled[0]]] % buckets), b"", about)
    return pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in PACKED], schema=PACKED)


def repeated_spans(parts: list[tuple[bytes, np.ndarray]], window: int) -> pa.RecordBatch:
    """Word ranges in one bucket that repeat a window of a smaller document."""
    facts = np.concatenate([f for _, f in parts], axis=1)
    hashes, counts = [], []
    for body, f in parts:
        data, offsets = np.frombuffer(body, np.uint8), np.concatenate([[0], np.cumsum(f[0])])
        words = arrays.find_words(data, offsets)
        hashes.append(words.hash)
        counts.append(np.bincount(words.text, minlength=f.shape[1]))
    word, count = np.concatenate(hashes), np.concatenate(counts)
    _, doc, key, word_no = facts
    windows = count - window + 1
    begin = np.cumsum(count) - count
    at = arrays.expand(begin, windows)
    owner = np.repeat(np.arange(len(count)), windows)
    print_1, print_2 = (arrays.Ranges(word, b).hash(at, at + window) for b in arrays.WORD_BASES)
    rank = np.argsort(print_1, kind="stable")
    p1, p2 = print_1[rank], print_2[rank]
    head = np.ones(len(rank), bool)
    head[1:] = (p1[1:] != p1[:-1]) | (p2[1:] != p2[:-1])
    heads = np.flatnonzero(head)
    smallest = np.minimum.reduceat(doc[owner[rank]], heads)[np.cumsum(head) - 1]
    repeated = np.zeros(len(rank), bool)
    repeated[rank] = smallest < doc[owner[rank]]
    hit = np.flatnonzero(repeated)
    place = at[hit] - begin[owner[hit]] + word_no[owner[hit]]
    run = np.ones(len(hit), bool)
    run[1:] = (owner[hit][1:] != owner[hit][:-1]) | (np.diff(hit) != 1)
    tail = np.append(run[1:], True)
    who = owner[hit][run]
    return _spans(doc[who], key[who], place[run], place[tail[: len(hit)]] + window)


def find_repeats(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges to remove: (id, key, first, last), ``last`` not included.

    ``texts`` has (id, key, text): id not null, key telling apart texts with one id.
    """
    arrays.ready(texts.sparkSession)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + SPREAD * total // BUCKET_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, "text", BLOCK_BYTES):
            ids, keys = (block.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key"))
            yield pack_windows(ids, keys, block.column("text"), window, buckets)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, bucket, parts = pa.Codec("zstd"), None, []
        for batch in batches:
            for row in batch.to_pylist():
                facts = np.frombuffer(row["facts"], np.int64).reshape(4, -1)
                if not row["text_size"]:
                    yield _spans(facts[1], facts[2], facts[3], facts[3] + facts[0])
                    continue
                if row["bucket"] != bucket and parts:
                    yield repeated_spans(parts, window)
                    parts = []
                bucket = row["bucket"]
                parts.append((codec.decompress(row["text"], row["text_size"], asbytes=True), facts))
        if parts:
            yield repeated_spans(parts, window)

    packed = texts.mapInArrow(pack, "bucket int, text_size bigint, text binary, facts binary")
    sorted_buckets = packed.repartition(min(buckets, BUCKET_TASKS), "bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(judge, "id bigint, key bigint, first bigint, last bigint")


def cut_words(text: bytes, spans: list[dict]) -> tuple[int, str]:
    """How many words the spans cover, and the text without them and the space after them."""
    data = np.frombuffer(text, np.uint8)
    words = arrays.find_words(data, np.array([0, len(data)]))
    n = len(words.start)
    gone = np.zeros(n + 1, np.int64)
    np.add.at(gone, [x["first"] for x in spans], 1)
    np.add.at(gone, [x["last"] for x in spans], -1)
    gone = np.cumsum(gone)[:n] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~gone, [False]]).astype(np.int8))).reshape(-1, 2)
    begin = np.append(words.start, len(data))
    kept = b"".join([text[begin[a] : begin[b]] for a, b in edges])
    return int(gone.sum()), kept.decode()


def _cut_column(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [
        None if t is None else dict(zip(("n_removed", "kept_text"), cut_words(t.encode(), s), strict=True))
        for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    ]
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("kept_text", pa.string())]))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with its word count, removed words and remaining text (``ADDED``)."""
    order = F.coalesce(F.col(id_column), F.lit(int(LAST_ID)))
    key = F.xxhash64(F.col(text))
    texts = docs.select(order.alias("id"), key.alias("key"), F.col(text).alias("text"))
    spans = (
        find_repeats(texts, window)
        .groupBy("id", "key")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("_spans"))
    )
    spans = stage_table(fewer_parts(spans, docs.count()), "repeated-spans")
    kept = docs.drop(*ADDED)
    joined = kept.withColumns({"_id": order, "_key": key}).join(
        spans.select(F.col("id").alias("_id"), F.col("key").alias("_key"), "_spans"), ["_id", "_key"], "left"
    )
    hit = F.col("_spans").isNotNull()
    cut = F.arrow_udf(_cut_column, CUT_DDL)(F.when(hit, F.col(text)), F.col("_spans"))
    return (
        joined.withColumn("_cut", cut)
        .withColumns(
            {
                "n_words": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
                "n_removed": F.coalesce(F.col("_cut.n_removed"), F.lit(0)).cast("long"),
                "kept_text": F.when(hit, F.col("_cut.kept_text")).otherwise(F.col(text)),
            }
        )
        .drop("_id", "_key", "_spans", "_cut")
    )
