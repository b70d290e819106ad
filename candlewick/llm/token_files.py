"""Compressed files of token ids in document order.

The files are a Parquet table, so Spark writes, lists and reads them on any
file system.  A row is a segment of some million ids: whole documents, one
frequency table, and blocks that are coded with it and decoded independently,
each with its lane states (its checkpoint) and a checksum of its ids.

Rows are ordered by document id over all files; ``shard`` numbers the ranges,
and ``first_id`` counts the ids of a range before the segment.

Defined results: a null or empty text has the end id alone; null document ids
come first; rows with equal ids are ordered by a hash of their text, then by
position; an empty table gives no segments; other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm import arrays, rans
from candlewick.llm.tokens import text_encoder

END_ID = 0
SHARD_BYTES = 32 << 20
SEGMENT_IDS = 2 << 20
BLOCK_IDS = 1 << 20

BLOCK = pa.struct([("n_ids", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())])
SEGMENT = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int32())),
        ("symbols", pa.binary()),
        ("frequencies", pa.binary()),
        ("blocks", pa.list_(BLOCK)),
    ]
)
SEGMENT_DDL = (
    "shard int, first_id bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<int>, symbols binary, "
    "frequencies binary, blocks array<struct<n_ids: int, crc32: bigint, states: binary, words: binary>>"
)
DOCUMENT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("shard", pa.int32()),
        ("first_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids_crc32", pa.int64()),
    ]
)
DOCUMENT_DDL = "doc_id bigint, shard int, first_id bigint, n_tokens bigint, ids_crc32 bigint"


def pack_segment(shard: int, first_id: int, doc_ids: list, lengths: np.ndarray, ids: np.ndarray) -> dict:
    """A row of the file format."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    coded = (np.cumsum(counts > 0) - 1)[ids]
    freq = rans.make_table(counts[symbols])
    blocks = []
    for first in range(0, len(ids), BLOCK_IDS):
        states, words = rans.encode(coded[first : first + BLOCK_IDS], freq)
        part = ids[first : first + BLOCK_IDS]
        blocks.append(
            {"n_ids": len(part), "crc32": zlib.crc32(part.tobytes()), "states": states.tobytes(), "words": words.tobytes()}
        )
    return {
        "shard": shard,
        "first_id": first_id,
        "n_ids": len(ids),
        "doc_ids": doc_ids,
        "doc_lengths": lengths,
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": freq.astype("<u4").tobytes(),
        "blocks": blocks,
    }


def unpack_segment(row: dict) -> np.ndarray:
    """The ids of a segment; a block that fails its checksum raises an error."""
    symbols = np.frombuffer(row["symbols"], "<u4")
    decoder = rans.Decoder(np.frombuffer(row["frequencies"], "<u4").astype(np.int64))
    parts = []
    for block in row["blocks"]:
        states, words = np.frombuffer(block["states"], "<u8"), np.frombuffer(block["words"], "<u4")
        part = symbols[decoder.decode(states, words, block["n_ids"])]
        if zlib.crc32(part.tobytes()) != block["crc32"]:
            raise ValueError(f"token block at id {row['first_id']} of shard {row['shard']} is damaged")
        parts.append(part)
    return np.concatenate(parts)


def write_tokens(docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text", folder: str | None = None) -> None:
    """Encode all texts and write their ids under ``path`` in document order."""
    arrays.ready(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(folder), TaskContext.get().partitionId()
        first_id, doc_ids, lengths, ids = 0, [], [], []

        def segment() -> pa.RecordBatch:
            row = pack_segment(shard, first_id, doc_ids, np.concatenate(lengths), np.concatenate(ids))
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT)

        for block in arrays.text_blocks(batches, "text"):
            found, counts = encoder.encode(block.column("text"))
            ids.append(np.insert(found, np.cumsum(counts), END_ID))
            lengths.append(counts + 1)
            doc_ids += block.column("doc_id").to_pylist()
            if (n := sum(map(len, ids))) >= SEGMENT_IDS:
                yield segment()
                first_id, doc_ids, lengths, ids = first_id + n, [], [], []
        if doc_ids:
            yield segment()

    order = ["doc_id", "_tie", "_row"]
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text).alias("text"),
        F.xxhash64(text).alias("_tie"),
        F.monotonically_increasing_id().alias("_row"),
    )
    ranges = rows.repartitionByRange(1 + total // SHARD_BYTES, *order).sortWithinPartitions(*order)
    ranges.mapInArrow(pack, SEGMENT_DDL).write.parquet(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = memoryview(unpack_segment(row).astype("<u4").tobytes())
            ends = np.cumsum(row["doc_lengths"])
            starts = ends - row["doc_lengths"]
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(ends), row["shard"], np.int32)),
                    pa.array(row["first_id"] + starts),
                    pa.array(np.array(row["doc_lengths"], np.int64)),
                    pa.array(sums, pa.int64()),
                ],
                schema=DOCUMENT,
            )


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: its first id over all files, its length and checksum."""
    arrays.ready(spark)
    segments = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    return (
        segments.mapInArrow(_read_documents, DOCUMENT_DDL)
        .join(starts, "shard")
        .select("doc_id", (F.col("shard_start") + F.col("first_id")).alias("start"), "n_tokens", "ids_crc32")
    )
