"""Assigns rows to shards of bounded size by extendible hashing.

Every row has a 64-bit hash.  The directory starts with one shard; a shard
over the byte limit splits on the next bit of the hash, and only that one,
until every shard fits.  A shard is named by the bits its rows share, so
small keys keep their shard when other shards split.

The upper bits come from the key and the lower ones from the row's number, so
even a key that holds a third of all rows splits until it fits.  Only a single
row larger than the limit stays over it, alone in its shard.

Defined results: null keys hash like any other value; a null size counts as
no bytes; equal rows are separate rows; an empty table gives no rows; input
columns are kept (names the result adds are parameters of this module).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import stage_table

SHARD_BYTES = 64 << 20
HASH_BITS = 64
KEY_BITS = 40
#: Depth, beyond that of an even spread, that one pass over the hashes covers.
SPARE_BITS = 5

ADDED = ("shard", "shard_depth", "shard_bytes", "shard_rows")


def row_hash(key: Column, number: Column) -> Column:
    """Key bits above, row bits below; bit 63 is the first bit of the directory."""
    low = HASH_BITS - KEY_BITS
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), low), low)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(number, key), KEY_BITS))


def prefix(h: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a hash as a string of 0 and 1."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.substring(F.lpad(F.bin(h), HASH_BITS, "0"), F.lit(1), depth)


def split_cells(cells: DataFrame, start: int, depth: int, limit: int) -> DataFrame:
    """Directory entries of cells with ``depth`` bits: the shortest prefixes that fit.

    ``cells`` has (cell, n_bytes, n_rows).  Each cell adds one row per level
    above it; a cell whose own bytes exceed the limit has no entry yet.
    """
    levels = cells.select(
        "cell", "n_bytes", "n_rows", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("shard_depth")
    ).withColumn("shard", F.expr("substring(cell, 1, shard_depth)"))
    fits = (
        levels.groupBy("shard", "shard_depth")
        .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
        .filter((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("shard_depth") == HASH_BITS))
    )
    return (
        levels.select("cell", "shard", "shard_depth")
        .join(fits, ["shard", "shard_depth"])
        .groupBy("cell")
        .agg(F.min_by(F.struct(*ADDED), "shard_depth").alias("entry"))
        .select("cell", "entry.*")
    )


def assign_shards(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with the shard of each row, its depth, bytes and row count.

    One pass usually settles every row; rows of cells that are still too large
    go into another pass over deeper bits.
    """
    kept = [F.col(c) for c in rows.columns if c not in ADDED]
    size_of = F.coalesce(F.col("_size").cast("long"), F.lit(0))
    todo = stage_table(
        rows.select(*kept, F.col(key).alias("_key"), F.col(size).alias("_size"))
        .withColumn("_number", F.monotonically_increasing_id())
        .select(*kept, size_of.alias("_size"), row_hash(F.col("_key"), F.col("_number")).alias("_hash")),
        "shard-rows",
    )
    done, start = [], 0
    while True:
        if start:
            heaviest = todo.groupBy(prefix(F.col("_hash"), start)).agg(F.sum("_size").alias("b")).agg(F.max("b"))
        else:
            heaviest = todo.agg(F.sum("_size"))
        total = heaviest.first()[0] or 0
        depth = min(HASH_BITS, start + math.ceil(math.log2(max(1, total / limit))) + SPARE_BITS)
        at = todo.withColumn("cell", prefix(F.col("_hash"), depth))
        cells = at.groupBy("cell").agg(F.sum("_size").alias("n_bytes"), F.count("*").alias("n_rows"))
        entries = stage_table(split_cells(cells, start, depth, limit), "shard-directory")
        done.append(at.join(entries, "cell").drop("cell", "_hash", "_size"))
        left = at.join(entries, "cell", "left_anti").drop("cell")
        if depth == HASH_BITS or left.isEmpty():
            return reduce(DataFrame.unionByName, done)
        todo, start = stage_table(left, "shard-rows"), depth


def write_shards(docs: DataFrame, path: str, key: str, text: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet with one folder per shard."""
    sized = docs.withColumn("_text_bytes", F.octet_length(text))
    sharded = assign_shards(sized, key, "_text_bytes", limit).drop("_text_bytes", *ADDED[1:])
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
