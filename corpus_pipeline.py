"""From raw documents to token ids for training: five stages over the ``documents`` table.

Each stage takes (spark, docs, table_dir) and returns a DataFrame; ``run``
stores the result of each before the next one reads it.  All stages but the
last return the columns they were given, with ``text`` and ``n_chars`` as they
are after the stage.

Rows of the input may hold nulls, repeat, or share an id.  A text without
words leaves with the first stage, equal rows leave but for one with the
second, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.jaccard import link_documents
from candlewick.llm.leaks import find_leaks, split_items
from candlewick.llm.pieces import encode_texts
from candlewick.llm.quality import clean_lines
from candlewick.llm.repeats import remove_repeats
from candlewick.session import fewer_parts, stage_table
from candlewick.sources.tables import read_table


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop menu, notice and noise lines, and documents that are mostly made of them."""
    judged = clean_lines(docs, into="_quality").filter("_quality.kept")
    return _with_text(judged, F.col("_quality.clean_text"), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 over five-word shingles."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = link_documents(keyed, "_key", width=5, num=80, den=100)
    heads = groups.filter("_key = component_id").select("_key")
    kept = keyed.dropDuplicates(["_key"]).join(heads, "_key", "left_semi").select(*docs.columns)
    return fewer_parts(kept, docs.count())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages that stand in a document with a smaller id, and drop documents with nothing left."""
    left = remove_repeats(docs).filter("n_removed < n_words")
    return fewer_parts(_with_text(left, F.col("kept_text"), docs.columns), docs.count())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold the question and the answer of a benchmark item."""
    items = split_items(read_table(spark, table_dir, "benchmark"))
    return find_leaks(docs, items, into="_leaks").filter(F.size("_leaks") == 0).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_texts(docs).select("doc_id", "source", "lang", "piece_ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode_text),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``table_dir``."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
