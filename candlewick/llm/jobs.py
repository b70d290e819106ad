"""Corpus jobs over a folder of tables: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import jaccard, leaks, lengths, maxent, pieces, quality, repeats, search, shards, token_files, warc
from candlewick.llm.texts import words
from candlewick.session import scratch_path
from candlewick.sources.tables import read_table


def archive_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to archives that store each payload once, and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, table_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok"
    )


def judge_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text statistics and the line-first verdict of every document."""
    judged = quality.clean_lines(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col("quality")[n].alias(n) for n in names])


def shard_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The shard of every document, no shard over the byte limit."""
    docs = read_table(spark, table_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return shards.assign_shards(sized, "doc_id", "n_bytes")


def remove_repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of every document without passages of documents with smaller ids."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    left = F.concat_ws(" ", words(F.col("kept_text")))
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Document and token totals of the corpus for every context limit."""
    return lengths.context_totals(lengths.length_histogram(read_table(spark, table_dir, "documents")))


def store_token_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and list the documents read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(read_table(spark, table_dir, "documents"), path)
    return token_files.list_documents(spark, path)


def link_similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The group of every document under links of near-equal four-word n-gram sets."""
    return jaccard.link_documents(read_table(spark, table_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its score and overlaps."""
    items = leaks.split_items(read_table(spark, table_dir, "benchmark"))
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return leaks.find_leaks(docs, items).select("doc_id", F.inline("leaks"))


def encode_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_texts(pieces.encode_texts(docs), into="decoded")
    return decoded.select(
        "doc_id",
        F.size("piece_ids").alias("n_pieces"),
        "piece_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def score_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language-model and word-count scores of every document, one in seven of them held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return maxent.score_texts(read_table(spark, table_dir, "documents"), held_out)


def rank_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return search.search_texts(docs, read_table(spark, table_dir, "benchmark"))
