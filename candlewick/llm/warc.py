"""Web archives (WARC) that store each payload once.

Headers travel, payloads do not: rows of (digest, page, url) are shuffled by
payload digest and reduced to one original per digest; every other page with
that payload becomes a ``revisit`` record that names the original.  Payloads
are read a second time, reduced to one per digest, and written with fresh
headers.

Archives are gzip-compressed text files made by Spark's text writer: a WARC
record ends with two line breaks, which is the writer's record separator.  So
they can lie on any file system that Spark writes to, and a lost executor
repeats only its own files.  Readers go by Content-Length, never by separators.

Defined results: a null payload is an empty one; of rows that agree in page
and payload, one is the original and the others revisit it; null pages come
last when the original is chosen; a null url gives an empty target, and line
breaks in a url are dropped; an empty table gives no records; other columns of
the input are not read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import arrays
from candlewick.session import stage_table

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes, on average, in one archive file.
ARCHIVE_BYTES = 32 << 20

RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("digest_ok", pa.bool_()),
    ]
)
RECORD_DDL = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint, digest_ok boolean"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC digests are written.

    The 40 hex digits are eight groups of 20 bits, four base-32 digits each.
    """
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``headers`` with the original of each record that repeats a payload.

    ``headers`` has (row, page_id, url, payload_digest, payload_bytes), ``row``
    being unique.  The originals are a stored table, so Spark can split the
    join where one payload has very many pages.
    """
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row", "url")
    originals = (
        headers.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min(order).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("payload_digest", "original")
    )
    joined = headers.join(stage_table(originals, "warc-originals"), "payload_digest", "left")
    revisits = F.col("original").isNotNull() & (F.col("original.row") != F.col("row"))
    return joined.withColumn("original", F.when(revisits, F.col("original")))


def _record_id(page_id: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), row, F.lit(">"))


def _target(url: Column) -> Column:
    return F.translate(F.coalesce(url, F.lit("")), CRLF, "")


def record_text(payload: Column, date: str) -> Column:
    """One WARC record without the two line breaks that end it.

    ``payload`` is null for revisits, whose block is the HTTP header alone.
    """
    o = F.col("original")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes"),
        F.lit(CRLF * 2),
    )
    block = F.concat(http, F.coalesce(payload, F.lit("")))
    about_original = F.concat(
        F.lit(f"WARC-Profile: {PROFILE}{CRLF}WARC-Refers-To: "),
        _record_id(o["page_id"], o["row"]),
        F.lit(f"{CRLF}WARC-Refers-To-Target-URI: "),
        _target(o["url"]),
        F.lit(f"{CRLF}WARC-Refers-To-Date: {date}{CRLF}"),
    )
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(o.isNull(), "response").otherwise("revisit"),
        F.lit(f"{CRLF}WARC-Record-ID: "),
        _record_id(F.col("page_id"), F.col("row")),
        F.lit(f"{CRLF}WARC-Date: {date}{CRLF}WARC-Target-URI: "),
        _target(F.col("url")),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit(CRLF),
        F.coalesce(about_original, F.lit("")),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}Content-Length: "),
        F.octet_length(block),
        F.lit(CRLF * 2),
        block,
    )


def write_archives(
    pages: DataFrame, path: str, payload: str = "html", min_bytes: int = 0, date: datetime | None = None
) -> None:
    """Write one record per row of ``pages`` (page_id, url, payload) under ``path``."""
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit(""))
    headers = stage_table(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            "url",
            base32_sha1(body).alias("payload_digest"),
            F.octet_length(body).cast("long").alias("payload_bytes"),
        ),
        "warc-headers",
    )
    records = stage_table(resolve_revisits(headers, min_bytes), "warc-records")
    payloads = pages.select(base32_sha1(body).alias("payload_digest"), body.alias("body")).dropDuplicates(
        ["payload_digest"]
    )
    responses = records.filter("original is null").join(payloads, "payload_digest")
    revisits = records.filter("original is not null").withColumn("body", F.lit(None).cast("string"))
    mean = headers.agg(F.avg("payload_bytes")).first()[0] or 0
    (
        responses.unionByName(revisits)
        .select(record_text(F.col("body"), stamp).alias("value"))
        .write.option("lineSep", CRLF * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 1024))))
        .text(path)
    )


def _page_of(record_id: str | None) -> int | None:
    page = record_id.split(":")[2] if record_id else ""
    return int(page) if page else None


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Rows of ``RECORDS`` from an uncompressed archive, one record in memory at a time."""
    while version := stream.readline():
        if not version.strip():
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            head[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(head["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, size = head["warc-payload-digest"].removeprefix("sha1:"), len(payload)
        revisit = head["warc-type"] == "revisit"
        if revisit:
            size = int(http.lower().rpartition(b"content-length:")[2])
        ok = None if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
        yield (
            _page_of(head["warc-record-id"]),
            head["warc-target-uri"],
            head["warc-type"],
            _page_of(head.get("warc-refers-to")),
            digest,
            size,
            ok,
        )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                rows = list(parse_records(stream))
            columns = zip(*rows, strict=True) if rows else [[] for _ in RECORDS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, RECORDS, strict=True)], schema=RECORDS
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``: one row each, payloads checked against their digest."""
    arrays.ready(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_read_files, RECORD_DDL)
