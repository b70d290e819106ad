"""Service log lines to typed records.

The service writes one JSON object per line, but a shipped log also holds
plain-text server lines, tracebacks and truncated objects.  A line is parsed
as a ``map<string,string>``: Spark's JSON reader keeps the raw text of
non-string leaves, gives null for anything that is not a JSON object, and keeps
unknown keys out of the way.  Typed fields are then ``try_cast`` from text, so
a wrong type becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import json_object

# Python logging's default time format, e.g. "2026-03-02 10:30:15,123".
LOGGING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

PARSED_LOG_COLUMNS = [
    "line_id",
    "container",
    "collected_at",
    "parsed",
    "log_ts",
    "level",
    "logger",
    "message",
    "request_id",
    "path",
    "method",
    "status_code",
    "latency_ms",
    "model_inference_ms",
    "rows",
    "pred_len",
    "series_count",
    "client",
    "client_host",
]


def log_time(text: F.Column) -> F.Column:
    """A log timestamp in either the logging module's comma form or ISO 8601 with Z, as UTC."""
    comma = F.try_to_timestamp(text, F.lit(LOGGING_TIME_FORMAT))
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"), text.try_cast("timestamp"))
    return F.coalesce(comma, iso)


def parse_lines(logs: DataFrame) -> DataFrame:
    """Typed fields of each shipped line; ``parsed`` is false for non-object lines."""
    j = logs.select("line_id", "container", "collected_at", json_object("line").alias("_m"))

    def key(k: str) -> F.Column:
        return F.col("_m").getItem(k)

    return j.select(
        "line_id",
        "container",
        "collected_at",
        F.col("_m").isNotNull().alias("parsed"),
        log_time(key("timestamp")).alias("log_ts"),
        key("level").alias("level"),
        key("logger").alias("logger"),
        key("message").alias("message"),
        key("request_id").alias("request_id"),
        key("path").alias("path"),
        key("method").alias("method"),
        key("status_code").try_cast("int").alias("status_code"),
        key("latency_ms").try_cast("double").alias("latency_ms"),
        key("model_inference_ms").try_cast("double").alias("model_inference_ms"),
        key("rows").try_cast("int").alias("rows"),
        key("pred_len").try_cast("int").alias("pred_len"),
        key("series_count").try_cast("int").alias("series_count"),
        key("container").alias("client"),
        key("client_host").alias("client_host"),
    )


def first_shipped(parsed: DataFrame) -> DataFrame:
    """One row per ``line_id``: the earliest collected copy.

    Re-shipped copies can arrive a day apart, so this is a shuffle on
    ``line_id``; ``min_by`` aggregates partially before it and only parsed
    fields, not the raw text, cross the exchange.
    """
    rest = [c for c in parsed.columns if c != "line_id"]
    first = parsed.groupBy("line_id").agg(
        F.min_by(F.struct(*rest), F.struct("collected_at", "container")).alias("r")
    )
    return first.select("line_id", "r.*")


def parse_service_logs(logs: DataFrame) -> DataFrame:
    return first_shipped(parse_lines(logs)).select(*PARSED_LOG_COLUMNS)
