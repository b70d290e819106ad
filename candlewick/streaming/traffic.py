"""Service logs and forecast payloads as streams.

* :func:`start_request_log` keeps the request log current with a
  ``foreachBatch`` merge: parsed lines are stored once per ``line_id``
  (re-shipped copies are dropped across batches), and the request-log days a
  batch can change are recomputed from the stored lines and overwritten.
  A handler line that arrives after its middleware line still lands on the
  right request, because the middleware line's day is recomputed then.
* :func:`start_request_metrics` and :func:`start_rate_limits` are native
  watermarked event-time aggregations over the parsed lines.
* :func:`start_forecasts` validates and answers payloads per micro-batch and
  writes each batch's output under its batch id, so a replayed batch
  replaces its own rows and never duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import requests as R
from candlewick.operators import traffic
from candlewick.session import stage_table
from candlewick.sources import logs
from candlewick.sources import payloads as P
from candlewick.sources.tables import overwrite_partitions, read_if_there
from candlewick.streaming.hours import add_rows, hour_of, start_with_state, touched_hours, trigger

LOG_SCHEMA = "line_id long, collected_at timestamp, container string, stream string, line string"
PAYLOAD_SCHEMA = "payload_id long, received_at timestamp, path string, request_id string, container string, client_ip string, body string"


def request_log_batch(batch: DataFrame, batch_id: int, lines_path: str, log_path: str) -> list[int]:
    """Store the batch's new lines, rewrite the request-log hours they can change, and return these hours.

    Both tables are partitioned by hour of the log time, so a batch reads and
    rewrites only the hours around its own lines, however late they arrive.
    """
    spark = batch.sparkSession
    parsed = stage_table(logs.first_shipped(logs.parse_lines(batch)).withColumn("hour", hour_of("log_ts")), "log-lines")
    hours = touched_hours(parsed, "log_ts")
    if not hours:
        return []
    if (stored := read_if_there(spark, lines_path)) is not None:
        seen = stored.where(F.col("hour").isin(hours) & (F.col("batch") != batch_id)).select("hour", "line_id")
        parsed = parsed.join(seen, ["hour", "line_id"], "left_anti")
    add_rows(parsed, lines_path, batch_id)
    # A handler line attaches to a middleware line up to 300 s later,
    # which may fall in the next hour; that hour needs its previous one.
    touched = sorted(set(hours) | {h + 1 for h in hours if h >= 0})
    around = sorted(set(touched) | {h - 1 for h in touched if h >= 0})
    lines = spark.read.parquet(lines_path).where(F.col("hour").isin(around)).drop("hour", "batch")
    rows = traffic.build_request_log(lines).withColumn("hour", hour_of("ts")).where(F.col("hour").isin(touched))
    overwrite_partitions(rows, log_path, "hour")
    return touched


def start_request_log(log_lines: DataFrame, lines_path: str, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = log_lines.writeStream.foreachBatch(lambda df, batch_id: request_log_batch(df, batch_id, lines_path, log_path))
    return trigger(w.option("checkpointLocation", checkpoint), available_now).start()


def _parsed_stream(log_lines: DataFrame, late_minutes: int) -> DataFrame:
    """Parsed lines, re-shipped copies dropped, with the end of their minute as event time.

    With the watermark on the minute's end, a line is only too late when its
    minute has closed.  Ends lie up to a minute after the lines, hence the
    longer delay.  A handler line belongs to a request that may end 300 s later,
    so its minute is that of the last request it can belong to, and the delay
    is longer by as much.
    """
    p = logs.parse_lines(log_lines).where(F.col("parsed") & F.col("log_ts").isNotNull() & F.col("request_id").isNotNull())
    last_use = F.when(traffic.handler_status(F.col("message")).isNotNull(), F.col("log_ts") + F.expr("INTERVAL 300 SECONDS")).otherwise(F.col("log_ts"))
    p = p.withColumn("ends", F.date_trunc("minute", last_use) + F.expr("INTERVAL 1 MINUTE"))
    return p.withWatermark("ends", f"{late_minutes + 1 + traffic.HANDLER_WINDOW_S // 60} minutes").dropDuplicatesWithinWatermark(["line_id"])


def request_metrics(log_lines: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Requests that reached the model per route and one-minute window: total, errors, timeouts.

    Middleware and handler lines are paired by a stream-stream join on
    container and request id within the 300 s the handler may precede the
    middleware line; both sides are watermarked, so join state is dropped
    once no partner can arrive.  Of several handler lines, a request takes the
    latest; then requests are counted.
    """
    p = _parsed_stream(log_lines, late_minutes)
    mw = p.where(F.col("message") == traffic.MIDDLEWARE_MESSAGE).select(
        F.col("container").alias("m_container"), F.col("request_id").alias("m_id"), "line_id", F.col("log_ts").alias("ts"),
        F.col("path").alias("route"), "ends",
    )
    hd = p.where(traffic.handler_status(F.col("message")).isNotNull()).select(
        F.col("container").alias("h_container"), F.col("request_id").alias("h_id"), F.col("log_ts").alias("h_ts"),
        F.struct("log_ts", "line_id").alias("h_order"), traffic.handler_status(F.col("message")).alias("status"),
        F.col("ends").alias("h_ends"),
    )
    j = mw.join(
        hd,
        (F.col("m_container") == F.col("h_container"))
        & (F.col("m_id") == F.col("h_id"))
        & (F.col("h_ts") <= F.col("ts"))
        & (F.col("h_ts") >= F.col("ts") - F.expr("INTERVAL 300 SECONDS"))
        & (F.col("h_ends") >= F.col("ends"))
        & (F.col("h_ends") <= F.col("ends") + F.expr("INTERVAL 360 SECONDS")),
        "inner",
    )
    minute = F.window(F.col("ends"), "1 minute").alias("w")
    one = j.groupBy(minute, "route", "line_id").agg(F.max_by("status", "h_order").alias("status"))
    g = one.groupBy(F.window("w", "1 minute").alias("minute"), "route").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "timeout").alias("timeouts"),
    )
    start = F.col("minute.start") - F.expr("INTERVAL 1 MINUTE")
    return g.select(start.alias("window_start"), "route", "total", "errors", "timeouts")


def start_request_metrics(log_lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = request_metrics(log_lines).writeStream.outputMode("append").format("parquet")
    return start_with_state(trigger(w.option("path", out_path).option("checkpointLocation", checkpoint), available_now), log_lines.sparkSession)


def rate_limits(log_lines: DataFrame, limit: int = 100, late_minutes: int = 5) -> DataFrame:
    """Clients with more than ``limit`` prediction requests in a clock minute."""
    p = _parsed_stream(log_lines, late_minutes)
    mw = p.where((F.col("message") == traffic.MIDDLEWARE_MESSAGE) & F.col("path").isin(traffic.PREDICT_PATHS))
    keyed = mw.select("ends", traffic.rate_key().alias("rate_key")).where(F.col("rate_key").isNotNull())
    g = keyed.groupBy("rate_key", "ends").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit)
    return g.select("rate_key", (F.col("ends") - F.expr("INTERVAL 1 MINUTE")).alias("minute"), "n")


def start_rate_limits(log_lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = rate_limits(log_lines).writeStream.outputMode("append").format("parquet")
    return start_with_state(trigger(w.option("path", out_path).option("checkpointLocation", checkpoint), available_now), log_lines.sparkSession)


def forecast_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Validate and answer one batch of payloads; every output is replaced under this batch id."""
    classified, items = P.validated_items(batch)
    items = stage_table(items, "items")
    bad = P.quarantine(classified)
    outputs = {
        "forecasts": R.drift_points(R.drift_state(R.accepted(items))),
        "violations": P.violations(items),
        "quarantine": bad.join(batch.select("payload_id", "body"), "payload_id"),
    }
    for name, df in outputs.items():
        overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{out_root}/{name}", "batch_id")


def start_forecasts(payloads: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = payloads.writeStream.foreachBatch(lambda df, batch_id: forecast_batch(df, batch_id, out_root))
    return trigger(w.option("checkpointLocation", checkpoint), available_now).start()
