"""A live latency histogram per route in sliding windows.

Each micro-batch brings the request log up to date for the hours it touches,
then counts the requests of those hours again: once per half minute and route,
with one count per bucket bound.  Such counts add up, so a window is the sum of
its ten half minutes and no request is copied into windows.  Windows that a
late line changes are written again, whatever its age, so the table is the same
for any split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.columns import MICROS
from candlewick.operators import traffic
from candlewick.operators.metrics import bucket_quantile
from candlewick.streaming.hours import hour_of, read_hours, replace_hours, trigger
from candlewick.streaming.traffic import request_log_batch

SLIDE_S = 30
WINDOW_S = 300


def sliding_histograms(log: DataFrame, slide_s: int = SLIDE_S, window_s: int = WINDOW_S) -> DataFrame:
    """Cumulative latency counts and p95 per route for every window with a request."""
    slide = slide_s * MICROS
    timed = traffic.served(log).where(F.col("latency_s").isNotNull() & F.col("ts").isNotNull())
    bounds = [*traffic.LATENCY_BOUNDS, float("inf")]
    counts = [F.count_if(F.col("latency_s") <= bound).alias(f"_b{k}") for k, bound in enumerate(bounds[:-1])]
    counts.append(F.count(F.lit(1)).alias(f"_b{len(bounds) - 1}"))
    slot = F.floor(F.unix_micros("ts") / F.lit(slide)).cast("bigint")
    slots = timed.groupBy("route", slot.alias("_slot")).agg(*counts)
    starts = F.sequence(F.col("_slot") - (window_s // slide_s - 1), F.col("_slot"))
    windows = slots.withColumn("_start", F.explode(starts)).groupBy("_start", "route").agg(
        F.array(*[F.sum(f"_b{k}") for k in range(len(bounds))]).alias("buckets")
    )
    hist = F.zip_with(F.array(*map(F.lit, bounds)), "buckets", lambda le, n: F.struct(le.alias("le"), n.cast("double").alias("rate")))
    return windows.select(
        F.timestamp_micros(F.col("_start") * F.lit(slide)).alias("window_start"), "route", "buckets", bucket_quantile(hist, F.lit(0.95)).alias("p95")
    )


def latency_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Update the request log, then the windows of the hours that changed and those that reach into them."""
    changed = [h for h in request_log_batch(batch, batch_id, f"{root}/lines", f"{root}/request_log") if h >= 0]
    if not changed:
        return
    hours = sorted({h - k for h in changed for k in (0, 1)})
    read = sorted({h + k for h in hours for k in (0, 1)})
    log = batch.sparkSession.read.parquet(f"{root}/request_log").where(F.col("hour").isin(read))
    windows = sliding_histograms(log).withColumn("hour", hour_of("window_start")).where(F.col("hour").isin(hours))
    replace_hours(windows, f"{root}/windows", hours)


def start_latency(log_lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = log_lines.writeStream.foreachBatch(lambda df, batch_id: latency_batch(df, batch_id, root))
    return trigger(w.option("checkpointLocation", checkpoint), available_now).start()


def latency_windows(spark: SparkSession, root: str) -> DataFrame:
    """All windows as they are now."""
    return read_hours(spark, f"{root}/windows").drop("hour")
