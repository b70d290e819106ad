"""Jobs over health snapshots, benchmark runs and raw trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import fleet, trades
from candlewick.session import use_utc
from candlewick.sources.tables import read_table

MAX_BODY_MB = 10


def health_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each health snapshot graded: memory and disk warnings and readiness status."""
    use_utc(spark)
    return fleet.health_status(read_table(spark, table_dir, "health_snapshots"))


def run_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark runs summarised per cohort and run shape."""
    use_utc(spark)
    return fleet.run_summary(read_table(spark, table_dir, "bench_runs"))


def compare_runs(spark: SparkSession, table_dir: str, baseline: str = "cpu-direct") -> DataFrame:
    """Speed-up and overhead of each cohort against the baseline cohort."""
    return fleet.compare_runs(run_summary(spark, table_dir), baseline)


def ticks_to_candles(spark: SparkSession, table_dir: str, minutes: int = 1) -> DataFrame:
    """Candles per symbol and bucket from raw trades."""
    use_utc(spark)
    return trades.to_candles(read_table(spark, table_dir, "ticks"), minutes)


def oversized_payloads(spark: SparkSession, table_dir: str, limit_mb: float = MAX_BODY_MB) -> DataFrame:
    """Request bodies over the size limit, by UTF-8 byte length."""
    use_utc(spark)
    p = read_table(spark, table_dir, "payloads").select("payload_id", F.octet_length("body").cast("long").alias("body_bytes"))
    return p.where(F.col("body_bytes") > F.lit(limit_mb * 1024 * 1024))


# DuckDB statements that state what the jobs above return, used to cross-check them.

HEALTH_STATUS_SQL = """
SELECT instance, ts, CASE WHEN model_loaded THEN 'healthy' ELSE 'degraded' END AS status,
  CASE WHEN memory_percent IS NULL THEN NULL WHEN memory_percent >= 90 THEN 'warning' ELSE 'ok' END AS memory_status,
  CASE WHEN disk_percent IS NULL THEN NULL WHEN disk_percent >= 90 THEN 'warning' ELSE 'ok' END AS disk_status,
  round(memory_total_bytes / 1048576.0, 2) AS memory_total_mb, round(disk_free_bytes / 1073741824.0, 2) AS disk_free_gb
FROM health_snapshots
"""

RUN_SUMMARY_SQL = """
SELECT cohort, input_length, pred_length, sample_count,
  count(*) FILTER (WHERE status = 'success' AND elapsed_time IS NOT NULL) AS n_ok,
  count(*) FILTER (WHERE NOT (status = 'success' AND elapsed_time IS NOT NULL)) AS n_failed,
  avg(elapsed_time) FILTER (WHERE status = 'success') AS mean_s,
  min(elapsed_time) FILTER (WHERE status = 'success') AS min_s,
  max(elapsed_time) FILTER (WHERE status = 'success') AS max_s,
  avg(elapsed_time / pred_length) FILTER (WHERE status = 'success') AS mean_time_per_point,
  avg(pred_length / elapsed_time) FILTER (WHERE status = 'success') AS mean_throughput
FROM bench_runs GROUP BY ALL
"""

COMPARE_RUNS_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL}),
b AS (SELECT input_length, pred_length, sample_count, mean_s AS base_s FROM s WHERE cohort = 'cpu-direct' AND mean_s IS NOT NULL)
SELECT s.cohort, s.input_length, s.pred_length, s.sample_count, b.base_s, s.mean_s,
  b.base_s / s.mean_s AS speedup, (s.mean_s - b.base_s) / b.base_s * 100 AS overhead_pct
FROM s JOIN b USING (input_length, pred_length, sample_count)
WHERE s.cohort <> 'cpu-direct' AND s.mean_s IS NOT NULL
"""

TICKS_TO_CANDLES_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at, symbol, ts, price, size) AS rn
                          FROM ticks) WHERE rn = 1),
t AS (SELECT upper(trim(symbol, ' \t\n\r')) AS symbol,
        make_timestamp(1772409600000000 + CAST(floor((epoch_us(ts) - 1772409600000000) / 60000000.0) AS BIGINT) * 60000000) AS bucket,
        ts, trade_id, price, coalesce(size, 0) AS size
      FROM d WHERE price IS NOT NULL AND isfinite(price) AND price > 0)
SELECT symbol, bucket, arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (ts, trade_id)) AS close, sum(size) AS volume, CAST(round(sum(price * size), 2) AS DECIMAL(18, 2)) AS amount,
  count(*) AS trades
FROM t GROUP BY ALL
"""

OVERSIZED_PAYLOADS_SQL = """
SELECT payload_id, CAST(octet_length(encode(body)) AS BIGINT) AS body_bytes FROM payloads
WHERE octet_length(encode(body)) > 10 * 1024 * 1024
"""
