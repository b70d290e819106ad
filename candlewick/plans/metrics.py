"""Jobs over archived metric samples: rates, quantiles and the shipped alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import alerts, metrics
from candlewick.session import use_utc
from candlewick.sources.tables import read_table

REQUESTS = "forecast_requests_total"
MEMORY_MATCH = ".*forecast-api.*"


def _samples(spark: SparkSession, table_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_dir, "samples").select("name", "labels", "ts", "value")


def value_at(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest sample of each series at every 30 s evaluation time, within five minutes."""
    return metrics.value_at(_samples(spark, table_dir))


def counter_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-second rate of every counter series over the trailing five minutes."""
    return metrics.counter_rate_table(_samples(spark, table_dir))


def gauge_over_time(spark: SparkSession, table_dir: str, range_s: int = 300) -> DataFrame:
    """Moving maximum and mean of the concurrency and memory gauges."""
    names = ["forecast_concurrent_requests", "container_memory_usage_bytes"]
    return metrics.gauge_over_time(_samples(spark, table_dir), names, range_s)


def sum_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total request rate per route across instances on the evaluation grid."""
    return metrics.sum_series(_samples(spark, table_dir), REQUESTS, ["route"]).select("ts", "route", "rate")


def histogram_quantile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latency p50, p95 and p99 per route on the grid from bucket rates."""
    return metrics.histogram_quantile(_samples(spark, table_dir))


def histogram_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean request latency per route on the grid: rate of the sum over rate of the count."""
    return metrics.histogram_mean(_samples(spark, table_dir))


def top_series(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest instance and route pairs at each grid time."""
    return metrics.top_series(_samples(spark, table_dir), k)


def label_values(spark: SparkSession, table_dir: str, name: str = REQUESTS, label: str = "route") -> DataFrame:
    """Distinct values of one label of one metric."""
    return metrics.label_values(_samples(spark, table_dir), name, label)


def select_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Memory usage samples of the forecast service containers."""
    return metrics.select_series(_samples(spark, table_dir), "container_memory_usage_bytes", [("name", "=~", MEMORY_MATCH)])


def relabel_samples(spark: SparkSession, table_dir: str) -> DataFrame:
    """Samples after the scrape relabel rules."""
    return metrics.relabel(_samples(spark, table_dir))


def format_metric_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each archived scrape rendered as exposition text."""
    return metrics.format_metric_text(_samples(spark, table_dir))


def parse_metric_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exposition text of every scrape parsed back into samples."""
    return metrics.parse_metric_text(format_metric_text(spark, table_dir))


def _value_at(spark: SparkSession, table_dir: str, names: list[str]) -> DataFrame:
    s = _samples(spark, table_dir)
    return metrics.value_at(s, names)


def memory_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    """Memory used over the memory limit per forecast service container at each grid time."""
    v = _value_at(spark, table_dir, ["container_memory_usage_bytes", "container_spec_memory_limit_bytes"])
    v = v.where(F.coalesce(v["labels"].getItem("name"), F.lit("")).rlike(f"^(?:{MEMORY_MATCH})$"))
    v = v.select(F.col("labels").getItem("name").alias("container"), "name", "ts", "value")
    used = v.where(F.col("name") == "container_memory_usage_bytes").select("container", "ts", F.col("value").alias("used"))
    limit = v.where(F.col("name") == "container_spec_memory_limit_bytes").select("container", "ts", F.col("value").alias("limit"))
    j = used.join(limit, ["container", "ts"])
    return j.select("container", "ts", F.when(F.col("limit") != 0, F.col("used") / F.col("limit")).alias("ratio"))


def errors_while_up(spark: SparkSession, table_dir: str) -> DataFrame:
    """Instances reporting request errors while up, at each grid time."""
    v = _value_at(spark, table_dir, [REQUESTS, "up"])
    inst = F.col("labels").getItem("instance")
    errs = v.where((F.col("name") == REQUESTS) & (F.col("labels").getItem("status") == "error") & (F.col("value") > 0)).select(
        inst.alias("instance"), F.col("labels").getItem("route").alias("route"), "ts", "value"
    )
    up = v.where((F.col("name") == "up") & (F.col("value") == 1)).select(inst.alias("instance"), "ts").distinct()
    return errs.join(up, ["instance", "ts"], "left_semi").select("instance", "route", "ts", "value")


def alert_service_down(spark: SparkSession, table_dir: str) -> DataFrame:
    """Service-down alert per instance: up is 0, firing after one minute."""
    v = _value_at(spark, table_dir, ["up"]).select(F.col("labels").getItem("instance").alias("instance"), "ts", "value")
    return alerts.evaluate(v, ["instance"], F.col("value") == 0, 60, [])


def alert_high_error_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Error share of the request rate above 5% per route for two minutes."""
    share = _error_share(_samples(spark, table_dir))
    return alerts.evaluate(share, ["route"], F.col("share") > 0.05, 120, ["share"])


def _error_share(samples: DataFrame) -> DataFrame:
    r = metrics.rates_at_grid(samples, REQUESTS, ["route", "status"])
    g = r.groupBy("g", "route").agg(
        F.sum("rate").alias("total"), F.sum(F.when(F.col("status") == "error", F.col("rate"))).alias("errors")
    )
    g = g.where(F.col("total") != 0)
    return g.select("route", F.col("g").alias("ts"), (F.coalesce(F.col("errors"), F.lit(0.0)) / F.col("total")).alias("share"))


def alert_high_latency(spark: SparkSession, table_dir: str) -> DataFrame:
    """p95 latency from the buckets above 5 s per route for five minutes."""
    q = metrics.histogram_quantile(_samples(spark, table_dir), (0.95,)).select("route", "ts", F.col("value").alias("p95"))
    return alerts.evaluate(q, ["route"], F.col("p95") > 5, 300, ["p95"])


def alert_high_memory(spark: SparkSession, table_dir: str) -> DataFrame:
    """Memory above 90% of the limit per container for five minutes."""
    r = memory_ratio(spark, table_dir)
    return alerts.evaluate(r, ["container"], F.col("ratio") > 0.90, 300, ["ratio"])


def alert_high_concurrency(spark: SparkSession, table_dir: str) -> DataFrame:
    """More than 20 requests in flight per instance for five minutes."""
    v = _value_at(spark, table_dir, ["forecast_concurrent_requests"]).select(
        F.col("labels").getItem("instance").alias("instance"), "ts", "value"
    )
    return alerts.evaluate(v, ["instance"], F.col("value") > 20, 300, ["value"])


def alert_low_throughput(spark: SparkSession, table_dir: str) -> DataFrame:
    """Request rate below 0.1 per second per series for fifteen minutes."""
    r = metrics.rates_at_grid(_samples(spark, table_dir), REQUESTS, ["instance", "route", "status"])
    r = r.select("instance", "route", "status", F.col("g").alias("ts"), "rate")
    out = alerts.evaluate(r, ["instance", "route", "status"], F.col("rate") < 0.1, 900, [])
    return out


# DuckDB statements that state what the jobs above return, used to cross-check them.

_CLEAN_SAMPLES_SQL = """(SELECT name, list_sort(map_entries(labels)) AS lk, ts, max(value) AS value
  FROM samples WHERE value IS NOT NULL AND NOT isnan(value) AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%' {where}
  GROUP BY ALL)"""

VALUE_AT_SQL = f"""
WITH s AS {_CLEAN_SAMPLES_SQL.format(where="")},
g AS (SELECT name, lk, ts, value, unnest(range(
        1772409600000000 + CAST(ceil((epoch_us(ts) - 1772409600000000) / 30000000.0) AS BIGINT) * 30000000,
        epoch_us(ts) + 300000000, 30000000)) AS g FROM s),
e AS (SELECT max(ts) AS m FROM samples)
SELECT name, map_from_entries(lk) AS labels, make_timestamp(g) AS ts, arg_max(value, ts) AS value
FROM g, e WHERE g <= epoch_us(e.m) GROUP BY name, lk, g
"""

_COUNTER_RATE_SQL = f"""
WITH s AS {_CLEAN_SAMPLES_SQL.format(where="AND regexp_matches(name, '(_total|_bucket|_sum|_count)$')")},
d AS (SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN 0
                     WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS delta
      FROM s WINDOW w AS (PARTITION BY name, lk ORDER BY ts)),
f AS (SELECT name, lk, ts,
        count(*) OVER r AS n, min(ts) OVER r AS t0, sum(delta) OVER r - first_value(delta) OVER r AS inc
      FROM d WINDOW r AS (PARTITION BY name, lk ORDER BY ts
        RANGE BETWEEN INTERVAL 299999999 MICROSECONDS PRECEDING AND CURRENT ROW))
SELECT name, lk, ts, inc / ((epoch_us(ts) - epoch_us(t0)) / 1e6) AS rate FROM f WHERE n >= 2
"""

COUNTER_RATE_SQL = f"SELECT name, map_from_entries(lk) AS labels, ts, rate FROM ({_COUNTER_RATE_SQL})"

SUM_SERIES_SQL = f"""
WITH r AS ({_COUNTER_RATE_SQL}),
g AS (SELECT lk, ts, rate, unnest(range(
        1772409600000000 + CAST(ceil((epoch_us(ts) - 1772409600000000) / 30000000.0) AS BIGINT) * 30000000,
        epoch_us(ts) + 300000000, 30000000)) AS g FROM r WHERE name = 'forecast_requests_total'),
l AS (SELECT lk, g, arg_max(rate, ts) AS rate FROM g GROUP BY lk, g)
SELECT make_timestamp(g) AS ts, map_from_entries(lk)['route'] AS route, sum(rate) AS rate FROM l GROUP BY ALL
"""

ALERT_SERVICE_DOWN_SQL = f"""
WITH v AS ({VALUE_AT_SQL}),
d AS (SELECT labels['instance'] AS instance, ts FROM v WHERE name = 'up' AND value = 0),
r AS (SELECT *, epoch_us(ts) // 30000000 - row_number() OVER (PARTITION BY instance ORDER BY ts) AS run FROM d),
a AS (SELECT instance, ts, min(ts) OVER (PARTITION BY instance, run) AS active_since FROM r)
SELECT instance, ts, CASE WHEN epoch_us(ts) - epoch_us(active_since) < 60000000 THEN 'pending' ELSE 'firing' END AS state,
  active_since FROM a
"""

LABEL_VALUES_SQL = """
SELECT DISTINCT labels['route'] AS value FROM samples
WHERE name = 'forecast_requests_total' AND labels['route'] IS NOT NULL
"""
