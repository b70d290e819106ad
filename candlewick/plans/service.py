"""Jobs that join the request log with archived samples and deployments: how well the service keeps its promises, and why not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import alerts, metrics, traffic
from candlewick.operators.asof import latest_before
from candlewick.plans.logs import BUILD_REQUEST_LOG_SQL, build_request_log
from candlewick.plans.metrics import VALUE_AT_SQL, _samples
from candlewick.session import stage_table
from candlewick.sources.tables import read_table

#: Published targets: share of time up, 95th percentile of latency in seconds, share of failed requests.
UPTIME_TARGET = 0.999
P95_TARGET_S = 2.0
ERROR_TARGET = 0.001

IN_FLIGHT = "forecast_concurrent_requests"
IN_FLIGHT_AGE_S = 300
USED_MEMORY = "container_memory_usage_bytes"
MEMORY_LIMIT = "container_spec_memory_limit_bytes"


def _label(name: str) -> F.Column:
    return F.col("labels").getItem(name)


def _share(*status: str) -> F.Column:
    return F.count_if(F.col("status").isin(*status)) / F.count(F.lit(1))


def sla_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Uptime, latency and error rate per instance and calendar month against the published targets."""
    up = metrics.value_at(_samples(spark, table_dir), ["up"])
    month = F.date_trunc("month", "ts").alias("month")
    uptime = up.groupBy(F.coalesce(_label("instance"), F.lit("")).alias("instance"), month).agg(
        (F.count_if(F.col("value") == 1) / F.count(F.lit(1))).alias("uptime"), (F.count_if(F.col("value") == 0) * 0.5).alias("downtime_min")
    )
    served = traffic.served(build_request_log(spark, table_dir)).select(F.col("container").alias("instance"), month, "status", "latency_s")
    requests = traffic.with_quantiles(served, ["instance", "month"], "latency_s", {"p95_s": 0.95}, [_share("error").alias("error_rate")])
    values = ["uptime", "downtime_min", "p95_s", "error_rate"]
    both = uptime.unionByName(requests, allowMissingColumns=True).groupBy("instance", "month").agg(*[F.max(v).alias(v) for v in values])
    checks = [F.col("uptime") >= UPTIME_TARGET, F.col("p95_s") < P95_TARGET_S, F.col("error_rate") < ERROR_TARGET]
    # In SQL's logic a missed target is false whatever else is unknown, and an unknown one leaves the rest null.
    return both.select("instance", "month", *values, (checks[0] & checks[1] & checks[2]).alias("met"))


def compare_releases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requests, errors and latency of every released version, wherever and however often it ran."""
    served = traffic.served(build_request_log(spark, table_dir)).select(F.col("container").alias("instance"), "ts", "status", "latency_s")
    deployed = read_table(spark, table_dir, "deployments").select("instance", F.col("finished_at").alias("ts"), "deployment_id", "version")
    rows = latest_before(served, deployed, ["instance"], order=["deployment_id"]).withColumn("version", F.col("latest.version"))
    counts = [
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("instance").alias("instances"),
        _share("error").alias("error_share"),
        _share("timeout").alias("timeout_share"),
    ]
    return traffic.with_quantiles(rows, ["version"], "latency_s", {"p95_s": 0.95}, counts)


def requests_with_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every timed request with the number of requests in flight on its instance when it ended."""
    log = build_request_log(spark, table_dir)
    timed = traffic.served(log).where(F.col("latency_s").isNotNull()).withColumn("instance", F.col("container"))
    gauge = _samples(spark, table_dir).where((F.col("name") == IN_FLIGHT) & F.col("value").isNotNull() & ~F.isnan("value"))
    gauge = gauge.select(_label("instance").alias("instance"), "ts", "value")
    rows = latest_before(timed, gauge, ["instance"], order=["value"])
    fresh = F.unix_micros("ts") - F.unix_micros("latest.ts") < IN_FLIGHT_AGE_S * 1_000_000
    return rows.withColumn("in_flight", F.when(fresh, F.col("latest.value"))).drop("latest", "instance")


def latency_under_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latency and failures per route and number of requests in flight."""
    counts = [F.count(F.lit(1)).alias("n"), _share("error", "timeout").alias("failed_share")]
    found = traffic.with_quantiles(
        requests_with_load(spark, table_dir), ["route", "in_flight"], "latency_s", {"p50": 0.5, "p95": 0.95}, counts
    )
    return found.select("route", "in_flight", "n", "p50", "p95", "failed_share")


def memory_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """How fast each container's memory grows while its instance stays up, and how long until it reaches its limit.

    The growth is the slope of the least-squares line through the memory
    values of one uptime.  A container that does not grow has no time left to tell.
    """
    values = stage_table(metrics.value_at(_samples(spark, table_dir), ["up", USED_MEMORY, MEMORY_LIMIT]), "memory-values")
    values = values.select("name", _label("instance").alias("instance"), _label("name").alias("container"), "ts", "value")
    up = values.where(F.col("name") == "up").groupBy("instance", "ts").agg(F.min("value").alias("value")).where(F.col("value") == 1)
    runs = alerts.alert_states(up.select("instance", "ts"), ["instance"], 0).select("instance", "ts", F.col("active_since").alias("up_since"))
    ends = runs.groupBy("instance", "up_since").agg(F.max("ts").alias("up_until"))
    memory = values.where(F.col("name") != "up").join(runs, ["instance", "ts"])
    used = F.when(F.col("name") == USED_MEMORY, F.col("value"))
    hours = F.when(used.isNotNull(), (F.unix_micros("ts") - F.unix_micros("up_since")) / 3.6e9)
    limit = F.when(F.col("name") == MEMORY_LIMIT, F.col("value"))
    lines = memory.groupBy("instance", "container", "up_since").agg(
        F.count_distinct(F.when(used.isNotNull(), F.col("ts"))).alias("n"),
        F.regr_slope(used, hours).alias("growth"),
        F.avg(used).alias("mean_used"),
        F.avg(hours).alias("mean_hours"),
        F.max_by(limit, F.when(limit.isNotNull(), F.col("ts"))).alias("limit"),
    )
    lines = lines.where(F.col("n") >= 2).join(ends, ["instance", "up_since"])
    length = (F.unix_micros("up_until") - F.unix_micros("up_since")) / 3.6e9
    last = F.col("mean_used") + F.col("growth") * (length - F.col("mean_hours"))
    left = F.when(F.col("growth") >= 1, F.greatest((F.col("limit") - last) / F.col("growth"), F.lit(0.0)))
    return lines.select(
        "instance", "container", "up_since", "up_until", "growth", F.when(F.col("limit").isNotNull(), left).alias("hours_left")
    )


# DuckDB statements that state what the jobs above return, used to cross-check them.

_SERVED_SQL = f"(SELECT * FROM ({BUILD_REQUEST_LOG_SQL}) WHERE status IS NOT NULL)"

SLA_REPORT_SQL = f"""
WITH u AS (SELECT coalesce(element_at(labels, 'instance')[1], '') AS instance, date_trunc('month', ts) AS month,
    avg(CASE WHEN value = 1 THEN 1.0 ELSE 0 END) AS uptime, 0.5 * count(*) FILTER (value = 0) AS downtime_min
  FROM ({VALUE_AT_SQL}) WHERE name = 'up' GROUP BY ALL),
r AS (SELECT container AS instance, date_trunc('month', ts) AS month, quantile_cont(latency_s, 0.95) AS p95_s,
    avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0 END) AS error_rate FROM {_SERVED_SQL} GROUP BY ALL)
SELECT coalesce(u.instance, r.instance) AS instance, coalesce(u.month, r.month) AS month, uptime, downtime_min, p95_s, error_rate,
  CASE WHEN uptime < 0.999 OR p95_s >= 2 OR error_rate >= 0.001 THEN false
    WHEN uptime IS NOT NULL AND p95_s IS NOT NULL AND error_rate IS NOT NULL THEN true END AS met
FROM u FULL JOIN r ON u.instance = r.instance AND u.month = r.month
"""

COMPARE_RELEASES_SQL = f"""
WITH d AS (SELECT instance, finished_at, arg_max(version, deployment_id) AS version,
    arg_max(coalesce(version, ''), deployment_id) = '' AS unnamed FROM deployments GROUP BY ALL),
r AS (SELECT l.*, CASE WHEN NOT d.unnamed THEN d.version END AS version
  FROM {_SERVED_SQL} l ASOF LEFT JOIN d ON l.container = d.instance AND l.ts >= d.finished_at)
SELECT version, count(*) AS requests, count(DISTINCT container) AS instances, avg(CASE WHEN status = 'error' THEN 1.0 ELSE 0 END) AS error_share,
  avg(CASE WHEN status = 'timeout' THEN 1.0 ELSE 0 END) AS timeout_share, quantile_cont(latency_s, 0.95) AS p95_s
FROM r GROUP BY version
"""

LATENCY_UNDER_LOAD_SQL = f"""
WITH g AS (SELECT element_at(labels, 'instance')[1] AS instance, ts, max(value) AS value FROM samples
  WHERE name = 'forecast_concurrent_requests' AND NOT isnan(value) GROUP BY ALL),
r AS (SELECT l.*, CASE WHEN epoch_us(l.ts) - epoch_us(g.ts) < 300000000 THEN g.value END AS in_flight
  FROM (SELECT * FROM {_SERVED_SQL} WHERE latency_s IS NOT NULL) l ASOF LEFT JOIN g ON l.container = g.instance AND l.ts >= g.ts)
SELECT route, in_flight, count(*) AS n, quantile_cont(latency_s, 0.5) AS p50, quantile_cont(latency_s, 0.95) AS p95,
  avg(CASE WHEN status IN ('error', 'timeout') THEN 1.0 ELSE 0 END) AS failed_share
FROM r GROUP BY route, in_flight
"""

MEMORY_LEAKS_SQL = f"""
WITH v AS (SELECT name, element_at(labels, 'instance')[1] AS instance, element_at(labels, 'name')[1] AS container, ts, value FROM ({VALUE_AT_SQL})),
up AS (SELECT instance, ts, epoch(ts) / 30 - row_number() OVER (PARTITION BY instance ORDER BY ts) AS run FROM v WHERE name = 'up' AND value = 1),
s AS (SELECT instance, ts, min(ts) OVER w AS up_since, max(ts) OVER w AS up_until FROM up WINDOW w AS (PARTITION BY instance, run)),
m AS (SELECT v.*, up_since, up_until, epoch(v.ts - up_since) / 3600 AS x FROM v JOIN s USING (instance, ts)),
l AS (SELECT instance, container, up_since, up_until, regr_slope(value, x) AS growth, regr_intercept(value, x) AS start
  FROM m WHERE name = 'container_memory_usage_bytes' GROUP BY ALL HAVING count(*) >= 2),
c AS (SELECT instance, container, up_since, arg_max(value, ts) AS most FROM m WHERE name = 'container_spec_memory_limit_bytes' GROUP BY ALL)
SELECT l.instance AS instance, l.container AS container, l.up_since AS up_since, up_until, growth,
  CASE WHEN growth >= 1 AND most IS NOT NULL THEN greatest(0, (most - start) / growth - epoch(up_until - l.up_since) / 3600) END AS hours_left
FROM l LEFT JOIN c ON l.instance = c.instance AND l.up_since = c.up_since AND l.container IS NOT DISTINCT FROM c.container
"""
