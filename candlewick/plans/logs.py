"""Jobs over the shipped service logs: the request log and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import json_object
from candlewick.operators import access, traffic
from candlewick.session import use_utc
from candlewick.sources import logs
from candlewick.sources.tables import read_table


def parse_service_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed records of every distinct shipped log line."""
    use_utc(spark)
    raw = read_table(spark, table_dir, "service_logs").select("line_id", "container", "collected_at", "line")
    return logs.parse_service_logs(raw)


def _request_log(spark: SparkSession, table_dir: str, keep_line_fields: bool = False) -> DataFrame:
    return traffic.build_request_log(parse_service_logs(spark, table_dir), keep_line_fields)


def build_request_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per served request from its middleware and handler lines."""
    return _request_log(spark, table_dir)


def unparsed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines that are not JSON objects, kept aside with their raw text."""
    use_utc(spark)
    raw = read_table(spark, table_dir, "service_logs")
    return raw.where(json_object("line").isNull())


def request_outcome(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outcome name of every served request from its status code."""
    return traffic.request_outcome(_request_log(spark, table_dir))


def request_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model outcomes by route and status per hour."""
    return traffic.request_counts(_request_log(spark, table_dir))


def latency_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cumulative request latency histogram per route and hour."""
    return traffic.latency_histogram(_request_log(spark, table_dir))


def inference_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cumulative model inference time histogram per endpoint and hour."""
    return traffic.inference_histogram(_request_log(spark, table_dir))


def input_size_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cumulative histogram of input candle counts per endpoint and day."""
    return traffic.input_size_histogram(_request_log(spark, table_dir))


def outcome_ratios(spark: SparkSession, table_dir: str) -> DataFrame:
    """Success, error and timeout shares per route and hour."""
    return traffic.outcome_ratios(_request_log(spark, table_dir))


def latency_quantiles_exact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact latency p50, p95 and p99 per route and day."""
    return traffic.latency_quantiles_exact(_request_log(spark, table_dir))


def latency_quantiles_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate latency quantiles per route and hour, bounded memory per group."""
    return traffic.latency_quantiles_approx(_request_log(spark, table_dir))


def grade_latency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly p95 latency and request rate graded against the dashboard bands."""
    return traffic.grade_latency(_request_log(spark, table_dir))


def audit_rate_limit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prediction requests ranked within their client's clock minute against the limit of 100."""
    return traffic.audit_rate_limit(_request_log(spark, table_dir))


def rejection_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rate-limit and validation rejections by client and timeouts by endpoint, per day."""
    return traffic.rejection_counts(_request_log(spark, table_dir))


def request_concurrency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Peak requests in flight per instance and minute."""
    return traffic.request_concurrency(_request_log(spark, table_dir))


def reused_request_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Request ids that appear on more than one middleware line."""
    return traffic.reused_request_ids(parse_service_logs(spark, table_dir))


def counter_from_logs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The request counter rebuilt on a 15 s scrape grid from the request log."""
    return traffic.counter_from_logs(_request_log(spark, table_dir))


def format_log_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Request log rows rendered back as middleware JSON lines."""
    return traffic.format_log_lines(_request_log(spark, table_dir, keep_line_fields=True))


def parse_allowlist(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct container names of every allowlist setting."""
    use_utc(spark)
    return access.parse_allowlist(read_table(spark, table_dir, "allowlist"))


def resolve_client_name(spark: SparkSession, table_dir: str) -> DataFrame:
    """Client name of every request: header, loopback, reverse lookup, else address."""
    named = access.client_name(_request_log(spark, table_dir), read_table(spark, table_dir, "hosts"))
    return named.select("container", "request_id", "ts", "client_name")


def audit_access(spark: SparkSession, table_dir: str, environment: str = "prod") -> DataFrame:
    """Every request audited against the newest allowlist of ``environment``."""
    named = access.client_name(_request_log(spark, table_dir), read_table(spark, table_dir, "hosts"))
    names, enabled = access.latest_setting(read_table(spark, table_dir, "allowlist"), environment)
    return access.audit_access(named, names, enabled)


def security_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Authorized and unauthorized requests by client per hour, from the audit."""
    return access.security_counts(audit_access(spark, table_dir))


def security_counts_from_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Authorized and unauthorized requests by client per hour, from the access messages."""
    return access.security_counts_from_messages(parse_service_logs(spark, table_dir))


# DuckDB statements that state what the jobs above return, used to cross-check them.

PARSE_SERVICE_LOGS_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY collected_at, container) AS rn
                 FROM service_logs) WHERE rn = 1),
j AS (SELECT line_id, container, collected_at,
        CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j FROM d)
SELECT line_id, container, collected_at, j IS NOT NULL AS parsed,
  coalesce(try_strptime(j->>'timestamp', '%Y-%m-%d %H:%M:%S,%g'),
           CASE WHEN regexp_full_match(j->>'timestamp', '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z')
                THEN try_cast(replace(j->>'timestamp', 'Z', '') AS TIMESTAMP) END) AS log_ts,
  j->>'level' AS level, j->>'logger' AS logger, j->>'message' AS message, j->>'request_id' AS request_id,
  j->>'path' AS path, j->>'method' AS method, try_cast(j->>'status_code' AS INTEGER) AS status_code,
  try_cast(j->>'latency_ms' AS DOUBLE) AS latency_ms, try_cast(j->>'model_inference_ms' AS DOUBLE) AS model_inference_ms,
  try_cast(j->>'rows' AS INTEGER) AS rows, try_cast(j->>'pred_len' AS INTEGER) AS pred_len,
  try_cast(j->>'series_count' AS INTEGER) AS series_count, j->>'container' AS client, j->>'client_host' AS client_host
FROM j
"""

_REQUEST_LOG_SQL = f"""
WITH p AS ({PARSE_SERVICE_LOGS_SQL}),
mw AS (SELECT * FROM p WHERE parsed AND message = 'request completed' AND request_id IS NOT NULL),
hd AS (SELECT *, CASE WHEN ends_with(message, 'prediction completed') THEN 'success'
                      WHEN ends_with(message, 'prediction timeout') THEN 'timeout'
                      WHEN ends_with(message, 'prediction failed') THEN 'error' END AS status
       FROM p WHERE parsed AND request_id IS NOT NULL AND log_ts IS NOT NULL),
m AS (SELECT mw.line_id AS mw_line, hd.*,
        row_number() OVER (PARTITION BY mw.line_id ORDER BY hd.log_ts DESC, hd.line_id DESC) AS rk
      FROM mw JOIN hd ON hd.status IS NOT NULL AND mw.container = hd.container AND mw.request_id = hd.request_id
       AND hd.log_ts <= mw.log_ts AND hd.log_ts >= mw.log_ts - INTERVAL 300 SECOND)
SELECT mw.container, mw.request_id, mw.log_ts AS ts, mw.path AS route, mw.status_code, m.status,
  mw.latency_ms / 1000.0 AS latency_s, mw.client, mw.client_host, m.rows, m.pred_len, m.series_count,
  m.model_inference_ms
FROM mw LEFT JOIN (SELECT * FROM m WHERE rk = 1) m ON m.mw_line = mw.line_id
"""

BUILD_REQUEST_LOG_SQL = _REQUEST_LOG_SQL

REQUEST_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, route, status, count(*) AS n
FROM ({_REQUEST_LOG_SQL}) WHERE status IS NOT NULL GROUP BY ALL
"""

LATENCY_QUANTILES_EXACT_SQL = f"""
SELECT date_trunc('day', ts) AS day, route, count(*) AS n,
  quantile_cont(latency_s, 0.5) AS p50, quantile_cont(latency_s, 0.95) AS p95, quantile_cont(latency_s, 0.99) AS p99
FROM ({_REQUEST_LOG_SQL}) WHERE status IS NOT NULL AND latency_s IS NOT NULL GROUP BY ALL
"""

OUTCOME_RATIOS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, route, count(*) AS total,
  count(*) FILTER (WHERE status = 'success') / count(*) AS success_share,
  count(*) FILTER (WHERE status = 'error') / count(*) AS error_share,
  count(*) FILTER (WHERE status = 'timeout') / count(*) AS timeout_share
FROM ({_REQUEST_LOG_SQL}) WHERE status IS NOT NULL GROUP BY ALL
"""

REUSED_REQUEST_IDS_SQL = f"""
SELECT request_id, count(*) AS n_requests, min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM ({PARSE_SERVICE_LOGS_SQL}) WHERE parsed AND message = 'request completed' AND request_id IS NOT NULL
GROUP BY request_id HAVING count(*) >= 2
"""

REQUEST_CONCURRENCY_SQL = f"""
WITH r AS (SELECT container, epoch_us(ts) - CAST(round(latency_s * 1e6) AS BIGINT) AS s, epoch_us(ts) AS e
           FROM ({_REQUEST_LOG_SQL}) WHERE latency_s > 0 AND ts IS NOT NULL),
ev AS (SELECT container, s AS t, 1 AS d FROM r UNION ALL SELECT container, e AS t, -1 AS d FROM r),
run AS (SELECT container, t, sum(d) OVER (PARTITION BY container ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS active FROM ev),
mins AS (SELECT DISTINCT container, unnest(range(s // 60000000, (e - 1) // 60000000 + 1)) AS m FROM r),
at_start AS (SELECT m.container, m.m, (SELECT coalesce(sum(d), 0) FROM ev WHERE ev.container = m.container
             AND (ev.t < m.m * 60000000 OR (ev.t = m.m * 60000000 AND ev.d = 1))) AS a FROM mins m),
inside AS (SELECT container, t // 60000000 AS m, max(active) AS a FROM run GROUP BY ALL)
SELECT s.container, make_timestamp(s.m * 60000000) AS minute,
  CAST(greatest(s.a, coalesce(i.a, 0)) AS INTEGER) AS peak
FROM at_start s LEFT JOIN inside i ON i.container = s.container AND i.m = s.m
"""


def _cumulative_sql(value: str, bounds: list[float], period: str, where: str) -> str:
    labels = ", ".join(f"('{traffic.bound_label(b)}', {b})" for b in bounds)
    return f"""
WITH r AS ({_REQUEST_LOG_SQL}),
v AS (SELECT date_trunc('{period}', ts) AS {period}, route AS endpoint, {value} AS x FROM r WHERE {where}),
b AS (SELECT * FROM (VALUES {labels}, ('+Inf', 'Infinity'::DOUBLE)) t(le, ub))
SELECT {period}, endpoint, b.le, count(*) FILTER (WHERE x <= b.ub) AS cnt
FROM v, b GROUP BY ALL
"""


INFERENCE_HISTOGRAM_SQL = _cumulative_sql("model_inference_ms / 1000.0", traffic.INFERENCE_BOUNDS, "hour", "model_inference_ms IS NOT NULL")

INPUT_SIZE_HISTOGRAM_SQL = _cumulative_sql("CAST(rows AS DOUBLE)", traffic.INPUT_SIZE_BOUNDS, "day", "rows IS NOT NULL")

REQUEST_OUTCOME_SQL = f"""
SELECT container, request_id, ts, status_code, CASE status_code WHEN 200 THEN 'success' WHEN 504 THEN 'timeout'
  WHEN 500 THEN 'error' WHEN 503 THEN 'not_ready' WHEN 403 THEN 'forbidden' WHEN 422 THEN 'invalid'
  WHEN 429 THEN 'rate_limited' ELSE 'other' END AS outcome
FROM ({_REQUEST_LOG_SQL})
"""

REJECTION_COUNTS_SQL = f"""
WITH r AS ({_REQUEST_LOG_SQL}),
k AS (SELECT date_trunc('day', ts) AS day,
        CASE status_code WHEN 429 THEN 'rate_limited' WHEN 422 THEN 'invalid' WHEN 504 THEN 'timeout' END AS kind,
        CASE WHEN status_code = 504 THEN route ELSE coalesce(nullif(client, ''), 'unknown') END AS label
      FROM r)
SELECT day, kind, label, count(*) AS n FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""

AUDIT_RATE_LIMIT_SQL = f"""
WITH r AS (SELECT *, coalesce(nullif(client, ''), client_host) AS rate_key FROM ({_REQUEST_LOG_SQL})
           WHERE route IN ('/v1/predict/single', '/v1/predict/batch')),
k AS (SELECT container, request_id, ts, rate_key,
        CAST(row_number() OVER (PARTITION BY rate_key, date_trunc('minute', ts) ORDER BY ts, container, request_id) AS INTEGER) AS rank
      FROM r WHERE rate_key IS NOT NULL)
SELECT container, request_id, ts, rate_key, rank, rank > 100 AS over_limit, CAST(greatest(0, 100 - rank) AS INTEGER) AS remaining FROM k
"""

SECURITY_COUNTS_FROM_MESSAGES_SQL = f"""
WITH p AS ({PARSE_SERVICE_LOGS_SQL}),
e AS (SELECT log_ts,
        CASE WHEN starts_with(message, 'Authorized request from container: ') THEN 'authorized'
             WHEN starts_with(message, 'Unauthorized access attempt from container: ') THEN 'unauthorized' END AS event,
        message FROM p WHERE parsed),
c AS (SELECT log_ts, event,
        CASE WHEN event = 'authorized' THEN substr(message, 36)
             ELSE CASE WHEN strpos(substr(message, 45), ' (IP:') > 0
                       THEN substr(substr(message, 45), 1, strpos(substr(message, 45), ' (IP:') - 1)
                       ELSE substr(message, 45) END END AS client
      FROM e WHERE event IS NOT NULL)
SELECT date_trunc('hour', log_ts) AS hour, event, client, count(*) AS n FROM c GROUP BY ALL
"""

RESOLVE_CLIENT_NAME_SQL = f"""
SELECT r.container, r.request_id, r.ts,
  CASE WHEN r.client IS NOT NULL AND r.client <> '' THEN r.client
       WHEN r.client_host IS NULL THEN NULL
       WHEN r.client_host IN ('127.0.0.1', '::1', 'localhost') THEN 'localhost'
       WHEN h.hostname IS NOT NULL THEN h.hostname ELSE r.client_host END AS client_name
FROM ({_REQUEST_LOG_SQL}) r LEFT JOIN hosts h ON h.ip = r.client_host
"""

PARSE_ALLOWLIST_SQL = """
SELECT DISTINCT environment, updated_at, trim(x, ' \t') AS name
FROM (SELECT environment, updated_at, unnest(string_split(container_whitelist, ',')) AS x FROM allowlist)
WHERE trim(x, ' \t') <> ''
"""
