"""Service log parsing, the request log and its reports."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import access, traffic
from candlewick.plans import logs
from candlewick.sources import logs as log_source
from tests.sqlcheck import assert_same


@pytest.mark.parametrize(
    "name",
    ["parse_service_logs", "build_request_log", "request_counts", "latency_quantiles_exact", "outcome_ratios",
     "reused_request_ids", "request_concurrency"],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_log_jobs_match_sql(spark, request, name, which):
    table_dir = request.getfixturevalue(which)
    assert_same(getattr(logs, name)(spark, table_dir), getattr(logs, f"{name.upper()}_SQL"), table_dir)


T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _line(ts, **kv):
    stamp = ts.strftime("%Y-%m-%d %H:%M:%S,") + f"{ts.microsecond // 1000:03d}"
    return json.dumps({"timestamp": stamp, "level": "INFO", **kv})


def _logs(spark, lines):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), "api-0", "stdout", text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, collected_at timestamp, container string, stream string, line string")


def test_pairing_handler_and_middleware(spark):
    # Log lines made up for the test: a reused id, a timeout, a plain-text line and a truncated one.
    t = T0
    lines = [
        _line(t, message="single prediction completed", request_id="r1", rows=400, pred_len=120, model_inference_ms=900.0),
        _line(t + dt.timedelta(seconds=1), message="request completed", request_id="r1", path="/v1/predict/single",
              status_code=200, latency_ms=1000.0, container="desk", client_host="10.0.0.1"),
        # The same id reused much later: its handler line is too old for this middleware line.
        _line(t + dt.timedelta(seconds=400), message="request completed", request_id="r1", path="/v1/predict/single",
              status_code=422, latency_ms=3.0),
        _line(t + dt.timedelta(seconds=500), message="batch prediction timeout", request_id="r2"),
        _line(t + dt.timedelta(seconds=501), message="request completed", request_id="r2", path="/v1/predict/batch",
              status_code=504, latency_ms=240000.0),
        "INFO:     10.0.0.1:1234 - \"POST /v1/predict/single HTTP/1.1\" 200 OK",
        '{"timestamp": "2026-03-02T10:',
    ]
    df = _logs(spark, lines)
    parsed = log_source.parse_service_logs(df)
    assert parsed.where(~F.col("parsed")).count() == 2
    log = {(r.request_id, r.status_code): r for r in traffic.build_request_log(parsed).collect()}
    assert log[("r1", 200)].status == "success" and log[("r1", 200)].rows == 400 and log[("r1", 200)].latency_s == 1.0
    assert log[("r1", 422)].status is None
    assert log[("r2", 504)].status == "timeout"
    # A copy shipped again is counted once.
    again = df.unionByName(df.where("line_id = 2").withColumn("collected_at", F.col("collected_at") + F.expr("INTERVAL 1 DAY")))
    assert traffic.build_request_log(log_source.parse_service_logs(again)).count() == 3


def test_concurrency_brute_force(spark):
    rows = [("a", T0 + dt.timedelta(seconds=s), lat) for s, lat in [(30, 30.0), (45, 20.0), (70, 50.0), (70, 10.0), (130, 5.0)]]
    log = spark.createDataFrame(rows, "container string, ts timestamp, latency_s double")
    got = {r.minute: r.peak for r in traffic.request_concurrency(log).collect()}
    intervals = [(s - lat, s) for _, t, lat in rows for s in [(t - T0).total_seconds()]]
    want = {}
    for m in range(-1, 3):
        lo, hi = m * 60, m * 60 + 60
        if not any(a < hi and b > lo for a, b in intervals):
            continue
        instants = {lo} | {x for a, b in intervals for x in (a, b) if lo <= x < hi}
        want[T0 + dt.timedelta(seconds=lo)] = max(sum(1 for a, b in intervals if a <= x < b) for x in instants)
    assert got == want


def test_histogram_is_cumulative(spark, mid_dir):
    h = logs.latency_histogram(spark, mid_dir).collect()
    by = {}
    for r in h:
        by.setdefault((r.hour, r.route), {})[r.le] = (r.cnt, r["count"])
    for buckets in by.values():
        order = [traffic.bound_label(b) for b in traffic.LATENCY_BOUNDS] + ["+Inf"]
        counts = [buckets[k][0] for k in order]
        assert counts == sorted(counts) and counts[-1] == buckets["+Inf"][1]


def test_client_names_and_audit(spark):
    # Client names, addresses and host names are made up for the test.
    log = spark.createDataFrame(
        [
            ("c", "1", T0, "/v1/predict/single", "risk-dashboard", "10.0.0.9"),
            ("c", "2", T0, "/v1/predict/single", "", "127.0.0.1"),
            ("c", "3", T0, "/v1/predict/single", None, "10.0.0.5"),
            ("c", "4", T0, "/v1/predict/single", None, "10.0.0.6"),
            ("c", "5", T0, "/v1/healthz", None, None),
            ("c", "6", T0, "/v1/healthz/detailed", None, None),
        ],
        "container string, request_id string, ts timestamp, route string, client string, client_host string",
    )
    hosts = spark.createDataFrame([("10.0.0.5", "Ops-Console"), ("10.0.0.6", None)], "ip string, hostname string")
    names = {r.request_id: r.client_name for r in access.client_name(log, hosts).collect()}
    assert names == {"1": "risk-dashboard", "2": "localhost", "3": "Ops-Console", "4": "10.0.0.6", "5": None, "6": None}
    audit = {r.request_id: (r.client_name, r.outcome) for r in access.audit_access(access.client_name(log, hosts), ["risk-dashboard"], True).collect()}
    assert audit["1"] == ("risk-dashboard", "authorized")
    assert audit["5"] == (None, "exempt")
    assert audit["6"] == ("unknown", "unauthorized")
    off = {r.outcome for r in access.audit_access(access.client_name(log, hosts), [], False).collect()}
    assert off == {"exempt"}


def test_allowlist_parsing(spark):
    # Made-up settings with padding, tabs, blanks and repeats.
    df = spark.createDataFrame(
        [("prod", " a, b ,,\ta,B ", True, T0), ("dev", "", False, T0), ("qa", None, True, T0)],
        "environment string, container_whitelist string, security_enabled boolean, updated_at timestamp",
    )
    names = sorted(r.name for r in access.parse_allowlist(df).collect())
    assert names == ["B", "a", "b"]


def test_format_round_trip(spark, mid_dir):
    lines = logs.format_log_lines(spark, mid_dir)
    back = log_source.parse_lines(lines.select(F.lit(1).alias("line_id"), "container", F.current_timestamp().alias("collected_at"), "line"))
    orig = logs.build_request_log(spark, mid_dir).select("request_id", "ts", "status_code", "route")
    got = back.select("request_id", F.col("log_ts").alias("ts"), "status_code", F.col("path").alias("route"))
    assert orig.exceptAll(got).count() == 0 and got.exceptAll(orig).count() == 0


def test_counter_from_logs_brute_force(spark):
    # A made-up request log: two keys, requests at a few instants.
    rows = [
        ("c", "/v1/predict/single", "success", T0 + dt.timedelta(seconds=s)) for s in (1, 14, 15, 16, 61)
    ] + [("c", "/v1/predict/batch", "error", T0 + dt.timedelta(seconds=40))]
    log = spark.createDataFrame(rows, "container string, route string, status string, ts timestamp")
    origin = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    got = {(r.route, (r.ts - T0).total_seconds()): r.value for r in traffic.counter_from_logs(log, 15, origin).collect()}
    times = {"/v1/predict/single": [1, 14, 15, 16, 61], "/v1/predict/batch": [40]}
    last = 61
    # T0 is 10:00 on the grid day, so grid offsets from T0 are multiples of 15 s.
    want = {}
    for route, ts in times.items():
        g = 15 * math.ceil(min(ts) / 15)
        while g <= last:
            want[(route, float(g))] = sum(1 for t in ts if t <= g)
            g += 15
    assert got == want


def test_grades(spark, mid_dir):
    g = logs.grade_latency(spark, mid_dir).collect()
    for r in g:
        assert r.latency_grade == ("green" if r.p95 < 2 else "yellow" if r.p95 < 5 else "red")
        assert r.meets_target == (r.p95 < 2)
        assert r.rate_grade == "green"


def test_exact_quantiles_with_a_busy_group(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    # Made-up latencies: one busy group with many repeated values, one tiny group.
    busy = np.round(rng.lognormal(0, 1, 5000), 2).tolist()
    rows = [("busy", float(x)) for x in busy] + [("tiny", 1.0), ("tiny", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in traffic.exact_group_quantiles(df, ["g"], "x", [0.0, 0.5, 0.95, 0.99, 1.0]).collect()}
    for name, values in (("busy", busy), ("tiny", [1.0, 3.0])):
        v = np.sort(np.array(values))
        for i, q in enumerate([0.0, 0.5, 0.95, 0.99, 1.0]):
            pos = (len(v) - 1) * q
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            want = v[lo] + (v[hi] - v[lo]) * (pos - lo)
            assert math.isclose(getattr(got[name], f"q{i}"), want, rel_tol=1e-12), (name, q)
        assert got[name].n == len(v)
