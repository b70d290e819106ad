"""Jobs over tiny made-up tables whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candlewick.operators import traffic
from candlewick.plans import alerting, fleet, metrics, requests

T0 = dt.datetime(2026, 3, 2, 0, 0)
ROUTE = {"route": "/r", "instance": "a"}


def at(s: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=s)


def item(series: str, closes: list[float], horizon: int, **overrides) -> dict:
    """A valid request item, one candle a minute from a Friday 23:58 on."""
    start = dt.datetime(2026, 2, 27, 23, 58)
    times = [(start + dt.timedelta(minutes=k)).isoformat() + "Z" for k in range(len(closes) + horizon)]
    candles = [{"open": c, "high": c, "low": c, "close": c} for c in closes]
    return {
        "series_id": series, "candles": candles, "timestamps": times[: len(closes)],
        "prediction_timestamps": times[len(closes) :], "overrides": overrides,
    }


@pytest.fixture()
def payload_dir(spark, scratch):
    bodies = [
        ("/v1/predict/single", item("S", [1.0, 2.0], 7)),
        ("/v1/predict/batch", {"items": [item("A", [1.0, 3.0], 2, top_k=1), item("B", [5.0], 2, top_k=2, top_p=0.5), item("C", [-1.0], 2, top_k=3)]}),
        ("/v1/predict/batch", {"items": [item("D", [1.0], 1), item("E", [1.0], 1)]}),
        ("/v1/predict/batch", {"items": [item("F", [0.0], 1)]}),
    ]
    rows = [(n, T0, path, None, None, "h", json.dumps(b)) for n, (path, b) in enumerate(bodies)]
    schema = "payload_id long, received_at timestamp, path string, request_id string, container string, client_ip string, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/payloads.parquet")
    return scratch


def test_batches_with_different_parameters(spark, payload_dir):
    assert [tuple(r) for r in requests.batch_param_conflicts(spark, payload_dir).collect()] == [(1, "top_k", 2, 2)]


def test_payloads_get_the_first_status_that_applies(spark, payload_dir):
    mixed = json.dumps({"items": [item("A", [1.0], 2, top_k=1), item("B", [1.0], 2, top_k=2)]})
    old = spark.read.parquet(f"{payload_dir}/payloads.parquet").collect()
    rows = [tuple(r) for r in old] + [(8, T0, "/v1/predict/batch", "mine", "guest", None, mixed), (9, T0, "/v1/predict/batch", None, "ops", None, mixed)]
    folder = f"{payload_dir}/answered"
    spark.createDataFrame([r[:4] + (r[4] or "ops",) + r[5:] for r in rows], spark.read.parquet(f"{payload_dir}/payloads.parquet").schema).write.parquet(f"{folder}/payloads.parquet")
    spark.createDataFrame([("h", None)], "ip string, hostname string").write.parquet(f"{folder}/hosts.parquet")
    setting = [("prod", "ops, other", True, T0)]
    spark.createDataFrame(setting, "environment string, container_whitelist string, security_enabled boolean, updated_at timestamp").write.parquet(f"{folder}/allowlist.parquet")
    got = sorted(tuple(r) for r in requests.answer_payloads(spark, folder).collect())
    assert got == [
        (0, "req-0", "ops", 200, 1, 7),
        (1, "req-1", "ops", 422, 0, 0),
        (2, "req-2", "ops", 200, 2, 2),
        (3, "req-3", "ops", 422, 0, 0),
        (8, "mine", "guest", 403, 0, 0),
        (9, "req-9", "ops", 500, 0, 0),
    ]


def test_batch_results_pair_with_items(spark, payload_dir):
    got = sorted(tuple(r) for r in requests.attach_series(spark, payload_dir).collect())
    assert got == [(1, 2, 2, True), (2, 2, 2, True)]


def test_preview_shows_both_ends(spark, payload_dir):
    got = [(r.step, r.where, r.close) for r in requests.forecast_preview(spark, payload_dir, n=2).filter("payload_id = 0").orderBy("step").collect()]
    assert got == [(1, "head", 3.0), (2, "head", 4.0), (6, "tail", 8.0), (7, "tail", 9.0)]
    whole = requests.forecast_preview(spark, payload_dir, n=4).filter("payload_id = 0").orderBy("step").collect()
    assert [r.where for r in whole] == ["head"] * 4 + ["tail"] * 3


def test_calendar_features_cross_the_month(spark, payload_dir):
    rows = requests.calendar_features(spark, payload_dir).filter("payload_id = 0 and index in (0, 1, 2)").collect()
    got = {(r.kind, r["index"]): (r.minute, r.hour, r.weekday, r.day, r.month) for r in rows}
    assert got == {
        ("past", 0): (58, 23, 4, 27, 2), ("past", 1): (59, 23, 4, 27, 2), ("future", 1): (0, 0, 5, 28, 2), ("future", 2): (1, 0, 5, 28, 2),
    }


def test_request_id_is_the_callers_or_derived_once(spark, payload_dir):
    first, again = (requests.resolve_request_ids(spark, payload_dir).orderBy("payload_id").collect() for _ in range(2))
    assert first == again and len({r.request_id for r in first}) == 4 and not any(r.sent for r in first)


def test_bodies_over_the_limit(spark, scratch):
    mb = 1024 * 1024
    rows = [(1, "é" * (mb // 2)), (2, "é" * (mb // 2) + "x"), (3, None)]
    spark.createDataFrame(rows, "payload_id long, body string").write.parquet(f"{scratch}/payloads.parquet")
    assert [tuple(r) for r in fleet.oversized_payloads(spark, scratch, limit_mb=1).collect()] == [(2, mb + 1)]


def sample_dir(spark, scratch, rows) -> str:
    table = [(name, labels, at(s), float(v)) for name, labels, s, v in rows]
    spark.createDataFrame(table, "name string, labels map<string,string>, ts timestamp, value double").write.parquet(f"{scratch}/samples.parquet")
    return scratch


def seconds(ts: dt.datetime) -> int:
    return int((ts - T0).total_seconds())


def test_gauges_over_a_trailing_window(spark, scratch):
    rows = [("forecast_concurrent_requests", {"instance": "a"}, s, v) for s, v in [(0, 4), (60, 1), (60, 1), (300, 2), (420, float("nan"))]]
    got = {seconds(r.ts): (r.max_value, r.mean_value) for r in metrics.gauge_over_time(spark, sample_dir(spark, scratch, rows)).collect()}
    assert got == {0: (4, 4), 60: (4, 2.5), 300: (2, 1.5)}


def test_mean_latency_is_rate_of_sum_over_rate_of_count(spark, scratch):
    base = "forecast_request_duration_seconds"
    rows = [(f"{base}_{part}", ROUTE, s, s * rate) for part, rate in (("sum", 3), ("count", 2)) for s in (0, 30, 60)]
    rows += [(f"{base}_{part}", {"route": "/idle", "instance": "a"}, s, 5) for part in ("sum", "count") for s in (0, 30, 60)]
    got = {(r.route, seconds(r.ts)): r.mean_s for r in metrics.histogram_mean(spark, sample_dir(spark, scratch, rows)).collect() if r.ts <= at(60)}
    assert got == {("/r", 30): 1.5, ("/r", 60): 1.5, ("/idle", 30): None, ("/idle", 60): None}


def test_busiest_series_at_each_time(spark, scratch):
    speed = {("a", "/x"): 3, ("b", "/x"): 1, ("a", "/y"): 3, ("c", "/z"): 2}
    rows = [
        ("forecast_requests_total", {"instance": i, "route": r, "status": status}, s, s * v)
        for (i, r), v in speed.items() for s in (0, 30) for status in ("success", "error")
    ]
    got = metrics.top_series(spark, sample_dir(spark, scratch, rows), k=3).filter(F.col("ts") == at(30)).orderBy("rank").collect()
    assert [(r["rank"], r.instance, r.route, r.rate) for r in got] == [(1, "a", "/x", 6), (2, "a", "/y", 6), (3, "c", "/z", 4)]


def test_errors_and_memory_of_running_instances(spark, scratch):
    errors = {"route": "/r", "status": "error"}
    rows = [("up", {"instance": "a"}, 0, 1), ("up", {"instance": "b"}, 0, 0)]
    rows += [("forecast_requests_total", errors | {"instance": i}, 0, v) for i, v in (("a", 2), ("b", 3), ("c", 4))]
    for name, used, limit in (("x-forecast-api-1", 3, 4), ("y-forecast-api-2", 3, 0), ("other", 1, 1)):
        rows += [("container_memory_usage_bytes", {"name": name}, 0, used), ("container_spec_memory_limit_bytes", {"name": name}, 0, limit)]
    table_dir = sample_dir(spark, scratch, rows)
    assert [(r.instance, r.value, seconds(r.ts)) for r in metrics.errors_while_up(spark, table_dir).collect()] == [("a", 2, 0)]
    assert {r.container: r.ratio for r in metrics.memory_ratio(spark, table_dir).collect()} == {"x-forecast-api-1": 0.75, "y-forecast-api-2": None}


def test_histogram_keeps_its_quantiles_without_one_bound(spark, scratch):
    base = "forecast_request_duration_seconds_bucket"
    rows = [(base, ROUTE | ({"le": le} if le else {}), s, s * v) for le, v in (("1.0", 1), ("2.0", 2), ("+Inf", 2), (None, 9)) for s in (0, 30)]
    got = {r.q: r.value for r in metrics.histogram_quantile(spark, sample_dir(spark, scratch, rows)).collect()}
    assert got == {0.5: 1.0, 0.95: pytest.approx(1.9), 0.99: pytest.approx(1.98)}


def test_alert_starts_and_fires_after_its_hold_time(spark, scratch):
    """An instance is down from 60 s to 150 s; the rule fires after a minute of it."""
    rows = [("up", {"instance": "a"}, s, 0 if 60 <= s <= 150 else 1) for s in range(0, 241, 30)]
    got = alerting.evaluate_alerts(spark, sample_dir(spark, scratch, rows)).orderBy("ts").collect()
    assert [(r.rule, seconds(r.ts), r.state, seconds(r.active_since)) for r in got] == [
        ("service_down", s, "pending" if s < 120 else "firing", 60) for s in (60, 90, 120, 150)
    ]


LOG = "container string, request_id string, route string, status string, ts timestamp, latency_s double"


def test_counter_of_a_single_request(spark):
    log = spark.createDataFrame([("c", "1", "/r", "success", at(7), 1.0)], LOG)
    assert traffic.counter_from_logs(log).count() == 0
    later = log.union(spark.createDataFrame([("c", "2", "/r", "error", at(31), 1.0)], LOG))
    got = [(r.status, seconds(r.ts), r.value) for r in traffic.counter_from_logs(later).orderBy("ts").collect()]
    assert got == [("success", 15, 1), ("success", 30, 1)]


@pytest.mark.parametrize("gap,status", [(300, "success"), (300.001, None), (0, "success")])
def test_handler_line_counts_up_to_300_seconds(spark, gap, status):
    rows = [
        (1, "c", True, at(1000), "r", "single prediction completed"),
        (2, "c", True, at(1000) + dt.timedelta(seconds=gap), "r", traffic.MIDDLEWARE_MESSAGE),
    ]
    lines = spark.createDataFrame(rows, "line_id long, container string, parsed boolean, log_ts timestamp, request_id string, message string")
    other = {"string": ("path", "client", "client_host", "method", "logger"), "double": ("latency_ms", "model_inference_ms")}
    other["int"] = ("status_code", "rows", "pred_len", "series_count")
    lines = lines.selectExpr("*", *[f"cast(null as {kind}) {name}" for kind, names in other.items() for name in names])
    assert [r.status for r in traffic.build_request_log(lines).collect()] == [status]


def test_trailing_counts_match_brute_force(spark):
    times = [0, 1, 10, 10, 299, 301, 777]
    rows = spark.createDataFrame([("k", at(s)) for s in times], "k string, ts timestamp")
    got = {seconds(r.g): r.n for r in traffic.trailing_counts(rows, ["k"], "ts", 10, 300).collect()}
    want = {g: sum(g - 300 < s <= g for s in times) for g in range(0, 1100, 10)}
    assert got == {g: n for g, n in want.items() if n}


def test_one_absurd_row_stops_no_job(spark):
    """Made-up values far outside all others: a huge trade and an endless request."""
    from candlewick.operators import trades

    ticks = [(1, "A", T0, 10.0, 1.0, T0), (2, "A", T0, 10.0, 1e17, T0), (3, "B", T0, 2.0, 3.0, T0)]
    table = spark.createDataFrame(ticks, "trade_id long, symbol string, ts timestamp, price double, size double, ingested_at timestamp")
    got = {r.symbol: (r.trades, r.amount) for r in trades.to_candles(table).collect()}
    assert got["A"] == (2, None) and got["B"][0] == 1 and float(got["B"][1]) == 6.0
    log = spark.createDataFrame([("c", at(30), 1e12), ("c", at(20), 5.0)], "container string, ts timestamp, latency_s double")
    peaks = {r.minute: r.peak for r in traffic.request_concurrency(log).collect()}
    assert peaks[T0] == 2 and len(peaks) == 7 * 1440 + 1


def test_only_numbers_are_prices(spark):
    from candlewick.sources.payloads import number

    texts = ["1", "-2.5", "1e3", '" 7 "', ".5", "NaN", '"Infinity"', "1d", "1f", "0x1p0", "true", "", "1 2", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in table.select(number(F.col("t"))).collect()]
    assert str(got) == "[1.0, -2.5, 1000.0, 7.0, 0.5, nan, inf, None, None, None, None, None, None, None]"
