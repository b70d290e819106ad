"""Metric samples: grid values, counter rates, quantiles, exposition text and alert runs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import metrics
from candlewick.plans import metrics as plans
from tests.sqlcheck import assert_same

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
SCHEMA = "name string, labels map<string,string>, ts timestamp, value double"


@pytest.mark.parametrize("name", ["value_at", "counter_rate", "sum_series", "alert_service_down", "label_values"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_metric_jobs_match_sql(spark, request, name, which):
    table_dir = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, table_dir), getattr(plans, f"{name.upper()}_SQL"), table_dir)


def _samples(spark, rows):
    return spark.createDataFrame([(n, lab, T0 + dt.timedelta(seconds=s), v) for n, lab, s, v in rows], SCHEMA)


def test_counter_rate_reset_and_span(spark):
    lab = {"instance": "a"}
    rows = [("x_total", lab, s, v) for s, v in [(0, 10.0), (15, 20.0), (30, 5.0), (45, 15.0), (400, 20.0)]]
    rows.append(("x_total", lab, 15, 20.0))  # exact repeat
    rows.append(("x_total", lab, 50, float("nan")))  # NaN is ignored
    r = {(row.ts - T0).total_seconds(): row.rate for row in metrics.counter_rate_table(_samples(spark, rows)).collect()}
    assert math.isclose(r[15], 10 / 15)
    assert math.isclose(r[30], (10 + 5) / 30)  # the drop to 5 is a reset worth 5
    assert math.isclose(r[45], (10 + 5 + 10) / 45)
    assert 0 not in r and 400 not in r  # fewer than two samples in range


def test_counter_rate_across_chunk_edges(spark):
    # Samples every 15 s over three hours: chunked windows must equal one long window.
    lab = {"instance": "a"}
    rows = [("y_total", lab, s, float(s // 7)) for s in range(0, 3 * 3600, 15)]
    df = _samples(spark, rows)
    chunked = {r.ts: r.rate for r in metrics.counter_rate(df, chunk_s=600).collect()}
    whole = {r.ts: r.rate for r in metrics.counter_rate(df, chunk_s=10**7).collect()}
    assert chunked.keys() == whole.keys() and all(math.isclose(chunked[k], whole[k]) for k in whole)


def test_value_at_lookback(spark):
    rows = [("g", {"instance": "a"}, 10, 1.0), ("g", {"instance": "a"}, 400, 2.0)]
    got = {(r.ts - T0).total_seconds(): r.value for r in metrics.value_at(_samples(spark, rows)).collect()}
    # 10 s answers 30..300; the gap leaves 330..390 empty; 400 answers 420..(last sample) only.
    assert got == {**{float(g): 1.0 for g in range(30, 301, 30)}}


def test_repeated_samples_answer_once_without_an_aggregate(spark, capsys):
    rows = [("g", {"instance": "a"}, t, v) for t, v in [(10, 1.0), (10, 3.0), (10, 3.0), (10, 2.0), (45, 5.0), (45, 5.0), (95, 0.0)]]
    found = metrics.value_at(_samples(spark, rows))
    assert sorted(((r.ts - T0).total_seconds(), r.value) for r in found.collect()) == [(30.0, 3.0), (60.0, 5.0), (90.0, 5.0)]
    found.explain()
    assert "Aggregate(keys=[name" not in capsys.readouterr().out


def test_bucket_quantile_brute_force(spark):
    # Buckets as (upper bound, cumulative rate); +Inf last.
    cases = {
        "mid": ([(0.5, 2.0), (1.0, 6.0), (2.0, 8.0), (math.inf, 10.0)], 0.5, 0.5 + 0.5 * (5 - 2) / 4),
        "first": ([(0.5, 8.0), (1.0, 9.0), (math.inf, 10.0)], 0.5, 0.5 * 5 / 8),
        "inf": ([(0.5, 1.0), (1.0, 2.0), (math.inf, 10.0)], 0.95, 1.0),
        "empty": ([(0.5, 0.0), (math.inf, 0.0)], 0.5, None),
    }
    rows = [(k, [(le, r) for le, r in b], q) for k, (b, q, _) in cases.items()]
    df = spark.createDataFrame(rows, "k string, b array<struct<le:double,rate:double>>, q double")
    got = {r.k: r.v for r in df.select("k", metrics.bucket_quantile(F.col("b"), F.col("q")).alias("v")).collect()}
    for k, (_, _, want) in cases.items():
        assert (got[k] is None and want is None) or math.isclose(got[k], want), k


def test_exposition_round_trip(spark, odd_dir):
    s = plans._samples(spark, odd_dir)
    back = plans.parse_metric_text(spark, odd_dir)
    want = s.select("name", metrics.series_key().alias("lk"), "ts", "value").distinct()
    got = back.select("name", metrics.series_key().alias("lk"), "ts", "value")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_relabel_and_select(spark):
    rows = [
        ("forecast_requests_total", {"instance": "a", "team": "x"}, 0, 1.0),
        ("process_cpu_seconds_total", {"instance": "a"}, 0, 1.0),
        ("up", {"instance": "a"}, 0, 1.0),
        ("container_memory_usage_bytes", {"name": "/api-forecast-api-1"}, 0, 1.0),
        ("container_memory_usage_bytes", {"name": "other"}, 0, 1.0),
        ("container_memory_usage_bytes", {}, 0, 1.0),
    ]
    df = _samples(spark, rows)
    out = {r.name: r.labels for r in metrics.relabel(df).collect()}
    assert "process_cpu_seconds_total" not in out
    assert out["forecast_requests_total"]["team"] == "ml-platform" and out["up"] == {"instance": "a"}
    sel = metrics.select_series(df, "container_memory_usage_bytes", [("name", "=~", ".*forecast-api.*")]).collect()
    assert [r.labels["name"] for r in sel] == ["/api-forecast-api-1"]


def test_alert_rules_and_verdicts(spark, small_dir):
    from candlewick.plans import alerting

    a = alerting.evaluate_alerts(spark, small_dir)
    rules = {r.name for r in alerting.RULES}
    assert len(rules) == 11
    seen = a.collect()
    assert {r.rule for r in seen} <= rules
    for r in seen:
        held = (r.ts - r.active_since).total_seconds()
        hold = next(x.hold_s for x in alerting.RULES if x.name == r.rule)
        assert r.state == ("pending" if held < hold else "firing")
    v = alerting.deployment_verdict(spark, small_dir).collect()
    for r in v:
        assert (r.verdict == "rollback") == bool(r.triggers)


def test_dashboard_panels_cover_last_hour(spark, small_dir):
    from candlewick.plans import alerting

    p = alerting.dashboard_panels(spark, small_dir)
    end = plans._samples(spark, small_dir).agg(F.max("ts")).first()[0]
    rows = p.collect()
    assert rows and all(end - dt.timedelta(hours=1) < r.ts <= end for r in rows)
    assert {r.panel for r in rows} >= {"request_rate", "total_request_rate", "concurrent_requests"}
    grid = {r.ts for r in rows}
    assert all((t - T0).total_seconds() % 10 == 0 for t in grid)
