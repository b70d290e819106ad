"""Service reports against SQL, and answers, scores and incidents against plain loops over the tables they combine."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same

from candlewick.plans import alerting, requests, service
from candlewick.sources.tables import read_table

T0 = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("name", ["sla_report", "compare_releases", "latency_under_load"])
def test_reports_match_sql(spark, mid_dir, odd_dir, name):
    for folder in (mid_dir, odd_dir):
        assert_same(getattr(service, name)(spark, folder), getattr(service, f"{name.upper()}_SQL"), folder)


def test_memory_leaks_match_sql(spark, mid_dir):
    # Slopes in bytes an hour have more digits than both engines sum alike.
    leaks = service.memory_leaks(spark, mid_dir).withColumn("growth", F.round(F.col("growth") / 1000))
    assert_same(leaks, f"SELECT * REPLACE (round(growth / 1000) AS growth) FROM ({service.MEMORY_LEAKS_SQL})", mid_dir)


def test_growing_memory_reaches_its_limit(spark, scratch):
    """A made-up container that gains 1,200 bytes a minute below a limit of 100,000."""
    rows = []
    for k in range(20):
        at = T0 + dt.timedelta(seconds=30 * k)
        rows += [("up", {"instance": "a"}, at, 1.0), (service.USED_MEMORY, {"instance": "a", "name": "c"}, at, 10_000.0 + 600 * k)]
    rows.append((service.MEMORY_LIMIT, {"instance": "a", "name": "c"}, T0, 100_000.0))
    spark.createDataFrame(rows, "name string, labels map<string,string>, ts timestamp, value double").write.parquet(f"{scratch}/samples.parquet")
    leak = service.memory_leaks(spark, scratch).first()
    assert (leak.up_since, leak.up_until) == (T0, T0 + dt.timedelta(seconds=570))
    assert leak.growth == pytest.approx(72_000)
    assert leak.hours_left == pytest.approx((100_000 - 10_000 - 600 * 19) / 72_000)


def test_made_ids_differ_from_all_sent(spark):
    """Callers that send ids like the ones made here."""
    sent = [(1, None), (2, None), (3, None), (4, "req-1"), (5, "req-1-"), (6, "req-3---"), (7, "req-2x"), (8, ""), (-9, None), (10, "req--9")]
    payloads = spark.createDataFrame(sent, "payload_id bigint, request_id string")
    made = {r.payload_id: r.made_id for r in requests.traceable_ids(payloads).collect()}
    assert made == {1: "req-1--", 2: "req-2", 3: "req-3----", -9: "req--9-"}


def test_answers_agree_with_the_checks_behind_them(spark, mid_dir):
    payloads = {r.payload_id: r for r in read_table(spark, mid_dir, "payloads").drop("body").collect()}
    invalid = {r.payload_id for r in requests.validate_requests(spark, mid_dir).collect()}
    mixed = {r.payload_id for r in requests.batch_param_conflicts(spark, mid_dir).collect()}
    points = defaultdict(list)
    for r in requests.forecast_responses(spark, mid_dir).select("payload_id", "n_points").collect():
        points[r.payload_id].append(r.n_points)
    answers = {r.payload_id: r for r in requests.answer_payloads(spark, mid_dir).collect()}
    assert set(answers) == set(payloads)
    for key, answer in answers.items():
        if answer.status_code != 403:
            assert answer.status_code == (422 if key in invalid else 500 if key in mixed else 200)
        own = points[key] if answer.status_code == 200 else []
        assert (answer.n_series, answer.n_points) == (len(own), sum(own))
        assert answer.request_id == payloads[key].request_id or payloads[key].request_id is None
    assert {a.status_code for a in answers.values()} >= {200, 403}


def test_scores_equal_looking_up_every_price(spark, small_dir):
    first = {}
    for t in read_table(spark, small_dir, "ticks").collect():
        if t.trade_id not in first or t.ingested_at < first[t.trade_id].ingested_at:
            first[t.trade_id] = t
    trades = defaultdict(list)
    for t in first.values():
        if t.price is not None and 0 < t.price < float("inf"):
            trades[t.symbol.strip().upper()].append((t.ts, t.trade_id, t.price))
    newest = max(ts for own in trades.values() for ts, _, _ in own)
    inputs = {(r.payload_id, r.item): (r.last_ts, r.last.close) for r in requests._drift_state(spark, small_dir).collect()}
    errors = defaultdict(list)
    for p in requests.forecast_requests_drift(spark, small_dir).collect():
        last_ts, last_close = inputs[p.payload_id, p.item]
        parts = (p.series_id or "").split(":")
        seen = max((t for t in trades[parts[1].strip().upper() if len(parts) == 3 else None] if t[0] <= p.ts), default=None)
        scored = seen and seen[0] > last_ts and p.ts <= newest
        errors[p.payload_id, p.item].append((abs(p.close - seen[2]) / seen[2], abs(last_close - seen[2]) / seen[2]) if scored else None)
    got = {(r.payload_id, r.item): r for r in requests.score_request_forecasts(spark, small_dir).collect()}
    assert set(got) == set(errors)
    for key, own in errors.items():
        scored = [e for e in own if e]
        assert (got[key].n_points, got[key].n_scored) == (len(own), len(scored))
        for k, error in enumerate((got[key].drift_error, got[key].naive_error)):
            assert error == (pytest.approx(sum(e[k] for e in scored) / len(scored)) if scored else None)


def test_incidents_count_what_happens_meanwhile(spark):
    at = [T0 + dt.timedelta(seconds=30 * k) for k in range(12)]
    # Made-up states: one alert fires from step 2 to 5, one from 5 to 8, one only pends, one fires at 9.
    spans = [("service_down", "a", 0, 2, 5), ("high_memory", "b", 4, 5, 8), ("high_latency", "c", 3, 99, 6), ("service_down", "a", 9, 9, 9)]
    rows = [(rule, "x", s, at[k], 1.0, "firing" if k >= fired else "pending", at[a]) for rule, s, a, fired, b in spans for k in range(a, b + 1)]
    found = spark.createDataFrame(rows, "rule string, severity string, series string, ts timestamp, value double, state string, active_since timestamp")
    troubles = spark.createDataFrame([(at[k],) for k in (0, 5, 5, 6, 11)], "ts timestamp")
    got = sorted((r.alert, r.active_since, r.fired_at, r.last_ts, r.n_alongside, r.n_log_lines) for r in alerting.incidents(found, troubles).collect())
    assert got == [
        ("HighMemoryUsage", at[4], at[5], at[8], 1, 3),
        ("ServiceDown", at[0], at[2], at[5], 1, 3),
        ("ServiceDown", at[9], at[9], at[9], 0, 0),
    ]
