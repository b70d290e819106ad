"""Health grading, benchmark run summaries and trade candles."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from candlewick.operators import fleet, trades

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_health_status(spark):
    rows = [
        ("i", T0, True, "cpu", 2**34, 1, 90.0, 2**40, 3 * 2**30, 89.9),
        ("i", T0, None, "cpu", None, None, None, None, None, None),
        ("i", T0, False, "cpu", 2**30, 1, 10.0, 1, 2**30, 95.0),
    ]
    df = spark.createDataFrame(
        rows,
        "instance string, ts timestamp, model_loaded boolean, device string, memory_total_bytes long, memory_available_bytes long, "
        "memory_percent double, disk_total_bytes long, disk_free_bytes long, disk_percent double",
    )
    out = fleet.health_status(df).collect()
    assert [(r.status, r.memory_status, r.disk_status) for r in out] == [
        ("healthy", "warning", "ok"), ("degraded", None, None), ("degraded", "ok", "warning")]
    assert out[0].memory_total_mb == 16384.0 and out[0].disk_free_gb == 3.0


def test_run_summary_and_compare(spark):
    rows = [
        (1, "cpu-direct", T0, 400, 120, 1, 24.0, "success", None),
        (2, "cpu-direct", T0, 400, 120, 1, 26.0, "success", None),
        (3, "cpu-direct", T0, 400, 120, 1, None, "failed", "boom"),
        (4, "gpu", T0, 400, 120, 1, 2.5, "success", None),
        (5, "gpu", T0, 100, 10, 1, None, "timeout", None),
    ]
    df = spark.createDataFrame(
        rows, "run_id long, cohort string, started_at timestamp, input_length int, pred_length int, sample_count int, "
        "elapsed_time double, status string, error string",
    )
    s = {(r.cohort, r.input_length): r for r in fleet.run_summary(df).collect()}
    assert s[("cpu-direct", 400)].n_ok == 2 and s[("cpu-direct", 400)].n_failed == 1
    assert math.isclose(s[("cpu-direct", 400)].mean_time_per_point, 25 / 120)
    assert s[("gpu", 100)].mean_s is None and s[("gpu", 100)].n_failed == 1
    c = fleet.compare_runs(fleet.run_summary(df)).collect()
    assert len(c) == 1 and math.isclose(c[0].speedup, 10.0) and math.isclose(c[0].overhead_pct, -90.0)


def test_trade_candles(spark):
    rows = [
        (1, "abc ", "V", T0 + dt.timedelta(seconds=5), 10.0, 1.0, "B", T0),
        (1, "abc ", "V", T0 + dt.timedelta(seconds=5), 10.0, 1.0, "B", T0 + dt.timedelta(days=1)),  # re-sent copy
        (2, "ABC", "V", T0 + dt.timedelta(seconds=50), 12.0, None, "S", T0),
        (3, "ABC", "V", T0 + dt.timedelta(seconds=50), 11.0, 2.0, "S", T0),
        (4, "ABC", "V", T0 + dt.timedelta(seconds=20), float("nan"), 2.0, "S", T0),
        (5, "ABC", "V", T0 + dt.timedelta(seconds=21), -1.0, 2.0, "S", T0),
        (6, "ABC", "V", T0 + dt.timedelta(seconds=70), 13.0, 1.0, None, T0),
    ]
    df = spark.createDataFrame(
        rows, "trade_id long, symbol string, venue string, ts timestamp, price double, size double, side string, ingested_at timestamp"
    )
    out = {(r.symbol, r.bucket): r for r in trades.to_candles(df, 1).collect()}
    first = out[("ABC", T0)]
    assert (first.open, first.high, first.low, first.close, first.trades) == (10.0, 12.0, 10.0, 11.0, 3)
    assert first.volume == 3.0 and first.amount == Decimal("32.00")
    assert out[("ABC", T0 + dt.timedelta(minutes=1))].trades == 1
    hourly = trades.to_candles(df, 60).collect()
    assert len(hourly) == 1 and hourly[0].trades == 4
