"""Candle validation, context, tokens and the drift forecast."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles, forecast
from candlewick.plans import bars
from tests.sqlcheck import assert_same

BAR_SCHEMA = "series_id string, ts timestamp, open double, high double, low double, close double, volume double, amount double"
T0 = dt.datetime(2026, 3, 2, 0, 0)


def _t(m):
    return T0 + dt.timedelta(minutes=m)


@pytest.mark.parametrize(
    "name",
    ["validate_bars", "check_candle_ranges", "check_ohlc", "check_bar_order", "bar_series_profile", "take_context",
     "make_horizon", "forecast_bars_drift"],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bar_jobs_match_sql(spark, request, name, which):
    table_dir = request.getfixturevalue(which)
    sql = getattr(bars, f"{name.upper()}_SQL")
    assert_same(getattr(bars, name)(spark, table_dir), sql, table_dir)


def test_validate_bars_reasons(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        ("A:X:1m", _t(0), 10.0, 11.0, 9.0, 10.5, None, None),  # accepted, null volume and amount
        ("A:X:1m", _t(0), 10.0, 11.0, 9.0, 10.5, None, None),  # exact repeat
        ("A:X:1m", _t(1), 10.0, 11.0, 9.0, 10.5, 1.0, 1.0),
        ("A:X:1m", _t(1), 10.0, 11.0, 9.0, 10.6, 1.0, 1.0),  # conflict with the row above
        ("A:X:1m", _t(2), nan, 11.0, 9.0, 10.5, 1.0, 1.0),  # NaN price
        ("A:X:1m", _t(3), 10.0, inf, 9.0, 10.5, 1.0, 1.0),  # infinite price
        ("A:X:1m", _t(4), 10.0, 11.0, 9.0, 10.5, -1.0, 1.0),  # negative volume
        ("A:X:1m", _t(5), 10.0, 9.5, 9.0, 10.5, 1.0, 1.0),  # high below close
        ("A:X:1m", _t(6), 0.0, 11.0, 9.0, 10.5, 1.0, 1.0),  # zero price
    ]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    out = {(r.ts, r.close): r for r in candles.validate_bars(df).collect()}
    assert len(out) == 8
    assert out[(_t(0), 10.5)].accepted and out[(_t(0), 10.5)].volume == 0.0
    assert out[(_t(1), 10.5)].reason == "conflict" and out[(_t(1), 10.6)].reason == "conflict"
    assert out[(_t(2), 10.5)].reason == "price_range"
    assert out[(_t(3), 10.5)].reason == "price_range"
    assert out[(_t(4), 10.5)].reason == "volume_range"
    assert out[(_t(5), 10.5)].reason == "ohlc"
    assert out[(_t(6), 10.5)].reason == "price_range"


def _series(spark, n, price=lambda i: 10.0 + i, sid="V:S:1m"):
    rows = [(sid, _t(i), price(i), price(i) + 1, price(i) - 1, price(i) + 0.5, 100.0 + i, 1000.0) for i in range(n)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_take_context_keeps_newest(spark):
    ctx = forecast.take_context(_series(spark, 600), 512).collect()
    assert len(ctx) == 512
    by_pos = {r.pos: r for r in ctx}
    assert by_pos[0].ts == _t(88) and by_pos[511].ts == _t(599)


def test_drift_brute_force(spark):
    df = _series(spark, 30, price=lambda i: 50.0 + 0.25 * i)
    out = {r.step: r for r in forecast.forecast_drift(df, 5).collect()}
    closes = [50.0 + 0.25 * i + 0.5 for i in range(30)]
    slope = (closes[-1] - closes[0]) / 29
    for s in range(1, 6):
        assert math.isclose(out[s].close, closes[-1] + s * slope)
        assert out[s].ts == _t(29 + s)
        assert math.isclose(out[s].volume, sum(100.0 + i for i in range(30)) / 30)


def test_drift_single_candle_and_constant(spark):
    one = forecast.forecast_drift(_series(spark, 1), 3).collect()
    assert {r.close for r in one} == {10.5}
    const = _series(spark, 20, price=lambda i: 7.0)
    z = forecast.normalize(forecast.take_context(const)).collect()
    assert all(r.z_close == 0.0 and r.z_open == 0.0 for r in z)


def test_probabilities_sum_to_one(spark, small_dir):
    for df in (bars.apply_temperature(spark, small_dir, 1.0), bars.apply_temperature(spark, small_dir, 0.5),
               bars.top_k_filter(spark, small_dir, 3), bars.top_p_filter(spark, small_dir, 0.9)):
        sums = df.groupBy("prev").agg(F.sum("p").alias("s")).collect()
        assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
