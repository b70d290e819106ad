"""Backtests, made-up requests and lookups along time against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from candlewick.operators import backtest
from candlewick.operators import requests as R
from candlewick.operators.asof import count_within, latest_before
from candlewick.plans import bars
from candlewick.sources import payloads as P

T0 = dt.datetime(2026, 3, 2)


def looped(rows: list[tuple], steps: int, context: int) -> dict[tuple, list]:
    """Errors by series and step, from each origin in turn."""
    series = defaultdict(list)
    for name, ts, close in sorted(rows):
        series[name].append((ts, close))
    errors = defaultdict(list)
    for name, candles in series.items():
        known = dict(candles)
        for k in range(len(candles)):
            seen = [close for _, close in candles[max(0, k + 1 - context) : k + 1]]
            slope = (seen[-1] - seen[0]) / (len(seen) - 1) if len(seen) > 1 else 0.0
            for step in range(1, steps + 1):
                actual = known.get(candles[k][0] + dt.timedelta(minutes=step))
                if actual:
                    errors[name, step].append((abs(seen[-1] + step * slope - actual) / actual, abs(seen[-1] - actual) / actual))
    return errors


def test_backtest_of_daily_candles(spark):
    clean = spark.createDataFrame([("V:A:1d", T0 + dt.timedelta(days=k), 1.0 + k) for k in range(3)], "series_id string, ts timestamp, close double")
    got = sorted(tuple(r) for r in backtest.backtest_drift(clean, 2).collect())
    # The first origin knows one candle and repeats it; the second goes on by one a day.
    assert got == [("V:A:1d", 1, 2, 0.25, pytest.approx((1 / 2 + 1 / 3) / 2)), ("V:A:1d", 2, 1, pytest.approx(2 / 3), pytest.approx(2 / 3))]


@pytest.mark.parametrize(("context", "block"), [(5, 16), (7, 8), (512, 4096), (40, 8)])
def test_backtest_equals_plain_loop(spark, context, block):
    draw = random.Random(context)
    # Made-up series: gaps, a candle off the grid, one candle alone, and one long series.
    rows = [(f"V:{s}:1m", T0 + dt.timedelta(minutes=m), 50 + 10 * draw.random()) for s, n in (("A", 90), ("B", 30), ("C", 1)) for m in range(n) if draw.random() < 0.8]
    rows += [("V:A:1m", T0 + dt.timedelta(minutes=3, seconds=20), 55.0), ("V:D:1m", T0, 1.0), ("V:E:7m", T0, 1.0)]
    clean = spark.createDataFrame(rows, "series_id string, ts timestamp, close double")
    got = {(r.series_id, r.step): (r.n_points, r.drift_error, r.naive_error) for r in backtest.backtest_drift(clean, 6, context, block).collect()}
    want = looped([r for r in rows if r[0] != "V:E:7m"], 6, context)
    assert set(got) == set(want)
    for key, errors in want.items():
        drift, naive = (sum(e[k] for e in errors) / len(errors) for k in (0, 1))
        assert got[key] == (len(errors), pytest.approx(drift), pytest.approx(naive))


def test_request_bodies_read_back_unchanged(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        made = bars.build_forecast_requests(spark, folder).cache()
        columns = {"received_at": F.lit(T0), "path": F.lit(P.SINGLE_PATH), "payload_id": F.xxhash64("series_id")}
        items = P.validated_items(made.withColumns(columns))[1].cache()
        assert items.where(F.size("violations") > 0).count() == 0
        assert items.where(F.size("pts") == 120).count() == made.count() > 0
        read = R.request_candles(items).join(items.select("payload_id", "series_id"), "payload_id").select("series_id", *R.CANDLE_FIELDS, "ts")
        sent = bars.take_context(spark, folder, R.SENT_CANDLES).select("series_id", *R.CANDLE_FIELDS, "ts")
        assert read.exceptAll(sent).count() == sent.exceptAll(read).count() == 0


def test_latest_before_equals_comparing_all(spark):
    draw = random.Random(4)
    ask = [(i, draw.choice(["a", "b", "hot", None]), T0 + dt.timedelta(seconds=draw.randrange(9000))) for i in range(300)] + [(900, "a", None)]
    know = [(draw.choice(["a", "hot", "hot", None]), T0 + dt.timedelta(seconds=draw.randrange(0, 9000, 50)), n) for n in range(80)]
    rows = spark.createDataFrame(ask, "id int, key string, ts timestamp")
    history = spark.createDataFrame(know, "key string, ts timestamp, n int")
    for piece_s in (60, 1000, 100_000):
        got = {r.id: r.latest and (r.latest.ts, r.latest.n) for r in latest_before(rows, history, ["key"], order=["n"], piece_s=piece_s).collect()}
        want = {i: max(((t, n) for k, t, n in know if k and k == key and ts and t <= ts), default=None) for i, key, ts in ask}
        assert got == want


def test_count_within_equals_comparing_all(spark):
    draw = random.Random(5)
    spans = [(i, *sorted(T0 + dt.timedelta(seconds=draw.randrange(0, 9000, 30)) for _ in range(2))) for i in range(60)]
    events = [T0 + dt.timedelta(seconds=draw.randrange(0, 9000, 10)) for _ in range(200)]
    table = spark.createDataFrame(spans, "id int, start timestamp, end timestamp")
    happened = spark.createDataFrame([("e", t) for t in events], "kind string, t timestamp").select("kind", F.unix_micros("t").alias("u"))
    for kind in ("start", "end"):
        happened = happened.unionByName(table.select(F.lit(kind).alias("kind"), F.unix_micros(kind).alias("u")))
    counts = {"inside": [(1, "e", "<= end"), (-1, "e", "< start")], "meeting": [(1, "start", "<= end"), (-1, "end", "< start")]}
    got = {r.id: (r.inside, r.meeting) for r in count_within(table, happened, counts, piece_s=700).collect()}
    want = {i: (sum(a <= t <= b for t in events), sum(a <= d and c <= b for _, c, d in spans)) for i, a, b in spans}
    assert got == want
