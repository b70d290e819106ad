"""Streaming jobs give the batch answer whatever the micro-batch split, restarting after every batch."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candlewick.operators import traffic as traffic_ops
from candlewick.operators import trades
from candlewick.plans import alerting, logs, requests
from candlewick.plans.metrics import _samples
from candlewick.sources.tables import read_table
from candlewick.streaming import alerts, candles, latency, traffic
from candlewick.streaming.hours import read_files
from tests.conftest import data_dir

DAY = dt.datetime(2026, 3, 2, 10, 0)


def _feed(slices, root, start):
    """Adds each slice to the input folder, then starts the stream from its checkpoint until it has read it."""
    late = 0
    for rows in slices:
        rows.write.mode("append").parquet(f"{root}/in")
        query = start(f"{root}/in", f"{root}/checkpoint")
        query.awaitTermination()
        late += candles.dropped_late_rows(query)
    return late


def _by_arrival(df, arrival, slices=3):
    at = F.unix_micros(arrival)
    low, high = df.select(F.min(at), F.max(at)).first()
    part = F.coalesce(F.floor((at - F.lit(low)) * slices / F.lit(high - low + 1)), F.lit(0))
    return [df.where(part == n) for n in range(slices)]


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_candle_upserts_equal_batch(spark, scratch, table_set):
    """Re-sent trades count once, also where a copy bears another time."""
    ticks = read_table(spark, data_dir(table_set), "ticks")
    _feed(_by_arrival(ticks, "ingested_at"), scratch, lambda source, ckpt: candles.start_candle_upserts(
        candles.read_trades(spark, source), f"{scratch}/trades", f"{scratch}/candles", ckpt))
    got = spark.read.parquet(f"{scratch}/candles").drop("hour")
    _same(got.select(*trades.CANDLE_COLUMNS), trades.to_candles(ticks, 1))


def test_repeated_upsert_batch_changes_nothing(spark, small_dir, scratch):
    ticks = read_table(spark, small_dir, "ticks")
    for _ in range(2):
        candles.upsert_batch(ticks, 4, f"{scratch}/trades", f"{scratch}/candles")
    _same(spark.read.parquet(f"{scratch}/candles").select(*trades.CANDLE_COLUMNS), trades.to_candles(ticks, 1))


def _trades(spark, rows):
    return spark.createDataFrame(
        [(i, "ABCD", "V", DAY + dt.timedelta(seconds=s), 10.0 + i, 1.0, "B", DAY) for i, s in rows], candles.TICK_SCHEMA
    )


def test_late_trades_count_until_their_minute_closes(spark, scratch):
    """After a trade at 10:20:30 the watermark is at 10:05; minute 10:05 is open, 10:02 is closed."""
    slices = [
        _trades(spark, [(1, 130), (2, 305), (3, 1230)]),
        _trades(spark, [(4, 301), (2, 305), (5, 150)]),
        _trades(spark, [(6, 9000)]),
        _trades(spark, [(7, 18000)]),
    ]
    late = _feed(slices, scratch, lambda source, ckpt: candles.start_closed_candles(
        candles.read_trades(spark, source), f"{scratch}/out", ckpt))
    got = {(r.bucket - DAY).total_seconds() / 60: (r.trades, r.open) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {2: (1, 11.0), 5: (2, 14.0), 20: (1, 13.0), 150: (1, 16.0)}
    assert late == 1


def test_request_log_stream_equals_batch(spark, mid_dir, scratch):
    raw = read_table(spark, mid_dir, "service_logs")
    _feed(_by_arrival(raw, "collected_at"), scratch, lambda source, ckpt: traffic.start_request_log(
        read_files(spark, source, traffic.LOG_SCHEMA), f"{scratch}/lines", f"{scratch}/log", ckpt))
    got = spark.read.parquet(f"{scratch}/log").select(*traffic_ops.REQUEST_LOG_COLUMNS)
    _same(got, logs.build_request_log(spark, mid_dir))


def test_latency_windows_equal_counting_each(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "service_logs")
    _feed(_by_arrival(raw, "collected_at"), scratch, lambda source, ckpt: latency.start_latency(
        read_files(spark, source, traffic.LOG_SCHEMA), scratch, ckpt))
    want = {}
    for r in logs.build_request_log(spark, small_dir).where("status IS NOT NULL AND latency_s IS NOT NULL").collect():
        first = int((r.ts - DAY).total_seconds() // 30)
        for k in range(first - 9, first + 1):
            counts = want.setdefault((DAY + dt.timedelta(seconds=30 * k), r.route), [0] * 9)
            for b, bound in enumerate([*traffic_ops.LATENCY_BOUNDS, float("inf")]):
                counts[b] += r.latency_s <= bound
    rows = latency.latency_windows(spark, scratch).collect()
    assert {(r.window_start, r.route): r.buckets for r in rows} == want and len(rows) == len(want)
    one = next(r for r in rows if r.buckets == [0, 0, 0, 0, 0, 1, 1, 1, 1])
    assert one.p95 == pytest.approx(1 + 0.95)


def test_forecast_stream_equals_batch(spark, mid_dir, scratch):
    raw = read_table(spark, mid_dir, "payloads")
    _feed(_by_arrival(raw, "received_at"), scratch, lambda source, ckpt: traffic.start_forecasts(
        read_files(spark, source, traffic.PAYLOAD_SCHEMA), f"{scratch}/out", ckpt))
    got = spark.read.parquet(f"{scratch}/out/forecasts").drop("batch_id")
    want = requests.forecast_requests_drift(spark, mid_dir)
    _same(got.select(*want.columns).withColumn("item", F.col("item").cast("int")), want)
    v = spark.read.parquet(f"{scratch}/out/violations").select("payload_id", "item", "error", "rank", "index")
    _same(v.withColumn("item", F.col("item").cast("int")), requests.validate_requests(spark, mid_dir))


def test_forecast_batch_is_idempotent(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "payloads")
    traffic.forecast_batch(raw, 7, scratch)
    traffic.forecast_batch(raw, 7, scratch)
    got = spark.read.parquet(f"{scratch}/forecasts")
    assert got.count() == requests.forecast_requests_drift(spark, small_dir).count()


def _lines(spark, rows):
    """Made-up log lines: (line id, seconds after 10:00, request id, message)."""
    out = []
    for line_id, s, request, message in rows:
        at = (DAY + dt.timedelta(seconds=s)).isoformat() + "Z"
        body = {"timestamp": at, "message": message, "request_id": request, "path": "/v1/predict/single", "client_host": "h"}
        out.append((line_id, DAY, "c1", "stdout", json.dumps(body)))
    return spark.createDataFrame(out, traffic.LOG_SCHEMA)


def test_metrics_count_each_request_once_with_its_latest_outcome(spark, scratch):
    served = "request completed"
    slices = [
        _lines(spark, [
            (1, 10, "a", "single prediction failed"), (2, 12, "a", "single prediction completed"), (3, 13, "a", served), (3, 13, "a", served),
            (4, 20, "b", "single prediction timeout"), (5, 65, "b", served), (6, 66, "z", served), (7, 640, "c", served), (8, 639, "c", "single prediction failed"),
        ]),
        _lines(spark, [(9, 50, "d", "single prediction failed"), (10, 55, "d", served)]),
        _lines(spark, [(11, 9000, "e", served)]),
        _lines(spark, [(12, 20000, "e", served)]),
    ]
    _feed(slices, scratch, lambda source, ckpt: traffic.start_request_metrics(
        read_files(spark, source, traffic.LOG_SCHEMA), f"{scratch}/out", ckpt))
    got = {(r.window_start - DAY).total_seconds() / 60: (r.total, r.errors, r.timeouts) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {0: (2, 1, 0), 1: (1, 0, 1), 10: (1, 1, 0)}


def test_state_has_no_more_partitions_than_cores(spark, scratch):
    partitions, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, str(cores + 5))
    try:
        _lines(spark, [(1, 5, "a", "single prediction failed"), (2, 6, "a", "request completed")]).write.parquet(f"{scratch}/in")
        query = traffic.start_request_metrics(read_files(spark, f"{scratch}/in", traffic.LOG_SCHEMA), f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert spark.conf.get(partitions) == str(cores + 5)
    finally:
        spark.conf.set(partitions, before)
    assert {op.numShufflePartitions for op in query.lastProgress.stateOperators} == {cores}


def test_early_handler_line_counts_while_its_request_can(spark, scratch):
    """The handler line of 10:08 arrives when its own minute is over, that of its request at 10:11 is not."""
    slices = [
        _lines(spark, [(1, 1205, "x", "single prediction failed"), (2, 1206, "x", "request completed")]),
        _lines(spark, [(3, 480, "a", "single prediction failed"), (4, 660, "a", "request completed")]),
        _lines(spark, [(5, 9000, "e", "request completed")]),
        _lines(spark, [(6, 20000, "e", "request completed")]),
    ]
    _feed(slices, scratch, lambda source, ckpt: traffic.start_request_metrics(
        read_files(spark, source, traffic.LOG_SCHEMA), f"{scratch}/out", ckpt))
    got = {(r.window_start - DAY).total_seconds() / 60: (r.total, r.errors) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {11: (1, 1), 20: (1, 1)}


def test_alert_ends_when_a_late_sample_ends_it(spark, scratch):
    """Made-up samples: an instance is down, until a sample that arrives later says otherwise."""
    def up(seconds, value):
        return spark.createDataFrame([("up", {"instance": "a"}, DAY + dt.timedelta(seconds=s), value) for s in seconds], alerts.SAMPLE_SCHEMA)

    alerts.alert_batch(up([0], 0.0), 0, f"{scratch}/samples", f"{scratch}/holding")
    first = alerts.alert_states(spark, f"{scratch}/holding")
    assert first.where("rule = 'service_down'").count() == 1
    alerts.alert_batch(up([0, 15], 1.0), 1, f"{scratch}/samples", f"{scratch}/holding")
    assert alerts.alert_states(spark, f"{scratch}/holding").count() == 0


def test_rate_limits_name_clients_over_the_limit(spark, scratch):
    def lines(first, n, s):
        return [(first + i, s + i % 50, f"r{first + i}", "request completed") for i in range(n)]

    slices = [_lines(spark, lines(0, 101, 0) + lines(1000, 100, 60)), _lines(spark, lines(5000, 1, 9000)), _lines(spark, lines(6000, 1, 20000))]
    _feed(slices, scratch, lambda source, ckpt: traffic.start_rate_limits(
        read_files(spark, source, traffic.LOG_SCHEMA), f"{scratch}/out", ckpt))
    assert [(r.rate_key, r.minute, r.n) for r in spark.read.parquet(f"{scratch}/out").collect()] == [("h", DAY, 101)]


def test_alert_stream_equals_batch(spark, small_dir, scratch):
    samples = read_table(spark, small_dir, "samples")
    _feed(_by_arrival(samples, "ts", 2), scratch, lambda source, ckpt: alerts.start_alerts(
        read_files(spark, source, alerts.SAMPLE_SCHEMA), f"{scratch}/samples", f"{scratch}/holding", ckpt))
    got, want = alerts.alert_states(spark, f"{scratch}/holding"), alerting.evaluate_alerts(spark, small_dir)
    keys = ["rule", "series", "ts", "state", "active_since"]
    assert want.count() > 0 and _samples(spark, small_dir).count() > 0
    _same(got.select(*keys), want.select(*keys))
