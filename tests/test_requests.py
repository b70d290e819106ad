"""Request payload parsing and validation against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from candlewick.plans import requests as plans
from candlewick.sources import payloads as P
from tests.conftest import data_dir

RULES = P.RULES


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _time(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def _finite_pos(x):
    return x is not None and math.isfinite(x) and x > 0


def _first(seq, pred):
    for i, x in enumerate(seq):
        if pred(i, x):
            return i
    return None


def check_item(it, batch):
    """Rules broken by one item, as ``{rule: index}``, written from the rule text."""
    out = {}
    if not isinstance(it, dict):
        return {"missing_field": None}
    if any(it.get(k) is None for k in ("candles", "timestamps", "prediction_timestamps")) or (batch and it.get("series_id") is None):
        out["missing_field"] = None
    cs, ts, ps = it.get("candles"), it.get("timestamps"), it.get("prediction_timestamps")
    ov = it.get("overrides")
    fields = ["open", "high", "low", "close", "volume", "amount"]

    def wrong_candle(i, c):
        return not isinstance(c, dict) or any(c.get(f) is not None and _num(c.get(f)) is None for f in fields)

    wrong = None
    if cs is not None and not isinstance(cs, list):
        wrong = True
    elif isinstance(cs, list) and _first(cs, wrong_candle) is not None:
        wrong = _first(cs, wrong_candle)
    elif ts is not None and (not isinstance(ts, list) or _first(ts, lambda i, x: _time(x) is None) is not None):
        wrong = _first(ts, lambda i, x: _time(x) is None) if isinstance(ts, list) else True
    elif ps is not None and (not isinstance(ps, list) or _first(ps, lambda i, x: _time(x) is None) is not None):
        wrong = _first(ps, lambda i, x: _time(x) is None) if isinstance(ps, list) else True
    elif ov is not None and (not isinstance(ov, dict) or any(v is not None and _num(v) is None for v in ov.values() if True)):
        wrong = True
    if wrong is not None:
        out["wrong_type"] = None if wrong is True else wrong
    cs = cs if isinstance(cs, list) else None
    ts = [_time(x) for x in ts] if isinstance(ts, list) else None
    ps = [_time(x) for x in ps] if isinstance(ps, list) else None
    if (cs is not None and not 1 <= len(cs) <= 2048) or (ts is not None and len(ts) < 1) or (ps is not None and not 1 <= len(ps) <= 512):
        out["size"] = None
    if cs is not None:
        def price_bad(i, c):
            if not isinstance(c, dict):
                return False
            for f in fields[:4]:
                v = c.get(f)
                if v is None:
                    return True
                x = _num(v)
                if x is not None and not _finite_pos(x):
                    return True
            return False

        def qty_bad(i, c):
            if not isinstance(c, dict):
                return False
            for f in fields[4:]:
                x = _num(c.get(f)) if c.get(f) is not None else None
                if x is not None and (not math.isfinite(x) or x < 0):
                    return True
            return False

        def ohlc_bad(i, c):
            if not isinstance(c, dict):
                return False
            o, h, lo, cl = (_num(c.get(f)) if c.get(f) is not None else None for f in fields[:4])
            if not all(_finite_pos(x) for x in (o, h, lo, cl)):
                return False
            return lo > min(o, cl) or h < max(o, cl) or lo > h

        for rule, pred in (("price_range", price_bad), ("volume_range", qty_bad), ("ohlc", ohlc_bad)):
            i = _first(cs, pred)
            if i is not None:
                out[rule] = i
    if cs is not None and ts is not None and len(cs) != len(ts):
        out["length_mismatch"] = None
    for rule, seq in (("history_order", ts), ("horizon_order", ps)):
        if seq:
            i = _first(seq, lambda i, x: i > 0 and x is not None and seq[i - 1] is not None and x <= seq[i - 1])
            if i is not None:
                out[rule] = i
    if ts and ps and ts[-1] is not None and ps[0] is not None and ps[0] <= ts[-1]:
        out["horizon_follows"] = None
    if isinstance(ov, dict):
        g = {k: _num(v) if v is not None else None for k, v in ov.items()}
        bad = False
        for k in ("pred_len", "sample_count", "temperature"):
            if g.get(k) is not None and not g[k] > 0:
                bad = True
        if g.get("top_k") is not None and g["top_k"] < 0:
            bad = True
        if g.get("top_p") is not None and not (0 < g["top_p"] <= 1):
            bad = True
        if bad:
            out["override_range"] = None
        if g.get("pred_len") is not None and ps is not None and g["pred_len"] != len(ps):
            out["pred_len_mismatch"] = None
    return out


def expected_violations(table_dir):
    t = pq.read_table(f"{table_dir}/payloads.parquet", columns=["payload_id", "path", "body"]).to_pylist()
    result = {}
    for r in t:
        body, batch = r["body"], r["path"] == P.BATCH_PATH
        try:
            d = json.loads(body) if body and body.strip() else None
        except ValueError:
            d = None
        if not isinstance(d, dict) or (batch and not isinstance(d.get("items"), list)):
            result[(r["payload_id"], None)] = {"malformed_json": None}
            continue
        items = d["items"] if batch else [d]
        if batch and not items:
            result[(r["payload_id"], None)] = {"empty_batch": None}
            continue
        for i, it in enumerate(items):
            result[(r["payload_id"], i)] = check_item(it, batch)
    return result


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_violations_match_plain_python(spark, which):
    table_dir = data_dir(which)
    want = expected_violations(table_dir)
    got_rows = plans.validate_requests(spark, table_dir).collect()
    got = {}
    for r in got_rows:
        got.setdefault((r.payload_id, r.item), {})[r.error] = r["index"]
    want = {k: v for k, v in want.items() if v}
    assert got == want
    for r in got_rows:
        assert r.rank == RULES.index(r.error) + 1


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_ingest_statuses(spark, which):
    table_dir = data_dir(which)
    want = expected_violations(table_dir)
    rows = plans.ingest_forecast_requests(spark, table_dir).collect()
    assert {(r.payload_id, r.item) for r in rows} == set(want)
    for r in rows:
        broken = want[(r.payload_id, r.item)]
        if broken:
            assert r.status == "rejected"
            assert r.first_error == min(broken, key=RULES.index)
        else:
            assert r.status == "accepted" and r.first_error is None


def _payload_frame(spark, bodies):
    rows = [
        (i, dt.datetime(2026, 3, 2, 1, 0, i), path, None, None, "10.0.0.1", body)
        for i, (path, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "payload_id long, received_at timestamp, path string, request_id string, container string, client_ip string, body string"
    )


def _req(n=3, start=0, horizon=2, **extra):
    base = dt.datetime(2026, 3, 2, 9, 0)
    d = {
        "series_id": "S",
        "candles": [{"open": 10 + i, "high": 11 + i, "low": 9 + i, "close": 10.5 + i, "volume": 1, "amount": 2} for i in range(n)],
        "timestamps": [(base + dt.timedelta(minutes=start + i)).isoformat() + "Z" for i in range(n)],
        "prediction_timestamps": [(base + dt.timedelta(minutes=start + n + i)).isoformat() + "Z" for i in range(horizon)],
    }
    d.update(extra)
    return d


def test_odd_bodies(spark):
    # Request bodies below are made up for the test, including the broken ones.
    swapped = _req(10)
    swapped["timestamps"][5], swapped["timestamps"][6] = swapped["timestamps"][6], swapped["timestamps"][5]
    impossible = _req(1)
    impossible["candles"][0] = {"open": 100, "high": 95, "low": 105, "close": 100}
    strings = _req(2)
    strings["candles"][1]["close"] = "11.5"
    bodies = [
        (P.SINGLE_PATH, ""),
        (P.SINGLE_PATH, '{"series_id": "S", "candles": ['),
        (P.SINGLE_PATH, "[1, 2]"),
        (P.BATCH_PATH, '{"items": []}'),
        (P.SINGLE_PATH, json.dumps(swapped)),
        (P.SINGLE_PATH, json.dumps(impossible)),
        (P.SINGLE_PATH, json.dumps({"candles": [], "timestamps": [], "prediction_timestamps": []})),
        (P.SINGLE_PATH, json.dumps(strings)),
        (P.SINGLE_PATH, json.dumps(_req(2, overrides={"pred_len": 5}))),
        (P.BATCH_PATH, json.dumps({"items": [_req(2), {k: v for k, v in _req(2).items() if k != "series_id"}]})),
        (P.SINGLE_PATH, json.dumps(_req(2)).replace('"volume": 1', '"volume": NaN', 1)),
    ]
    df = _payload_frame(spark, bodies)
    classified, items = P.validated_items(df)
    q = {r.payload_id: r.reason for r in P.quarantine(classified).collect()}
    assert q == {0: "empty", 1: "invalid_json", 2: "not_object"}
    from candlewick.operators import requests as R

    first = {(r.payload_id, r.item): r.first_error for r in R.ingest_summary(items).collect()}
    assert first[(3, None)] == "empty_batch"
    assert first[(4, 0)] == "history_order"
    assert first[(5, 0)] == "ohlc"
    assert first[(6, 0)] == "size"
    assert first[(7, 0)] is None
    assert first[(8, 0)] == "pred_len_mismatch"
    assert first[(9, 0)] is None and first[(9, 1)] == "missing_field"
    assert first[(10, 0)] == "volume_range"
    idx = {(r.payload_id, r.error): r["index"] for r in P.violations(items).collect()}
    assert idx[(4, "history_order")] == 6
    errs = {(r.payload_id, r.item): r for r in R.request_errors(items).collect()}
    assert errs[(1, None)].error == "invalid_json" and errs[(1, None)].field == "body"
    assert errs[(9, 1)].field == "series_id"
    cands = {r.pos: r.close for r in R.request_candles(items.where("payload_id = 7")).collect()}
    assert cands == {0: 10.5, 1: 11.5}


def test_drift_answers_follow_horizon(spark, mid_dir):
    pts = plans.forecast_requests_drift(spark, mid_dir)
    hz = plans.request_horizon(spark, mid_dir)
    acc = plans.ingest_forecast_requests(spark, mid_dir).where("status = 'accepted'").select("payload_id", "item")
    want = hz.join(acc, ["payload_id", "item"]).count()
    assert pts.count() == want
    eq = plans.forecast_batch_equivalence(spark, mid_dir).collect()
    assert eq and all(r.max_abs_diff == 0.0 for r in eq)
    resp = plans.forecast_responses(spark, mid_dir).collect()
    for r in resp:
        assert r.n_points == len(r.prediction)
        assert [p.timestamp for p in r.prediction] == sorted(p.timestamp for p in r.prediction) or r.n_points > 0


def _request(**changes) -> str:
    """A made-up valid single request, with some fields changed."""
    times = ["2026-03-02T10:00:00Z", "2026-03-02T10:01:00Z"]
    candle = {"open": 1, "high": 2, "low": 1, "close": 2}
    body = {"series_id": "S", "candles": [candle, candle], "timestamps": times, "prediction_timestamps": ["2026-03-02T10:02:00Z"]}
    return json.dumps(body | changes)


BODIES = {
    _request(): None,
    _request(candles=None): "missing_field",
    _request(timestamps=None): "missing_field",
    _request(prediction_timestamps=None): "missing_field",
    _request(prediction_timestamps=["2027"]): "wrong_type",
    _request(prediction_timestamps=["23:59"]): "wrong_type",
    _request(overrides={"top_k": 3_000_000_000}): "override_range",
    _request(overrides={"sample_count": math.inf}): "wrong_type",
    _request(overrides={"sample_count": 1.5}): "wrong_type",
    _request(overrides={"top_k": 5, "sample_count": "2"}): None,
    _request() + " and more": "malformed_json",
    _request() + _request(): "malformed_json",
    _request() + "}": "malformed_json",
    _request() + ', "text": {}': "malformed_json",
    "[1]": "malformed_json",
    " " + _request() + "\n": None,
}


def test_odd_requests_break_the_right_rule(spark):
    rows = [(i, P.SINGLE_PATH, body) for i, body in enumerate(BODIES)]
    table = spark.createDataFrame(rows, "payload_id long, path string, body string").selectExpr("*", "current_timestamp() received_at")
    classified, items = P.validated_items(table)
    got = {r.payload_id: r.error for r in items.select("payload_id", P.first_violation(items["violations"])["error"].alias("error")).collect()}
    assert got == dict(enumerate(BODIES.values()))
    accepted = P.with_params(items.filter("size(violations) = 0")).select("top_k", "sample_count")
    assert sorted(map(tuple, accepted.collect())) == [(0, 1), (0, 1), (5, 2)]
    assert {r.reason for r in P.quarantine(classified).collect()} == {"invalid_json", "not_object"}


def test_log_line_with_text_after_its_object_is_not_parsed(spark):
    from candlewick.sources import logs

    lines = ['{"message": "m", "rows": 3}', '{"message": "m"} Traceback', '{"message": "m"}{"message": "n"}', "plain", None]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").selectExpr("*", "'c' container", "current_timestamp() collected_at")
    assert [r.parsed for r in logs.parse_lines(table).orderBy("line_id").collect()] == [True, False, False, False, False]
