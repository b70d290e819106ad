"""Token-model rollout: reproducible draws, top-k = 1 is deterministic, repartitioning changes nothing."""

from __future__ import annotations


import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from candlewick.functions.columns import CHANNELS
from candlewick.operators import sampling
from candlewick.plans import requests


def _model(spark):
    rows = [
        ("transition", 1, 1, 5), ("transition", 1, 2, 3), ("transition", 2, 1, 1), ("transition", 2, 2, 1),
        ("fine", 1, 10, 4), ("fine", 1, 11, 1), ("fine", 2, 12, 1),
        ("prior", None, 1, 6), ("prior", None, 2, 4),
    ]
    df = spark.createDataFrame(rows, "kind string, prev int, token int, n long")
    return sampling.load_model(df)


def _state(spark, paths=3, top_k=0, horizon=6, n=4):
    import datetime as dt

    times = [dt.datetime(2026, 3, 2) + dt.timedelta(minutes=k) for k in range(horizon)]
    rows = []
    for i in range(n):
        rows.append((1000 + i, 0, 1, horizon, paths, 1.0, top_k, 1.0, "S", times, *([1.0, 0.5] * len(CHANNELS))))
    cols = ["payload_id", "item", "last_s1", "horizon", "sample_count", "temperature", "top_k", "top_p", "series_id", "pts"]
    cols += [f"{k}_{c}" for c in CHANNELS for k in ("mean", "std")]
    types = {"payload_id": "long", "item": "int", "last_s1": "int", "horizon": "int", "sample_count": "int", "temperature": "double",
             "top_k": "int", "top_p": "double", "series_id": "string", "pts": "array<timestamp>"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_draws_are_uniform_and_differ():
    path = np.arange(20_000)
    draws = [sampling.uniform(1, np.full(20_000, 5), path % 7, path, step, level) for step in (1, 2) for level in (1, 2)]
    for u in draws:
        assert 0 <= u.min() and u.max() < 1 and abs(u.mean() - 0.5) < 0.01
    assert len(np.unique(np.concatenate(draws))) == 80_000


def test_each_model_gives_its_own_paths(spark):
    """Workers keep a loaded model; another model of the same session must not get its answers."""
    for token in (3, 4, 3, 5):
        rows = [("transition", 1, token, 1), ("transition", token, token, 1), ("fine", token, 20 + token, 1), ("prior", None, token, 1)]
        model = sampling.load_model(spark.createDataFrame(rows, "kind string, prev int, token int, n long"))
        drawn = sampling.sample_paths(_state(spark, horizon=2), model).collect()
        assert {(r.s1, r.s2) for r in drawn} == {(token, 20 + token)}


def test_many_paths_follow_the_counts(spark):
    drawn = sampling.sample_paths(_state(spark, paths=3000, horizon=1, n=1), _model(spark), seed=5)
    assert [r.path for r in drawn.orderBy("path").collect()] == list(range(1, 3001))
    share = drawn.filter("s1 = 1").count() / 3000
    assert abs(share - 5 / 8) < 0.04
    assert abs(drawn.filter("s1 = 1 and s2 = 10").count() / 3000 - 5 / 8 * 4 / 5) < 0.04


def test_means_are_means_of_the_paths(spark):
    state = _state(spark, paths=150, horizon=3, n=2)
    paths = sampling.sample_paths(state, _model(spark), seed=2).toPandas()
    z = sampling.bin_centres(paths["s1"].to_numpy(), paths["s2"].to_numpy())[:, 0]
    want = (z * (0.5 + sampling.EPS) + 1.0)
    want = pd.Series(want).groupby([paths["payload_id"], paths["step"]]).mean().to_dict()
    got = {(r.payload_id, r.step): r.open for r in sampling.forecast_means(state, _model(spark), seed=2).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in got)


def test_paths_do_not_depend_on_partitioning(spark):
    model = _model(spark)
    state = _state(spark)
    a = sampling.sample_paths(state.repartition(1), model, seed=3)
    b = sampling.sample_paths(state.repartition(5), model, seed=3)
    assert a.count() == 4 * 3 * 6
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top_k_one_ignores_the_seed(spark):
    model = _model(spark)
    state = _state(spark, top_k=1)
    a = {tuple(r) for r in sampling.sample_paths(state, model, seed=1).collect()}
    b = {tuple(r) for r in sampling.sample_paths(state, model, seed=99).collect()}
    assert a == b
    assert {(r[4], r[5]) for r in a} == {(1, 10)}


def test_shaping_matches_table_operators():
    toks, counts = np.array([10, 11, 12, 13]), np.array([5.0, 3.0, 3.0, 1.0])
    t, p = sampling.shaped(toks, counts, 1.0, 2, 1.0)
    assert list(t) == [10, 11] and np.allclose(p, [5 / 8, 3 / 8])
    t, p = sampling.shaped(toks, counts, 1.0, 0, 0.6)
    assert list(t) == [10, 11]
    t, p = sampling.shaped(toks, counts, 0.5, 0, 1.0)
    assert np.isclose(p[0], 25 / 44)


def test_constant_channels_stay_constant(spark):
    model = _model(spark)
    state = _state(spark).withColumn("std_volume", F.lit(0.0)).withColumn("mean_volume", F.lit(7.0))
    out = sampling.forecast_means(state, model, seed=0).collect()
    assert out and all(r.volume == 7.0 for r in out)


def test_token_forecasts_cover_every_requested_time(spark, mid_dir):
    f = requests.forecast_requests_token_model(spark, mid_dir)
    d = requests.forecast_requests_drift(spark, mid_dir)
    assert f.select("payload_id", "item", "step", "ts").exceptAll(d.select("payload_id", "item", "step", "ts")).count() == 0
    assert f.count() == d.count()
    assert pd.Series([r.model_version for r in f.select("model_version").distinct().collect()]).tolist() == [sampling.TOKEN_MODEL]


def test_user_model_equals_drift(spark, mid_dir):
    u = requests.forecast_user_model(spark, mid_dir)
    assert u.where("status <> 'ok'").count() == 0
    d = requests.forecast_requests_drift(spark, mid_dir)
    j = u.join(d, ["payload_id", "item", "step"])
    assert j.count() == d.count()
    assert j.where(F.abs(u["close"] - d["close"]) > 1e-9).count() == 0


def _items(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    rows = []
    for i, price in enumerate([10.0, 200.0]):
        candles = [(price, price, price, price, 1.0, 1.0)] * 3
        rows.append((i, 0, candles, [t, t + dt.timedelta(minutes=1)], 2, 1.0, 0, 0.9, 1))
    return spark.createDataFrame(
        rows,
        "payload_id long, item int, candles array<struct<open:double,high:double,low:double,close:double,volume:double,amount:double>>, "
        "pts array<timestamp>, pred_len int, temperature double, top_k int, top_p double, sample_count int",
    )


def test_user_model_failures_and_overruns(spark):
    from candlewick.operators import user_model

    # Models defined here are shipped to the workers by value.
    class Failing:
        def predict(self, context, future, params):
            if context["close"].iloc[-1] > 100:
                raise ValueError("made-up failure for prices above 100")
            return pd.DataFrame({c: np.ones(len(future)) for c in CHANNELS})

    class Slow:
        def predict(self, context, future, params):
            import time

            time.sleep(3)
            return pd.DataFrame({c: np.ones(len(future)) for c in CHANNELS})

    _Failing, _Slow = Failing, Slow

    out = {(r.payload_id, r.status) for r in user_model.run_user_model(_items(spark), _Failing).collect()}
    assert out == {(0, "ok"), (1, "error")}
    slow = user_model.run_user_model(_items(spark).where("payload_id = 0"), _Slow, timeout_s=0.5).collect()
    assert [r.status for r in slow] == ["timeout"]


def test_each_user_model_gives_its_own_answer(spark):
    """Two lambdas share a name; each must still run its own model."""
    from candlewick.operators import user_model

    class Constant:
        def __init__(self, value):
            self.value = value

        def predict(self, context, future, params):
            return pd.DataFrame({c: np.full(len(future), self.value) for c in CHANNELS})

    for value in (1.0, 2.0, 3.0):
        out = user_model.run_user_model(_items(spark), lambda value=value: Constant(value)).collect()
        assert {r.close for r in out} == {value}


def _series(spark, n: int):
    """Made-up items: prices that tell the item, and two lengths of context."""
    rows = []
    for i in range(n):
        candles = [(float(i), float(i), float(i), float(i), None, 1.0)] * (2 + i % 2)
        rows.append((i, i % 3, candles, [datetime.datetime(2026, 3, 2, 0, k) for k in range(3)], 3, 1.0, 0, 0.9, 1))
    candle = "array<struct<open:double,high:double,low:double,close:double,volume:double,amount:double>>"
    schema = f"payload_id long, item int, candles {candle}, pts array<timestamp>, pred_len int, temperature double, top_k int, top_p double, sample_count int"
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_one_call_answers_many_series(spark):
    from candlewick.operators import user_model

    class CountsSeries:
        """Gives the number of series in its call, and each series' own price."""

        def predict_many(self, contexts, futures, params):
            found = np.full((*futures.shape, len(CHANNELS)), float(len(contexts)))
            found[:, :, 3] = contexts[:, -1, 3, None]
            return found

    out = user_model.run_user_model(_series(spark, 400), CountsSeries).collect()
    assert len(out) == 1200 and {r.status for r in out} == {"ok"}
    assert all(r.close == r.payload_id and r.item == r.payload_id % 3 for r in out)
    assert max(r.open for r in out) > 5
    assert {(r.step, r.ts.minute) for r in out} == {(1, 0), (2, 1), (3, 2)}


def test_failed_call_is_repeated_for_each_series(spark):
    from candlewick.operators import user_model

    class FailsForSeven:
        def predict_many(self, contexts, futures, params):
            if (contexts[:, -1, 3] == 7).any():
                raise ValueError("made-up failure for one series")
            if (contexts[:, -1, 3] == 9).any():
                return np.ones((1, 1, 1))
            return np.ones((*futures.shape, len(CHANNELS)))

    out = user_model.run_user_model(_series(spark, 40), FailsForSeven).collect()
    assert {r.payload_id for r in out if r.status == "error"} == {7, 9}
    assert sum(r.status == "ok" for r in out) == 38 * 3
