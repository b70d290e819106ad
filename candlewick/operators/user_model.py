"""Running a user-supplied forecasting model over every accepted request item.

A model answers many series in one call with ``predict_many(contexts, futures,
params)``: ``contexts`` is an array of (series, candles, channel) with the newest
candles of each item, ``futures`` one of (series, steps) with the requested
times, and ``params`` the parameters they share; it returns (series, steps,
channel).  Items with equal parameters and lengths are gathered for it.  A model
that only takes one series at a time has ``predict(context, future, params)``
with a pandas DataFrame and Series instead, and returns one row per time.

The model is built once per worker process by the factory the user passes and
reused for every item that worker sees.

Each call runs under a deadline.  When a call for many series fails or overruns,
its items are asked again one by one, so that one of them cannot spoil the rest.
An item that fails alone gives an ``error`` row, one that overruns a ``timeout``
row; other items carry on.
"""

from __future__ import annotations

import concurrent.futures
import traceback
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import CHANNELS
from candlewick.session import portable_udfs, worker_cache
from candlewick.sources.payloads import PARAM_ORDER

INFERENCE_TIMEOUT_S = 240.0
#: Series in one call, and bytes of items that a worker takes from Spark at once.
SERIES_PER_CALL = 64
BATCH_BYTES = 16 << 20

OUTPUT_SCHEMA = (
    "payload_id long, item int, step int, ts timestamp, open double, high double, low double, close double, "
    "volume double, amount double, status string, error string"
)


class Forecaster(Protocol):
    def predict_many(self, contexts: np.ndarray, futures: np.ndarray, params: dict) -> np.ndarray: ...


class SingleForecaster(Protocol):
    def predict(self, context: pd.DataFrame, future: pd.Series, params: dict) -> pd.DataFrame: ...


class DriftForecaster:
    """Closed-form drift: the last candle moved by the mean close step; volume and amount at their means."""

    def predict_many(self, contexts: np.ndarray, futures: np.ndarray, params: dict) -> np.ndarray:
        n, close = contexts.shape[1], contexts[:, :, CHANNELS.index("close")]
        slope = (close[:, -1] - close[:, 0]) / max(n - 1, 1)
        steps = np.arange(1, futures.shape[1] + 1)
        prices = contexts[:, -1, None, :4] + steps[None, :, None] * slope[:, None, None]
        means = np.nan_to_num(contexts[:, :, 4:]).mean(axis=1)
        return np.concatenate([prices, np.repeat(means[:, None, :], len(steps), axis=1)], axis=2)


class Answer(NamedTuple):
    """What became of an item: its points by channel, or why there are none."""

    points: np.ndarray | None
    status: str = "ok"
    error: str | None = None


def _model(key: str, factory: Callable[[], Forecaster | SingleForecaster]) -> Forecaster | SingleForecaster:
    """The model built by ``factory``, once per worker process; a worker keeps one model."""
    loaded = worker_cache("user_model")
    if key not in loaded:
        loaded.clear()
        loaded[key] = factory()
    return loaded[key]


class Caller:
    """Calls a model under a deadline."""

    def __init__(self, model: Forecaster | SingleForecaster, timeout_s: float):
        self.model, self.timeout_s = model, timeout_s
        self.together = hasattr(model, "predict_many")
        self.pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)

    def _predict(self, contexts: np.ndarray, futures: np.ndarray, params: dict) -> np.ndarray:
        if self.together:
            found = np.asarray(self.model.predict_many(contexts, futures, params), dtype=float)
        else:
            frame = self.model.predict(pd.DataFrame(contexts[0], columns=CHANNELS), pd.Series(futures[0]), params)
            found = np.stack([np.asarray(frame[c], dtype=float) for c in CHANNELS], axis=1)[None]
        wanted = (*futures.shape, len(CHANNELS))
        if found.shape != wanted:
            raise ValueError(f"model returned points of shape {found.shape}, not {wanted}")
        return found

    def answer(self, contexts: np.ndarray, futures: np.ndarray, params: dict) -> list[Answer]:
        """One answer per series, in order."""
        if len(contexts) > 1 and not self.together:
            return self._one_by_one(contexts, futures, params)
        job = self.pool.submit(self._predict, contexts, futures, params)
        try:
            return [Answer(points) for points in job.result(timeout=self.timeout_s)]
        except concurrent.futures.TimeoutError:
            # The thread cannot be stopped; a fresh pool keeps later items on time.
            self.close()
            self.pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
            failed = Answer(None, "timeout", f"inference exceeded {self.timeout_s:g}s")
        except Exception as e:
            failed = Answer(None, "error", "".join(traceback.format_exception_only(type(e), e)).strip())
        return [failed] if len(contexts) == 1 else self._one_by_one(contexts, futures, params)

    def _one_by_one(self, contexts: np.ndarray, futures: np.ndarray, params: dict) -> list[Answer]:
        return [self.answer(contexts[k : k + 1], futures[k : k + 1], params)[0] for k in range(len(contexts))]

    def close(self) -> None:
        self.pool.shutdown(wait=False, cancel_futures=True)


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The elements of each list, nulls as NaN or NaT."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return np.split(values, ends[:-1])


def _answer_batch(batch: pa.RecordBatch, caller: Caller) -> list[Answer]:
    """Answers of all items of a batch, in their order, from calls for items of equal parameters and lengths."""
    contexts = [values.astype(float).reshape(-1, len(CHANNELS)) for values in _lists(batch.column("ctx"))]
    futures = _lists(batch.column("pts"))
    params = batch.select(PARAM_ORDER).to_pylist()
    alike: dict[tuple, list[int]] = {}
    for k, own in enumerate(params):
        alike.setdefault((len(contexts[k]), len(futures[k]), *own.values()), []).append(k)
    answers: list[Answer | None] = [None] * len(batch)
    for items in alike.values():
        for part in (items[k : k + SERIES_PER_CALL] for k in range(0, len(items), SERIES_PER_CALL)):
            found = caller.answer(np.stack([contexts[k] for k in part]), np.stack([futures[k] for k in part]), params[part[0]])
            for k, answer in zip(part, found, strict=True):
                answers[k] = answer
    return answers


def run_user_model(
    items: DataFrame,
    factory: Callable[[], Forecaster | SingleForecaster],
    timeout_s: float = INFERENCE_TIMEOUT_S,
    context: int = 512,
) -> DataFrame:
    """Points, or one ``error`` or ``timeout`` row, for every item.

    ``items`` needs ``payload_id, item, candles, pts`` and the resolved
    parameter columns.  Items are hash-partitioned on their key so that the
    model work spreads evenly over tasks; within a task they are ordered by
    their parameters and lengths, so that many go into one call.
    """
    portable_udfs()
    spark = items.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    c = F.col("candles")
    newest = F.slice(c, F.greatest(F.size(c) - F.lit(context - 1), F.lit(1)), F.lit(context))
    ctx = F.flatten(F.transform(newest, lambda x: F.array(*[x.getField(name) for name in CHANNELS])))
    rows = items.select("payload_id", "item", ctx.alias("ctx"), "pts", *PARAM_ORDER)
    rows = rows.repartition(2 * spark.sparkContext.defaultParallelism, "payload_id", "item")
    rows = rows.sortWithinPartitions(*PARAM_ORDER, F.size("ctx"), F.size("pts"))
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = Caller(_model(key, factory), timeout_s)
        try:
            for batch in batches:
                if not len(batch):
                    continue
                answers = _answer_batch(batch, caller)
                n_rows = [1 if a.points is None else len(a.points) for a in answers]
                at = pa.array(np.repeat(np.arange(len(batch)), n_rows))
                failed = np.repeat([a.points is None for a in answers], n_rows)
                none = np.full((1, len(CHANNELS)), np.nan)
                points = np.concatenate([none if a.points is None else a.points for a in answers])
                ts = np.concatenate(
                    [[np.datetime64("NaT")] if a.points is None else future for a, future in zip(answers, _lists(batch.column("pts")), strict=True)]
                )
                step = np.concatenate([np.arange(1, n + 1) for n in n_rows])
                columns = {
                    "payload_id": batch.column("payload_id").take(at),
                    "item": batch.column("item").cast(pa.int32()).take(at),
                    "step": pa.array(step.astype(np.int32), mask=failed),
                    "ts": pa.array(ts.astype("datetime64[us]"), pa.timestamp("us", "UTC"), mask=failed),
                    **{name: pa.array(points[:, k], mask=failed) for k, name in enumerate(CHANNELS)},
                    "status": pa.array([a.status for a in answers]).take(at),
                    "error": pa.array([a.error for a in answers], pa.string()).take(at),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
        finally:
            caller.close()

    return rows.mapInArrow(run, OUTPUT_SCHEMA)
