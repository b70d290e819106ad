"""Forecasting with the stand-in token model: per-item state, seeded path rollout, averaging.

The rollout is sequential in the step (each coarse token is drawn given the
previous one) but independent across items and paths.  So a task advances all
paths of its items together, one array operation per step, instead of one join
per step.  An item with many paths is cut into parts that go to different tasks.

The model is a table of counts over pairs of tokens, packed into integer arrays
whose size the vocabulary bounds (``4^6`` coarse by ``4^6`` fine tokens), and is
sent to the workers as a broadcast variable.

Draws are reproducible whatever the partitioning: each is a hash of seed,
request, path, step and level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import CHANNELS
from candlewick.operators.tokens import BINS, CLIP, EPS
from candlewick.session import portable_udfs, worker_cache

TOKEN_MODEL = "token-count"
TOKENIZER = "fixed-bins-16"
#: Coarse tokens, and fine ones for each: two bits for every channel.
TOKENS = 4 ** len(CHANNELS)
#: Paths of one item that a task draws together.
PATHS_PER_PART = 64

#: Kinds of rows of a fitted model: coarse tokens given the previous one, fine given the coarse, coarse overall.
KINDS = ("transition", "fine", "prior")

PATH_SCHEMA = "payload_id long, item int, path int, step int, s1 int, s2 int"


def uniform(seed: int, payload_id: np.ndarray, item: np.ndarray, path: np.ndarray, step: int, level: int) -> np.ndarray:
    """Numbers in [0, 1), one per path, from a chain of splitmix64 steps over the arguments."""
    x = np.full(len(path), seed, np.int64).view(np.uint64)
    for part in (payload_id, item, path, step, level):
        x = (x ^ np.asarray(part, np.int64).view(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)) / 2.0**53


def item_state(items: DataFrame, context: int = 512) -> DataFrame:
    """Channel statistics of each item's newest ``context`` candles and its last coarse token.

    All aggregates are array expressions inside the item's row.
    """
    c = F.col("candles")
    ctx = F.slice(c, F.greatest(F.size(c) - F.lit(context - 1), F.lit(1)), F.lit(context))
    out = items.withColumn("ctx", ctx).withColumn("n", F.size("ctx"))
    cols = []
    for name in CHANNELS:
        vals = F.transform("ctx", lambda x: F.coalesce(x.getField(name), F.lit(0.0)))
        mean = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / F.col("n")
        out = out.withColumn(f"mean_{name}", mean)
        var = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - F.col(f"mean_{name}")) * (x - F.col(f"mean_{name}"))) / F.col("n")
        out = out.withColumn(f"std_{name}", F.sqrt(var))
        out = out.withColumn(f"const_{name}", F.array_min(vals) == F.array_max(vals))
        last = F.coalesce(F.try_element_at("ctx", F.lit(-1)).getField(name), F.lit(0.0))
        z = F.least(F.greatest((last - F.col(f"mean_{name}")) / (F.col(f"std_{name}") + F.lit(EPS)), F.lit(-CLIP)), F.lit(CLIP))
        out = out.withColumn(f"z_{name}", F.when(F.col(f"const_{name}"), F.lit(0.0)).otherwise(z))
        cols += [f"mean_{name}", f"std_{name}"]
    s1 = F.lit(0)
    for i, name in enumerate(CHANNELS):
        b = F.least(F.lit(BINS - 1), F.floor((F.col(f"z_{name}") + F.lit(CLIP)) / F.lit(2 * CLIP) * F.lit(BINS))).cast("int")
        s1 = s1 + F.floor(b / 4).cast("int") * F.lit(4**i)
    params = [c for c in ("sample_count", "temperature", "top_k", "top_p") if c in items.columns]
    return out.select(
        "payload_id", "item", "series_id", "pts", F.size("pts").alias("horizon"), s1.cast("int").alias("last_s1"), *cols, *params
    )


def shaped(tokens: np.ndarray, counts: np.ndarray, t: float, k: int, p: float) -> tuple[np.ndarray, np.ndarray]:
    """Temperature, then top-k, then top-p, as the table operators define them; likeliest first."""
    w = (counts / counts.max()) ** (1.0 / t) if t != 1.0 else counts.astype(np.float64)
    prob = w / w.sum()
    order = np.lexsort((tokens, -prob))
    tokens, prob = tokens[order], prob[order]
    if k > 0:
        tokens, prob = tokens[:k], prob[:k]
        prob = prob / prob.sum()
    before = np.concatenate(([0.0], np.cumsum(prob)[:-1]))
    keep = before < p
    tokens, prob = tokens[keep], prob[keep]
    return tokens, prob / prob.sum()


class Counts(NamedTuple):
    """Next tokens and their counts for each previous token, one after another."""

    prev: np.ndarray
    start: np.ndarray
    token: np.ndarray
    n: np.ndarray

    @classmethod
    def pack(cls, prev: np.ndarray, token: np.ndarray, n: np.ndarray) -> Counts:
        order = np.lexsort((token, prev))
        known, start = np.unique(prev[order], return_index=True)
        return cls(known.astype(np.int16), np.append(start, len(prev)), token[order].astype(np.int16), n[order])

    def after(self, prev: int) -> tuple[np.ndarray, np.ndarray] | None:
        at = int(np.searchsorted(self.prev, prev))
        if at == len(self.prev) or self.prev[at] != prev:
            return None
        part = slice(self.start[at], self.start[at + 1])
        return self.token[part], self.n[part]

    def overall(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens whatever the previous one."""
        token, at = np.unique(self.token, return_inverse=True)
        return token, np.bincount(at, self.n)


class TokenModel(NamedTuple):
    """Counts of coarse tokens given the previous one, of fine given the coarse, and of coarse ones overall."""

    coarse: Counts
    fine: Counts
    first: tuple[np.ndarray, np.ndarray]


class LoadedModel(NamedTuple):
    """A model on its way to the workers; ``key`` tells it from every other model of the session."""

    key: str
    model: Broadcast


def load_model(model: DataFrame) -> LoadedModel:
    """Pack the fitted counts (kind, prev, token, n) and send them to the workers."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    table = model.select(order.alias("kind"), F.coalesce("prev", F.lit(0)).alias("prev"), "token", "n").toArrow()
    kind, prev, token, n = (c.to_numpy() for c in table.columns)
    coarse, fine, first = (kind == k + 1 for k in range(len(KINDS)))
    packed = TokenModel(
        Counts.pack(prev[coarse], token[coarse], n[coarse]), Counts.pack(prev[fine], token[fine], n[fine]), (token[first], n[first])
    )
    return LoadedModel(uuid.uuid4().hex, model.sparkSession.sparkContext.broadcast(packed))


def _worker_model(loaded: LoadedModel) -> tuple[TokenModel, dict]:
    """The model and its shaped distributions so far; a worker keeps those of one model."""
    kept = worker_cache("token_model")
    if loaded.key not in kept:
        kept.clear()
        kept[loaded.key] = {}
    return loaded.model.value, kept[loaded.key]


def _draw(u: np.ndarray, group: np.ndarray, shapes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One token per path from the distribution of its group.

    The cumulative sums of all groups form one rising array when each group's
    number is added, so one search serves all paths.
    """
    sizes = np.array([len(t) for t, _ in shapes])
    ends = np.cumsum(sizes)
    rising = np.concatenate([np.cumsum(p) + k for k, (_, p) in enumerate(shapes)])
    at = np.searchsorted(rising, u + group, side="right")
    return np.concatenate([t for t, _ in shapes])[np.clip(at, (ends - sizes)[group], ends[group] - 1)]


def rollout(model: TokenModel, shapes: dict, items: pd.DataFrame, seed: int) -> pd.DataFrame:
    """(row, path, step, s1, s2) of all paths of ``items``; ``row`` is the item's position."""
    paths = items["last_path"].to_numpy() - items["first_path"].to_numpy() + 1
    row = np.repeat(np.arange(len(items)), paths)
    path = np.arange(len(row)) - np.repeat(np.cumsum(paths) - paths, paths) + items["first_path"].to_numpy()[row]
    payload, item = items["payload_id"].to_numpy()[row], items["item"].to_numpy()[row]
    horizon, prev = items["horizon"].to_numpy()[row], items["last_s1"].to_numpy()[row]
    settings = list(zip(items["temperature"], items["top_k"], items["top_p"], strict=True))
    kinds = {s: k for k, s in enumerate(dict.fromkeys(settings))}
    kind, by_kind = np.array([kinds[s] for s in settings], np.int64)[row], list(kinds)

    def step_to(level: int, given: np.ndarray, step: int) -> np.ndarray:
        pairs, group = np.unique(kind * TOKENS + given, return_inverse=True)
        found = []
        for pair in pairs.tolist():
            k, before = divmod(pair, TOKENS)
            key = (level, before, *by_kind[k])
            if key not in shapes:
                counts = model.coarse.after(before) or model.first if level == 1 else model.fine.after(before) or model.fine.overall()
                shapes[key] = shaped(*counts, *by_kind[k])
            found.append(shapes[key])
        return _draw(uniform(seed, payload, item, path, step, level), group, found)

    out = []
    for step in range(1, int(horizon.max(initial=0)) + 1):
        going = horizon >= step
        row, path, payload, item, horizon, prev, kind = (x[going] for x in (row, path, payload, item, horizon, prev, kind))
        s1 = step_to(1, prev, step).astype(np.int64)
        out.append(pd.DataFrame({"row": row, "path": path, "step": step, "s1": s1, "s2": step_to(2, s1, step)}))
        prev = s1
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=["row", "path", "step", "s1", "s2"], dtype=np.int64)


ROLLOUT_COLUMNS = ["payload_id", "item", "last_s1", "horizon", "temperature", "top_k", "top_p", "first_path", "last_path"]


def _parts(state: DataFrame) -> DataFrame:
    """Items cut into parts of at most ``PATHS_PER_PART`` paths, dealt over all cores.

    The number of partitions is given, so that adaptive execution does not
    merge these few small rows, each of which stands for much work.
    """
    first = F.explode(F.sequence(F.lit(1), F.greatest("sample_count", F.lit(1)), F.lit(PATHS_PER_PART)))
    parts = state.select("*", first.alias("first_path")).withColumn(
        "last_path", F.least(F.col("sample_count"), F.col("first_path") + PATHS_PER_PART - 1)
    )
    tasks = 2 * state.sparkSession.sparkContext.defaultParallelism
    return parts.select(*ROLLOUT_COLUMNS).repartition(tasks, "payload_id", "item", "first_path")


def sample_paths(state: DataFrame, model: LoadedModel, seed: int = 0) -> DataFrame:
    """Token paths of every item: ``sample_count`` paths of ``horizon`` steps each."""
    portable_udfs()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, shapes = _worker_model(model)
        for items in batches:
            drawn = rollout(tokens, shapes, items, seed)
            own = items[["payload_id", "item"]].take(drawn.pop("row")).reset_index(drop=True)
            yield pd.concat([own, drawn], axis=1)

    return _parts(state).mapInPandas(run, PATH_SCHEMA)


def bin_centres(s1: np.ndarray, s2: np.ndarray) -> np.ndarray:
    """Normalized value of each channel at the centre of its bin, shape ``(n, 6)``."""
    c = np.arange(len(CHANNELS))
    b = 4 * ((s1[:, None] // 4**c) % 4) + (s2[:, None] // 4**c) % 4
    return -CLIP + (b + 0.5) * (2 * CLIP) / BINS


def forecast_means(state: DataFrame, model: LoadedModel, seed: int = 0) -> DataFrame:
    """Average of the sampled paths of every item and step, in price units.

    Tasks add up the normalized values of their paths, so what is shuffled is
    one row per step of each part.  Decoding is linear in the bin centre, so the
    sums are scaled once.  A channel that was constant in the context is
    returned at its mean.
    """
    portable_udfs()
    sums = [f"z_{n}" for n in CHANNELS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, shapes = _worker_model(model)
        for items in batches:
            drawn = rollout(tokens, shapes, items, seed)
            z = pd.DataFrame(bin_centres(drawn["s1"].to_numpy(), drawn["s2"].to_numpy()), columns=sums)
            z["row"], z["step"], z["paths"] = drawn["row"], drawn["step"], 1
            total = z.groupby(["row", "step"], as_index=False).sum()
            own = items[["payload_id", "item"]].take(total.pop("row")).reset_index(drop=True)
            yield pd.concat([own, total[["step", "paths", *sums]]], axis=1)

    schema = "payload_id long, item int, step int, paths long, " + ", ".join(f"{c} double" for c in sums)
    total = (
        _parts(state)
        .mapInPandas(run, schema)
        .groupBy("payload_id", "item", "step")
        .agg(*[(F.sum(c) / F.sum("paths")).alias(c) for c in sums])
    )
    prices = [
        F.when(F.col(f"std_{n}") == 0, F.col(f"mean_{n}"))
        .otherwise(F.col(f"z_{n}") * (F.col(f"std_{n}") + F.lit(EPS)) + F.col(f"mean_{n}"))
        .alias(n)
        for n in CHANNELS
    ]
    stats = [f"{k}_{n}" for n in CHANNELS for k in ("mean", "std")]
    return total.join(state.select("payload_id", "item", "series_id", "pts", *stats), ["payload_id", "item"]).select(
        "payload_id", "item", "series_id", "step", F.get("pts", F.col("step") - 1).alias("ts"), *prices
    )
