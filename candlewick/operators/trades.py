"""Candles from raw trades.

Trades arrive with re-sent copies (same ``trade_id``, later ``ingested_at``),
untidy symbols and the occasional impossible price.  A candle is one
``(symbol, bucket)``: first and last price by ``(ts, trade_id)``, extremes,
summed size and money traded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS, is_positive_finite

# Bucket grid origin: 2026-03-02T00:00:00Z in microseconds since the epoch.
GRID_ORIGIN_MICROS = 1772409600 * MICROS

CANDLE_COLUMNS = ["symbol", "bucket", "open", "high", "low", "close", "volume", "amount", "trades"]


def clean_symbol(c: str | F.Column = "symbol") -> F.Column:
    """Trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def first_copies(ticks: DataFrame) -> DataFrame:
    """One row per ``trade_id``: the copy that arrived first.

    An aggregate on ``trade_id`` with ``min_by`` combines map-side, so
    repeated copies collapse before the shuffle.
    """
    cols = [c for c in ticks.columns if c != "trade_id"]
    first = ticks.groupBy("trade_id").agg(
        F.min_by(F.struct(*cols), F.struct("ingested_at", *[c for c in cols if c != "ingested_at"])).alias("t")
    )
    return first.select("trade_id", "t.*")


def bucket_start(ts: str, minutes: int, origin_micros: int = GRID_ORIGIN_MICROS) -> F.Column:
    step = minutes * 60 * MICROS
    offset = F.unix_micros(F.col(ts)) - F.lit(origin_micros)
    return F.timestamp_micros(F.floor(offset / F.lit(step)).cast("long") * F.lit(step) + F.lit(origin_micros))


def money(c: str) -> F.Column:
    """An amount in cents; null when it has more than 16 digits before the point, as one absurd trade can make it."""
    return F.round(F.col(c), 2).try_cast("decimal(18,2)")


def candle_aggregates(price: str = "price", size: str = "size", order: tuple[str, str] = ("ts", "trade_id")) -> list[F.Column]:
    key = F.struct(*[F.col(c) for c in order])
    sz = F.coalesce(F.col(size), F.lit(0.0))
    return [
        F.min_by(price, key).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, key).alias("close"),
        F.sum(sz).alias("volume"),
        F.sum(F.col(price) * sz).alias("_amount"),
        F.count(F.lit(1)).alias("trades"),
    ]


def to_candles(ticks: DataFrame, minutes: int = 1) -> DataFrame:
    """Candles per cleaned symbol and bucket of ``minutes`` from 2026-03-02T00:00Z.

    Two shuffles: one on ``trade_id`` to drop re-sent copies, one on
    ``(symbol, bucket)`` for the candle itself; both aggregate partially
    before the exchange, so a hot symbol is spread across its buckets.
    """
    trades = first_copies(ticks.select("trade_id", "symbol", "ts", "price", "size", "ingested_at"))
    trades = trades.where(is_positive_finite("price")).select(
        clean_symbol().alias("symbol"),
        bucket_start("ts", minutes).alias("bucket"),
        "ts",
        "trade_id",
        "price",
        "size",
    )
    out = trades.groupBy("symbol", "bucket").agg(*candle_aggregates())
    return out.withColumn("amount", money("_amount")).select(*CANDLE_COLUMNS)
