"""Validation and profiling of candle tables.

A candle table has ``series_id, ts`` and the six channels
``open, high, low, close, volume, amount``.  Prices must be finite and positive,
volume and amount finite and non-negative (null allowed, read as 0), and the
high and low must bracket the open and close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import (
    CHANNELS,
    bad_price,
    bad_quantity,
    is_positive_finite,
    ohlc_rule,
)

BAR_COLUMNS = ["series_id", "ts", *CHANNELS]


def _distinct_rows_by_key(bars: DataFrame) -> DataFrame:
    """Exact repeated rows once, hash-partitioned on ``(series_id, ts)``.

    Partitioning on the key first lets the de-duplication and every later
    per-key window reuse one shuffle: a hash partitioning on a subset of the
    grouping columns already satisfies the distinct's required distribution.
    A single series can be huge, but ``(series_id, ts)`` keys stay small.
    """
    return bars.select(*BAR_COLUMNS).repartition("series_id", "ts").distinct()


def check_candle_ranges(bars: DataFrame) -> DataFrame:
    """One row per input row (repeats included) that breaks a range rule."""
    flagged = bars.select(
        "series_id",
        "ts",
        bad_price().alias("bad_price"),
        bad_quantity("volume").alias("bad_volume"),
        bad_quantity("amount").alias("bad_amount"),
    )
    return flagged.where(F.col("bad_price") | F.col("bad_volume") | F.col("bad_amount"))


def check_ohlc(bars: DataFrame) -> DataFrame:
    """Rows with four finite positive prices whose high and low do not bracket the body."""
    priced = bars.where(~bad_price())
    return priced.select("series_id", "ts", ohlc_rule().alias("rule")).where(F.col("rule").isNotNull())


def validate_bars(bars: DataFrame) -> DataFrame:
    """Every distinct input row with ``accepted`` and the first failed ``reason``.

    Reasons, in order: ``conflict`` (the same ``(series_id, ts)`` carries
    different rows), ``price_range``, ``volume_range``, ``ohlc``.  Accepted
    rows get null volume and amount filled with 0.
    """
    rows = _distinct_rows_by_key(bars)
    per_key = Window.partitionBy("series_id", "ts")
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(per_key))
    reason = (
        F.when(F.col("_n") > 1, F.lit("conflict"))
        .when(bad_price(), F.lit("price_range"))
        .when(bad_quantity("volume") | bad_quantity("amount"), F.lit("volume_range"))
        .when(ohlc_rule().isNotNull(), F.lit("ohlc"))
    )
    rows = rows.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    fill = {c: F.when(F.col("accepted"), F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)) for c in ("volume", "amount")}
    return rows.select(
        "series_id",
        "ts",
        "open",
        "high",
        "low",
        "close",
        fill["volume"].alias("volume"),
        fill["amount"].alias("amount"),
        "accepted",
        "reason",
    )


def accepted_bars(validated: DataFrame) -> DataFrame:
    """The clean candle table: one row per ``(series_id, ts)``."""
    return validated.where(F.col("accepted")).select(*BAR_COLUMNS)


def check_bar_order(bars: DataFrame) -> DataFrame:
    """Series whose candles repeat a time once exact repeats are merged."""
    rows = _distinct_rows_by_key(bars)
    repeated = (
        rows.groupBy("series_id", "ts")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )
    return repeated.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_repeated_ts"),
        F.min("ts").alias("first_repeated_ts"),
    )


def series_profile(clean: DataFrame) -> DataFrame:
    """Row count, time range and close range of each series of a clean table."""
    return clean.groupBy("series_id").agg(
        F.count_distinct("ts").alias("n_candles"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    ).select(
        "series_id",
        F.substring_index("series_id", ":", -1).alias("interval"),
        "n_candles",
        "first_ts",
        "last_ts",
        "min_close",
        "max_close",
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected rows with their reason."""
    return validated.where(~F.col("accepted")).drop("accepted")


__all__ = [
    "BAR_COLUMNS",
    "accepted_bars",
    "check_bar_order",
    "check_candle_ranges",
    "check_ohlc",
    "is_positive_finite",
    "quarantine",
    "series_profile",
    "validate_bars",
]
