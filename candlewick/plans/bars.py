"""Jobs over the vendor candle table ``bars`` and the model input built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import backtest, candles, forecast, tokens
from candlewick.operators import requests as R
from candlewick.session import use_utc
from candlewick.sources.tables import read_table


def _bars(spark: SparkSession, table_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_dir, "bars").select(*candles.BAR_COLUMNS)


def validate_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct vendor candle with whether it is accepted and, if not, why."""
    return candles.validate_bars(_bars(spark, table_dir))


def clean_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    return candles.accepted_bars(candles.validate_bars(_bars(spark, table_dir)))


def check_candle_ranges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vendor candles with a non-positive or non-finite price, or a bad volume or amount."""
    return candles.check_candle_ranges(_bars(spark, table_dir))


def check_ohlc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vendor candles whose high and low do not bracket the open and close."""
    return candles.check_ohlc(_bars(spark, table_dir))


def check_bar_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vendor series that repeat a candle time with different values."""
    return candles.check_bar_order(_bars(spark, table_dir))


def bar_series_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row count, time range and close range of every clean vendor series."""
    return candles.series_profile(clean_bars(spark, table_dir))


def take_context(spark: SparkSession, table_dir: str, n: int = forecast.DEFAULT_CONTEXT) -> DataFrame:
    """Newest ``n`` clean candles of each series, numbered from the oldest kept."""
    ctx = forecast.take_context(clean_bars(spark, table_dir), n)
    return ctx.select("series_id", "pos", *candles.BAR_COLUMNS[1:])


def _normalized(spark: SparkSession, table_dir: str) -> DataFrame:
    ctx = forecast.take_context(clean_bars(spark, table_dir), forecast.DEFAULT_CONTEXT)
    return forecast.normalize(ctx)


def normalize_context(spark: SparkSession, table_dir: str) -> DataFrame:
    """Z-scored, clipped channels of every context candle with the close statistics."""
    z = _normalized(spark, table_dir)
    return z.select(
        "series_id",
        "pos",
        "z_open",
        "z_high",
        "z_low",
        "z_close",
        "z_volume",
        "z_amount",
        "mean_close",
        "std_close",
    )


def tokenize_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coarse and fine token of every context candle."""
    return tokens.tokenize(_normalized(spark, table_dir))


def detokenize_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Context tokens decoded at bin centres and returned to price units."""
    z = _normalized(spark, table_dir)
    stats = z.select("series_id", *[f"{k}_{c}" for c in forecast.CHANNELS for k in ("mean", "std")]).dropDuplicates(["series_id"])
    return tokens.detokenize(tokens.tokenize(z), stats)


def fit_token_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of the stand-in token model fitted on every series' context."""
    return tokens.fit_token_model(tokens.tokenize(_normalized(spark, table_dir)))


def _transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    model = fit_token_model(spark, table_dir)
    return model.where(F.col("kind") == "transition").select("prev", "token", "n")


def apply_temperature(spark: SparkSession, table_dir: str, t: float = 1.0) -> DataFrame:
    """Next coarse token probabilities per previous token at temperature ``t``."""
    return tokens.apply_temperature(_transitions(spark, table_dir), t)


def top_k_filter(spark: SparkSession, table_dir: str, k: int = 0) -> DataFrame:
    """The ``k`` likeliest next tokens of each distribution, renormalised (0 keeps all)."""
    return tokens.top_k_filter(apply_temperature(spark, table_dir, 1.0), k)


def top_p_filter(spark: SparkSession, table_dir: str, p: float = 0.9) -> DataFrame:
    """The smallest likeliest token set reaching mass ``p``, renormalised."""
    return tokens.top_p_filter(apply_temperature(spark, table_dir, 1.0), p)


def make_horizon(spark: SparkSession, table_dir: str, n: int = 120) -> DataFrame:
    """``n`` future timestamps of every clean series at its own interval."""
    return forecast.make_horizon(clean_bars(spark, table_dir), n)


def forecast_bars_drift(spark: SparkSession, table_dir: str, steps: int = 24) -> DataFrame:
    """Drift-model forecast of the next ``steps`` candles of every clean series."""
    return forecast.forecast_drift(clean_bars(spark, table_dir), steps)


def forecast_validity_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many drift forecast points per series are not valid candles."""
    return forecast.validity_report(forecast_bars_drift(spark, table_dir))


def backtest_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Error of the drift forecast, made from every candle of every clean series, beside repeating the last close."""
    return backtest.backtest_drift(clean_bars(spark, table_dir))


def build_forecast_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every clean series as the body of a forecast request that the service accepts."""
    return R.request_bodies(forecast.take_context(clean_bars(spark, table_dir), R.SENT_CANDLES))


# DuckDB statements that state what the jobs above return, used to cross-check them.

_PRICE_OK_SQL = "(coalesce(isfinite({c}) AND {c} > 0, false))"
_PRICES_OK_SQL = " AND ".join(_PRICE_OK_SQL.format(c=c) for c in ("open", "high", "low", "close"))
_QTY_BAD_SQL = "coalesce({c} IS NOT NULL AND (NOT isfinite({c}) OR {c} < 0), false)"

VALIDATE_BARS_SQL = f"""
WITH d AS (SELECT DISTINCT series_id, ts, open, high, low, close, volume, amount FROM bars),
k AS (SELECT *, count(*) OVER (PARTITION BY series_id, ts) AS n FROM d),
r AS (
  SELECT *, CASE
    WHEN n > 1 THEN 'conflict'
    WHEN NOT ({_PRICES_OK_SQL}) THEN 'price_range'
    WHEN {_QTY_BAD_SQL.format(c="volume")} OR {_QTY_BAD_SQL.format(c="amount")} THEN 'volume_range'
    WHEN low > least(open, close) OR high < greatest(open, close) OR low > high THEN 'ohlc'
  END AS reason FROM k)
SELECT series_id, ts, open, high, low, close,
  CASE WHEN reason IS NULL THEN coalesce(volume, 0) ELSE volume END AS volume,
  CASE WHEN reason IS NULL THEN coalesce(amount, 0) ELSE amount END AS amount,
  reason IS NULL AS accepted, reason
FROM r
"""

_CLEAN_BARS_SQL = f"(SELECT series_id, ts, open, high, low, close, volume, amount FROM ({VALIDATE_BARS_SQL}) WHERE accepted)"

CHECK_CANDLE_RANGES_SQL = f"""
SELECT * FROM (
  SELECT series_id, ts, NOT ({_PRICES_OK_SQL}) AS bad_price,
    {_QTY_BAD_SQL.format(c="volume")} AS bad_volume, {_QTY_BAD_SQL.format(c="amount")} AS bad_amount
  FROM bars) WHERE bad_price OR bad_volume OR bad_amount
"""

CHECK_OHLC_SQL = f"""
SELECT * FROM (
  SELECT series_id, ts, CASE
    WHEN low > least(open, close) THEN 'low_above_body'
    WHEN high < greatest(open, close) THEN 'high_below_body'
    WHEN low > high THEN 'low_above_high' END AS rule
  FROM bars WHERE {_PRICES_OK_SQL}) WHERE rule IS NOT NULL
"""

CHECK_BAR_ORDER_SQL = """
WITH d AS (SELECT DISTINCT series_id, ts, open, high, low, close, volume, amount FROM bars),
r AS (SELECT series_id, ts FROM d GROUP BY series_id, ts HAVING count(*) >= 2)
SELECT series_id, count(*) AS n_repeated_ts, min(ts) AS first_repeated_ts FROM r GROUP BY series_id
"""

BAR_SERIES_PROFILE_SQL = f"""
SELECT series_id, split_part(series_id, ':', -1) AS interval, count(DISTINCT ts) AS n_candles,
  min(ts) AS first_ts, max(ts) AS last_ts, min(close) AS min_close, max(close) AS max_close
FROM {_CLEAN_BARS_SQL} GROUP BY series_id
"""

TAKE_CONTEXT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn,
             count(*) OVER (PARTITION BY series_id) AS c FROM {_CLEAN_BARS_SQL})
SELECT series_id, CAST(least(c, 512) - rn AS INTEGER) AS pos, ts, open, high, low, close, volume, amount
FROM r WHERE rn <= 512
"""

_INTERVAL_SQL = """CASE split_part(series_id, ':', -1) WHEN '1m' THEN 60 WHEN '5m' THEN 300
  WHEN '1h' THEN 3600 WHEN '1d' THEN 86400 END"""

MAKE_HORIZON_SQL = f"""
WITH l AS (SELECT series_id, max(ts) AS last_ts, {_INTERVAL_SQL} AS iv FROM {_CLEAN_BARS_SQL} GROUP BY series_id)
SELECT series_id, CAST(s.step AS INTEGER) AS step, last_ts + to_seconds(s.step * iv) AS ts
FROM l, (SELECT unnest(range(1, 121)) AS step) s WHERE iv IS NOT NULL
"""

FORECAST_BARS_DRIFT_SQL = f"""
WITH c AS ({TAKE_CONTEXT_SQL}),
s AS (SELECT series_id, count(*) AS n, arg_min(close, ts) AS first_close, arg_max(open, ts) AS lo,
        arg_max(high, ts) AS lh, arg_max(low, ts) AS ll, arg_max(close, ts) AS lc, max(ts) AS last_ts,
        avg(coalesce(volume, 0)) AS mv, avg(coalesce(amount, 0)) AS ma, {_INTERVAL_SQL} AS iv
      FROM c GROUP BY series_id),
t AS (SELECT *, CASE WHEN n > 1 THEN (lc - first_close) / (n - 1) ELSE 0 END AS slope FROM s WHERE iv IS NOT NULL)
SELECT series_id, CAST(g.step AS INTEGER) AS step, last_ts + to_seconds(g.step * iv) AS ts,
  lo + g.step * slope AS open, lh + g.step * slope AS high, ll + g.step * slope AS low,
  lc + g.step * slope AS close, mv AS volume, ma AS amount, 'drift' AS model_version
FROM t, (SELECT unnest(range(1, 25)) AS step) g
"""
