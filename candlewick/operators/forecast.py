"""Model input preparation and the closed-form drift model.

The context of a series is its newest ``n`` clean candles.  Every step here is a
per-series aggregate or a bounded top-n window, so a series, however long, only
ever contributes ``n`` rows past the first map stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import CHANNELS, MICROS, interval_seconds

DEFAULT_CONTEXT = 512
CLIP = 5.0
EPS = 1e-5
DRIFT_MODEL = "drift"


def take_context(clean: DataFrame, n: int = DEFAULT_CONTEXT, key: str = "series_id", order: str = "ts") -> DataFrame:
    """Newest ``n`` rows of each key, with ``pos`` counted from the oldest kept row.

    ``row_number() <= n`` lets Spark run a partial top-n (WindowGroupLimit)
    before the shuffle for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    so a hot series ships at most ``n`` rows per map task.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(order).desc())
    kept = clean.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= n)
    per_key = Window.partitionBy(key)
    kept = kept.withColumn("pos", (F.count(F.lit(1)).over(per_key) - F.col("_rn")).cast("int"))
    return kept.drop("_rn")


def channel_stats(context: DataFrame, key: str = "series_id") -> DataFrame:
    """Mean, population standard deviation and constancy of each channel per key."""
    aggs = []
    for c in CHANNELS:
        aggs += [
            F.avg(c).alias(f"mean_{c}"),
            F.stddev_pop(c).alias(f"std_{c}"),
            (F.min(c) == F.max(c)).alias(f"const_{c}"),
        ]
    return context.groupBy(key).agg(*aggs)


def zscore(x: str, mean: str, std: str, const: str, clip: float = CLIP) -> F.Column:
    """``(x - mean) / (std + 1e-5)`` clipped to ``±clip``; exactly 0 for a constant channel."""
    z = (F.col(x) - F.col(mean)) / (F.col(std) + F.lit(EPS))
    z = F.least(F.greatest(z, F.lit(-clip)), F.lit(clip))
    return F.when(F.col(const), F.lit(0.0)).otherwise(z)


def normalize(context: DataFrame, key: str = "series_id", clip: float = CLIP) -> DataFrame:
    """Z-scored, clipped channels of every context row plus the per-key statistics.

    The statistics are a per-key aggregate joined back on the key; both sides
    are partitioned on it, so the join adds no shuffle beyond the aggregate's.
    """
    stats = channel_stats(context, key)
    joined = context.join(stats, key)
    z_cols = [zscore(c, f"mean_{c}", f"std_{c}", f"const_{c}", clip).alias(f"z_{c}") for c in CHANNELS]
    stat_cols = [F.col(f"{kind}_{c}") for c in CHANNELS for kind in ("mean", "std")]
    return joined.select(key, "pos", *z_cols, *stat_cols)


def horizon(last: DataFrame, n: int, key: str = "series_id") -> DataFrame:
    """``n`` future timestamps per key from ``last_ts`` and ``interval_s`` columns."""
    steps = last.select(
        key,
        "last_ts",
        "interval_s",
        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"),
    )
    return steps.select(
        key,
        "step",
        F.timestamp_micros(F.unix_micros("last_ts") + F.col("step").cast("long") * F.col("interval_s") * F.lit(MICROS)).alias("ts"),
    )


def series_interval(series_col: str = "series_id") -> F.Column:
    """Interval in seconds named by the suffix after the last ':' of a series id."""
    return interval_seconds(F.substring_index(F.col(series_col), ":", -1))


def make_horizon(clean: DataFrame, n: int = 120) -> DataFrame:
    """Future timestamps at each series' own interval after its last clean candle."""
    last = (
        clean.groupBy("series_id")
        .agg(F.max("ts").alias("last_ts"))
        .withColumn("interval_s", series_interval())
        .where(F.col("interval_s").isNotNull())
    )
    return horizon(last, n)


def drift_state(context: DataFrame, key: str = "series_id", order: str = "ts") -> DataFrame:
    """What the drift model needs from a context: last candle, slope and channel means.

    The slope is ``(last close - first close) / (n - 1)``, 0 for one candle.
    Volume and amount are forecast as their context means with null read as 0.
    """
    o = F.col(order)
    state = context.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("close", o).alias("first_close"),
        F.max_by(F.struct("open", "high", "low", "close"), o).alias("last"),
        F.max(o).alias("last_ts"),
        F.avg(F.coalesce(F.col("volume"), F.lit(0.0))).alias("mean_volume"),
        F.avg(F.coalesce(F.col("amount"), F.lit(0.0))).alias("mean_amount"),
    )
    slope = F.when(F.col("n") > 1, (F.col("last.close") - F.col("first_close")) / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return state.withColumn("slope", slope)


def drift_points(state: DataFrame, steps: DataFrame, key: str | list[str] = "series_id") -> DataFrame:
    """Drift forecast at each ``step`` row: last price + step x slope.

    ``steps`` holds the key, ``step`` and ``ts``; ``state`` comes from
    :func:`drift_state`.  Both are keyed the same way, so this is an equi-join
    on already co-partitioned sides.
    """
    keys = [key] if isinstance(key, str) else list(key)
    j = steps.join(state.drop("last_ts"), keys)
    move = F.col("step") * F.col("slope")
    return j.select(
        *keys,
        "step",
        "ts",
        (F.col("last.open") + move).alias("open"),
        (F.col("last.high") + move).alias("high"),
        (F.col("last.low") + move).alias("low"),
        (F.col("last.close") + move).alias("close"),
        F.col("mean_volume").alias("volume"),
        F.col("mean_amount").alias("amount"),
    )


def forecast_drift(clean: DataFrame, steps: int = 24, context: int = DEFAULT_CONTEXT) -> DataFrame:
    """Drift forecast of the next ``steps`` candles of every series of a clean table."""
    ctx = take_context(clean, context)
    state = drift_state(ctx).withColumn("interval_s", series_interval()).where(F.col("interval_s").isNotNull())
    future = horizon(state.select("series_id", "last_ts", "interval_s"), steps)
    return drift_points(state, future).withColumn("model_version", F.lit(DRIFT_MODEL))


def validity_report(points: DataFrame, key: list[str] | str = "series_id") -> DataFrame:
    """Counts of forecast points that are not valid candles, per key."""
    from candlewick.functions.columns import bad_price, ohlc_rule

    keys = [key] if isinstance(key, str) else list(key)
    bad_p = bad_price()
    bad_o = ~bad_p & ohlc_rule().isNotNull()
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.count_if(bad_p).cast("int").alias("n_bad_price"),
        F.count_if(bad_o).cast("int").alias("n_bad_ohlc"),
    )
