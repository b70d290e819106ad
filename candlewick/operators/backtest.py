"""Backtest of the drift model from every candle of every series.

Each candle is an origin: the model sees the newest 512 candles up to it and
nothing later.  All it needs of them is the first close, so a row looks back a
fixed number of rows instead of gathering its context.  Each candle is then
compared with the forecasts that the origins of the last ``steps`` intervals
made for its time.

Series are cut into blocks with copies of the rows that the next block looks
back to, so a long series is spread over many tasks, and no forecast is
shuffled before its error is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS
from candlewick.operators.forecast import DEFAULT_CONTEXT, series_interval

#: Candles in a block.
BLOCK = 4096


def _with_next_block(rows: DataFrame, place: str, edge: int, block: int) -> DataFrame:
    """Adds ``_block`` and ``_own``: each row in its own block of ``place``, the last ``edge`` places also in the next."""
    own = F.floor(F.col(place) / F.lit(block)).cast("bigint")
    blocks = F.sequence(own, F.floor((F.col(place) + F.lit(edge)) / F.lit(block)).cast("bigint"))
    return rows.select("*", own.alias("_own"), F.explode(blocks).alias("_block")).withColumn("_own", F.col("_own") == F.col("_block"))


def origins(clean: DataFrame, context: int = DEFAULT_CONTEXT, block: int = BLOCK) -> DataFrame:
    """Every candle with ``slope``, the mean close step of the newest ``context`` candles up to it.

    Adds ``step_us``, the series interval in microseconds, and ``k``, the
    number of the interval the candle lies in.  Series without a known interval are left out.
    """
    rows = clean.select("series_id", F.unix_micros("ts").alias("u"), "close", (series_interval().cast("bigint") * F.lit(MICROS)).alias("step_us"))
    rows = rows.where(F.col("step_us").isNotNull()).withColumn("k", F.floor(F.col("u") / F.col("step_us")).cast("bigint"))
    # A candle's position in its series: candles of earlier blocks of time, and those before it in its own.
    rows = rows.withColumn("_time", F.floor(F.col("k") / F.lit(block)).cast("bigint"))
    counts = rows.groupBy("series_id", "_time").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("series_id").orderBy("_time").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("series_id", "_time", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("series_id", "_time").orderBy("u")
    rows = rows.withColumn("_nth", F.row_number().over(own)).join(before, ["series_id", "_time"])
    rows = rows.withColumn("_position", F.col("_before") + F.col("_nth") - 1).drop("_before", "_nth", "_time")
    newest = Window.partitionBy("series_id", "_block").orderBy("_position").rowsBetween(1 - context, Window.currentRow)
    rows = _with_next_block(rows, "_position", context - 1, block).withColumn("_first", F.first("close").over(newest)).where("_own")
    seen = F.least(F.col("_position"), F.lit(context - 1))
    slope = F.when(seen > 0, (F.col("close") - F.col("_first")) / seen).otherwise(F.lit(0.0))
    return rows.select("series_id", "u", "k", "step_us", "close", slope.alias("slope"))


def backtest_drift(clean: DataFrame, steps: int = 24, context: int = DEFAULT_CONTEXT, block: int = BLOCK) -> DataFrame:
    """Mean relative error of the close per series and step, for the drift model and for repeating the last close.

    A point counts when the series has a candle at exactly its time.
    """
    rows = _with_next_block(origins(clean, context, block), "k", steps, block)
    earlier = Window.partitionBy("series_id", "_block").orderBy("k").rangeBetween(-steps, -1)
    made = F.collect_list(F.struct("u", "close", "slope")).over(earlier)
    seen = rows.withColumn("_made", made).where("_own").select("series_id", "u", "step_us", "close", F.explode("_made").alias("o"))
    ahead = (F.col("u") - F.col("o.u")) / F.col("step_us")
    points = seen.withColumn("step", ahead.cast("int")).where((F.col("step") == ahead) & F.col("step").between(1, steps))
    drift = F.abs(F.col("o.close") + F.col("step") * F.col("o.slope") - F.col("close")) / F.col("close")
    naive = F.abs(F.col("o.close") - F.col("close")) / F.col("close")
    return points.groupBy("series_id", "step").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg(drift).alias("drift_error"), F.avg(naive).alias("naive_error")
    )
