"""Candles from a live trade stream.

Two ways to keep a candle table from arriving trades:

* :func:`start_closed_candles` is a watermarked event-time aggregation: a
  minute is closed once the watermark (15 minutes behind the largest trade
  time seen) passes its end, emitted once, and trades for closed minutes are
  dropped and counted by Spark's state operators.
* :func:`start_candle_upserts` accepts trades however late they are.  Each
  micro-batch adds the trades whose id was not stored by an earlier batch to a
  trade store partitioned by hour, then recomputes the candles of the hours it
  touched and overwrites just those partitions.  A batch that is repeated after
  a failure replaces its own rows, and the stream's checkpoint records which
  input was processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.columns import is_positive_finite
from candlewick.operators.trades import CANDLE_COLUMNS, bucket_start, candle_aggregates, clean_symbol, first_copies, money
from candlewick.sources.tables import overwrite_partitions, read_if_there
from candlewick.streaming.hours import add_rows, hour_of, read_files, start_with_state, touched_hours, trigger

TICK_SCHEMA = "trade_id long, symbol string, venue string, ts timestamp, price double, size double, side string, ingested_at timestamp"
TRADE_COLUMNS = ["trade_id", "symbol", "ts", "price", "size", "ingested_at"]


def read_trades(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Trade files as a stream with a fixed schema."""
    return read_files(spark, path, TICK_SCHEMA, files_per_batch)


def closed_candles(trades: DataFrame, minutes: int = 1, late_minutes: int = 15) -> DataFrame:
    """Watermarked candles of a trade stream; each window is emitted once, when it closes.

    The watermark runs on the end of each trade's window, so a trade is only
    too late when its whole window has closed, also for the step that drops
    re-sent copies.  Ends lie up to one window after the trades, hence the
    longer delay.
    """
    ends = F.timestamp_micros(F.unix_micros(bucket_start("ts", minutes)) + minutes * 60_000_000)
    t = trades.select("trade_id", clean_symbol().alias("symbol"), "ts", "price", "size", ends.alias("ends"))
    t = t.withWatermark("ends", f"{late_minutes + minutes} minutes").dropDuplicatesWithinWatermark(["trade_id"])
    g = t.where(is_positive_finite("price")).groupBy("symbol", "ends").agg(*candle_aggregates())
    return g.withColumns(
        {
            "bucket": F.timestamp_micros(F.unix_micros("ends") - minutes * 60_000_000),
            "amount": money("_amount"),
        }
    ).select(*CANDLE_COLUMNS)


def start_closed_candles(trades: DataFrame, out_path: str, checkpoint: str, minutes: int = 1, available_now: bool = True) -> StreamingQuery:
    w = closed_candles(trades, minutes).writeStream.outputMode("append").format("parquet")
    return start_with_state(trigger(w.option("path", out_path).option("checkpointLocation", checkpoint), available_now), trades.sparkSession)


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the query's state operators dropped as later than the watermark."""
    return sum(op.numRowsDroppedByWatermark or 0 for p in query.recentProgress for op in p.stateOperators)


def upsert_batch(batch: DataFrame, batch_id: int, trades_path: str, candles_path: str) -> None:
    """Merge one micro-batch of trades into the trade store and the candle table.

    A trade counts once, whatever time its copies bear: ids stored by earlier
    batches are left out by a join that reads only the store's ids.  Only the
    hours the batch touches are recomputed and rewritten, so a trade two days
    late costs one hour of work, not the whole table.
    """
    spark = batch.sparkSession
    hours = touched_hours(batch, "ts")
    if not hours:
        return
    new = first_copies(batch.select(*TRADE_COLUMNS)).withColumn("hour", hour_of("ts"))
    if (stored := read_if_there(spark, trades_path)) is not None:
        new = new.join(stored.where(F.col("batch") != batch_id).select("trade_id"), "trade_id", "left_anti")
    add_rows(new, trades_path, batch_id)
    if (stored := read_if_there(spark, trades_path)) is None:
        return
    priced = stored.where(F.col("hour").isin(hours) & is_positive_finite("price")).select(
        clean_symbol().alias("symbol"), bucket_start("ts", 1).alias("bucket"), "ts", "trade_id", "price", "size", "hour"
    )
    candles = priced.groupBy("hour", "symbol", "bucket").agg(*candle_aggregates())
    candles = candles.withColumn("amount", money("_amount")).select("hour", *CANDLE_COLUMNS)
    overwrite_partitions(candles, candles_path, "hour")


def start_candle_upserts(trades: DataFrame, trades_path: str, candles_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = trades.writeStream.foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, trades_path, candles_path))
    return trigger(w.option("checkpointLocation", checkpoint), available_now).start()
