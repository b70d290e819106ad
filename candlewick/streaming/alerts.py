"""The alert rules over arriving metric samples.

Each micro-batch stores its samples by hour and evaluates all rules again for
the hours they can change, however late they arrive.  What is kept between
batches is the table of grid times at which a rule holds; pending and firing
states follow from it, so a late sample can also move the start of an alert.
A batch that is repeated after a failure overwrites the same hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.plans import alerting
from candlewick.streaming.hours import add_rows, hour_of, read_hours, replace_hours, touched_hours, trigger

SAMPLE_SCHEMA = "name string, labels map<string,string>, ts timestamp, value double"


def alert_batch(batch: DataFrame, batch_id: int, samples_path: str, holding_path: str) -> None:
    """Store a batch of samples and evaluate the rules for its hours and the one after each.

    A rule looks back ten minutes at most, so an hour needs the one before it.
    """
    hours = touched_hours(batch, "ts")
    if not hours:
        return
    add_rows(batch.withColumn("hour", hour_of("ts")), samples_path, batch_id)
    changed = sorted({h + k for h in hours for k in (0, 1)})
    around = sorted({h + k for h in changed for k in (-1, 0)})
    samples = batch.sparkSession.read.parquet(samples_path).where(F.col("hour").isin(around)).drop("hour", "batch")
    held = alerting.holding(alerting.MetricFrames.build(samples)).withColumn("hour", hour_of("ts"))
    replace_hours(held.where(F.col("hour").isin(changed)), holding_path, changed)


def start_alerts(samples: DataFrame, samples_path: str, holding_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = samples.writeStream.foreachBatch(lambda df, batch_id: alert_batch(df, batch_id, samples_path, holding_path))
    return trigger(w.option("checkpointLocation", checkpoint), available_now).start()


def alert_states(spark: SparkSession, holding_path: str) -> DataFrame:
    """Pending and firing states of everything received so far."""
    return alerting.states(read_hours(spark, holding_path).drop("hour"))
