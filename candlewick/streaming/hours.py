"""Tables that streams keep by hour of the event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.columns import MICROS
from candlewick.sources.tables import overwrite_partitions

HOUR = 3600 * MICROS


def hour_of(ts: str) -> F.Column:
    """Hours since the epoch; -1 for rows without a time."""
    return F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR)).cast("long"), F.lit(-1))


def touched_hours(batch: DataFrame, ts: str) -> list[int]:
    return sorted(r.hour for r in batch.select(hour_of(ts).alias("hour")).distinct().collect())


def add_rows(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch to a table by (hour, batch); repeating the batch replaces its own rows."""
    rows.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    tagged = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    tagged.write.mode("overwrite").partitionBy("hour", "batch").parquet(path)


def replace_hours(rows: DataFrame, path: str, hours: list[int]) -> None:
    """Replace the rows of some hours in a table by ``hour``, also of those that have none any more.

    A partition is only overwritten when something is written to it, so every
    hour gets a row that marks it as done; :func:`read_hours` leaves it out.
    """
    done = rows.sparkSession.createDataFrame([(h,) for h in hours], "hour long").withColumn("kept", F.lit(False))
    overwrite_partitions(rows.withColumn("kept", F.lit(True)).unionByName(done, allowMissingColumns=True), path, "hour")


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("kept").drop("kept")


def read_files(spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Files of a folder as a stream; all that are new, or so many, in each micro-batch."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def trigger(writer, available_now: bool):
    """Everything there is now and then stop, or a batch a minute."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_with_state(writer, spark: SparkSession) -> StreamingQuery:
    """Start a stream that keeps state, with no more state partitions than the cluster has cores.

    Each stateful step opens, writes and commits a store for every partition in
    every micro-batch, however few rows it holds, so partitions that cannot run
    side by side only cost time.  A checkpoint keeps the number it began with.
    """
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(partitions, before)
