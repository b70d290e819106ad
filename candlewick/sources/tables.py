"""Parquet table access.

Every job reads its inputs through :func:`read_table` so that column pruning and
filter pushdown reach the Parquet scan: callers select only what they use and
Catalyst pushes the projection into ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from candlewick.session import stage_table


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other error is raised: taking a storage fault for a missing table
    would replace its rows or store them twice.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace just the partitions present in ``df``; others stay as they are."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.write.mode("overwrite").partitionBy(partition).parquet(path)


def merge_by_key(new: DataFrame, path: str, keys: list[str], partition: str) -> None:
    """Upsert ``new`` into the Parquet table at ``path`` by ``keys``.

    Only the partitions that ``new`` touches are read, merged (new rows win,
    other rows stay) and rewritten.  The merged rows are checkpointed to the
    shared checkpoint folder first, so the rewrite does not read the files it
    replaces and a lost executor does not redo the merge from the old files.
    Running the same input twice leaves the table unchanged.
    """
    spark = new.sparkSession
    old = read_if_there(spark, path)
    if old is None:
        overwrite_partitions(new, path, partition)
        return
    touched = new.select(partition).distinct()
    kept = old.join(touched, partition, "left_semi").join(new.select(*keys), keys, "left_anti")
    merged = stage_table(kept.unionByName(new.select(*old.columns)), "merge")
    overwrite_partitions(merged, path, partition)
