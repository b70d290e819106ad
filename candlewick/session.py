"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Source rows behind one partition of a small table.
ROWS_PER_PART = 4096
#: So many times more shuffle partitions than a table needs are worth merging.
TOO_MANY = 4


def use_utc(spark: SparkSession) -> None:
    """All tables hold UTC instants; flooring to hours and days must happen in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write under it.  It must be
    on storage every executor can reach, so it is read from the session and
    never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        # One process holds driver and executors, so a folder of this machine is shared.
        path = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store prefix) before running this job"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    For tables that several branches of one job read, or that cost too much
    to compute twice: the written copy cuts the lineage, so a lost executor
    never recomputes the steps behind it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fewer_parts(df: DataFrame, rows: int) -> DataFrame:
    """``df``, made from ``rows`` source rows, in few partitions if shuffles spread it thinly.

    A written partition is a file, and every file costs an executor the same
    however small it is: on local storage, three processes started to set
    permissions.  The steps behind ``df`` keep their partitions; only the
    finished rows move.  A large table stays as it is.
    """
    parts = 1 + rows // ROWS_PER_PART
    shuffled = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts) if TOO_MANY * parts <= shuffled else df


def portable_udfs() -> None:
    """Send this package's Python functions to executors by value.

    The pandas stages (token rollout, user models) run functions of this
    package on the executors.  Registering the package with Spark's pickler
    ships their code with each task, so executors need only pyspark, pandas
    and numpy, not an installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["candlewick"])


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker process.

    Functions shipped by value get fresh globals with every task; a cache
    that should survive from task to task in one worker is kept on ``sys``.
    """
    import sys

    caches = sys.__dict__.setdefault("_candlewick_caches", {})
    return caches.setdefault(name, {})
