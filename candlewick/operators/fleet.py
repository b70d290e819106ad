"""Health snapshots and benchmark runs of the forecast service fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARN_PERCENT = 90.0


def _level(pct: str) -> F.Column:
    return F.when(F.col(pct).isNull(), F.lit(None).cast("string")).when(F.col(pct) >= WARN_PERCENT, "warning").otherwise("ok")


def health_status(snapshots: DataFrame) -> DataFrame:
    """Grade each snapshot.

    Memory or disk at 90% or more is a warning, but the overall status follows
    model readiness alone: ``healthy`` when the model is loaded, otherwise
    ``degraded``.
    """
    return snapshots.select(
        "instance",
        "ts",
        F.when(F.col("model_loaded") == F.lit(True), "healthy").otherwise("degraded").alias("status"),
        _level("memory_percent").alias("memory_status"),
        _level("disk_percent").alias("disk_status"),
        F.round(F.col("memory_total_bytes") / F.lit(1024.0**2), 2).alias("memory_total_mb"),
        F.round(F.col("disk_free_bytes") / F.lit(1024.0**3), 2).alias("disk_free_gb"),
    )


RUN_SHAPE = ["cohort", "input_length", "pred_length", "sample_count"]


def run_summary(runs: DataFrame) -> DataFrame:
    """Per cohort and run shape: successes, failures and timing of the successes."""
    ok = (F.col("status") == "success") & F.col("elapsed_time").isNotNull()
    t = F.when(ok, F.col("elapsed_time"))
    return runs.groupBy(*RUN_SHAPE).agg(
        F.count_if(ok).alias("n_ok"),
        F.count_if(~ok).alias("n_failed"),
        F.avg(t).alias("mean_s"),
        F.min(t).alias("min_s"),
        F.max(t).alias("max_s"),
        F.avg(F.try_divide(t, F.col("pred_length"))).alias("mean_time_per_point"),
        F.avg(F.try_divide(F.when(ok, F.col("pred_length")), t)).alias("mean_throughput"),
    )


def compare_runs(summary: DataFrame, baseline: str = "cpu-direct") -> DataFrame:
    """Speed-up and overhead of each cohort against ``baseline`` at the same run shape.

    The baseline side has one row per run shape, a set bounded by the
    distinct shapes, so it is joined on the shape columns.
    """
    shape = RUN_SHAPE[1:]
    base = summary.where((F.col("cohort") == baseline) & F.col("mean_s").isNotNull()).select(*shape, F.col("mean_s").alias("base_s"))
    other = summary.where((F.col("cohort") != baseline) & F.col("mean_s").isNotNull()).select("cohort", *shape, "mean_s")
    j = other.join(base, shape)
    return j.select(
        "cohort",
        *shape,
        "base_s",
        "mean_s",
        F.try_divide(F.col("base_s"), F.col("mean_s")).alias("speedup"),
        (F.try_divide(F.col("mean_s") - F.col("base_s"), F.col("base_s")) * 100).alias("overhead_pct"),
    )
