"""Jobs that write their results: clean tables, quarantines, side tables and model tables.

Each takes the folder of input tables and an output root, and writes
Parquet tables under it.  Re-running a job over the same input replaces its
own rows and never duplicates them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import request_key
from candlewick.operators import candles
from candlewick.operators import requests as R
from candlewick.plans import bars as bar_plans
from candlewick.plans import logs as log_plans
from candlewick.plans import requests as request_plans
from candlewick.plans import service
from candlewick.session import stage_table, use_utc
from candlewick.sources import payloads as P
from candlewick.sources.tables import merge_by_key, overwrite_partitions, read_table


def _day(ts: str = "ts") -> F.Column:
    return F.date_format(F.col(ts), "yyyy-MM-dd")


def publish_bars(spark: SparkSession, table_dir: str, out_root: str) -> None:
    """Clean candles merged into ``clean_bars`` by (series_id, ts); rejected rows into ``bar_quarantine``."""
    use_utc(spark)
    validated = candles.validate_bars(read_table(spark, table_dir, "bars").select(*candles.BAR_COLUMNS)).withColumn("day", _day())
    clean = candles.accepted_bars(validated).withColumn("day", _day())
    merge_by_key(clean, f"{out_root}/clean_bars", ["series_id", "ts"], "day")
    overwrite_partitions(candles.quarantine(validated), f"{out_root}/bar_quarantine", "day")


def publish_bar_forecasts(spark: SparkSession, table_dir: str, out_root: str, steps: int = 24) -> None:
    """Drift forecasts of every clean series, keyed by series and step, with model and tokenizer names."""
    f = bar_plans.forecast_bars_drift(spark, table_dir, steps).withColumn("tokenizer_version", F.lit(None).cast("string"))
    f.write.mode("overwrite").parquet(f"{out_root}/bar_forecasts")


def publish_token_model(spark: SparkSession, table_dir: str, out_root: str) -> None:
    """The fitted token counts as a model table for later forecasts."""
    bar_plans.fit_token_model(spark, table_dir).write.mode("overwrite").partitionBy("kind").parquet(f"{out_root}/token_model")


def publish_requests(spark: SparkSession, table_dir: str, out_root: str) -> None:
    """Accepted requests with parameters, their candles and horizon in long form, violations,
    quarantined bodies and drift answers; partitioned by the day the payload arrived."""
    payloads = request_plans._payloads(spark, table_dir)
    classified, items = P.validated_items(payloads)
    day = payloads.select("payload_id", _day("received_at").alias("day"), request_key("request_id", "payload_id", "body").alias("request_id"))
    items = stage_table(items.join(day, "payload_id"), "validated-items")
    acc = P.with_params(R.accepted(items))
    outputs = {
        "requests": acc.select("payload_id", "item", "day", "request_id", "series_id", *P.PARAM_ORDER),
        "request_candles": R.request_candles(items).join(day.drop("request_id"), "payload_id"),
        "request_horizon": R.request_horizon(items).join(day.drop("request_id"), "payload_id"),
        "violations": P.violations(items).join(day, "payload_id"),
        "quarantine": P.quarantine(classified).join(payloads.select("payload_id", "body", _day("received_at").alias("day")), "payload_id"),
        "forecasts": R.drift_points(R.drift_state(acc.drop("request_id"))).join(day, "payload_id"),
    }
    for name, df in outputs.items():
        overwrite_partitions(df, f"{out_root}/{name}", "day")


def publish_answers(spark: SparkSession, table_dir: str, out_root: str) -> None:
    """The responses of answered payloads and one error record, with its request id, per refused one, as JSON by day."""
    answers, items = request_plans.answered_payloads(spark, table_dir)
    received = read_table(spark, table_dir, "payloads").select("payload_id", "received_at", _day("received_at").alias("day"))
    answers = stage_table(answers.join(received, "payload_id"), "answers")
    good = answers.where(F.col("status_code") == 200).select("payload_id", "request_id", "day")
    responses = R.response_json(R.drift_responses(R.drift_state(items.join(good.select("payload_id"), "payload_id", "left_semi"))))
    overwrite_partitions(responses.join(good, "payload_id"), f"{out_root}/responses", "day")
    refused = answers.where(F.col("status_code") != 200)
    overwrite_partitions(R.refusals(refused, R.request_errors(items)), f"{out_root}/errors", "day")


def publish_forecast_requests(spark: SparkSession, table_dir: str, out_root: str) -> None:
    """Every clean series as a forecast request, one JSON body per line of text."""
    bar_plans.build_forecast_requests(spark, table_dir).select("body").write.mode("overwrite").text(f"{out_root}/forecast_requests")


def publish_request_load(spark: SparkSession, table_dir: str, out_root: str) -> None:
    """Every timed request with the number of requests in flight beside it, by day."""
    overwrite_partitions(service.requests_with_load(spark, table_dir).withColumn("day", _day()), f"{out_root}/request_load", "day")


def publish_request_log(spark: SparkSession, table_dir: str, out_root: str) -> None:
    """The request log by day, and the lines that are not JSON objects in a side table."""
    overwrite_partitions(log_plans.build_request_log(spark, table_dir).withColumn("day", _day()), f"{out_root}/request_log", "day")
    bad = log_plans.unparsed_lines(spark, table_dir).withColumn("day", _day("collected_at"))
    overwrite_partitions(bad, f"{out_root}/unparsed_lines", "day")


def publish_audit(spark: SparkSession, table_dir: str, out_root: str, environment: str = "prod") -> None:
    """The access audit by day, and its unauthorized requests in a review table."""
    audit = log_plans.audit_access(spark, table_dir, environment).withColumn("day", _day())
    audit = stage_table(audit, "audit")
    overwrite_partitions(audit, f"{out_root}/access_audit", "day")
    overwrite_partitions(audit.where(F.col("outcome") == "unauthorized"), f"{out_root}/unauthorized_review", "day")


__all__ = [
    "publish_answers",
    "publish_audit",
    "publish_bar_forecasts",
    "publish_bars",
    "publish_forecast_requests",
    "publish_request_load",
    "publish_request_log",
    "publish_requests",
    "publish_token_model",
]
