"""Published tables: reruns replace, merges keep one row per key."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.plans import bars, publish, requests


def test_bars_rerun_merges_without_duplicates(spark, small_dir, scratch):
    publish.publish_bars(spark, small_dir, scratch)
    first = spark.read.parquet(f"{scratch}/clean_bars")
    n = first.count()
    publish.publish_bars(spark, small_dir, scratch)
    again = spark.read.parquet(f"{scratch}/clean_bars")
    assert again.count() == n
    assert again.groupBy("series_id", "ts").count().where("count > 1").count() == 0
    q = spark.read.parquet(f"{scratch}/bar_quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0


def test_requests_rerun_replaces(spark, small_dir, scratch):
    publish.publish_requests(spark, small_dir, scratch)
    counts = {t: spark.read.parquet(f"{scratch}/{t}").count() for t in ("requests", "request_candles", "forecasts")}
    publish.publish_requests(spark, small_dir, scratch)
    assert {t: spark.read.parquet(f"{scratch}/{t}").count() for t in counts} == counts


def test_model_and_logs_publish(spark, small_dir, scratch):
    publish.publish_token_model(spark, small_dir, scratch)
    kinds = {r.kind for r in spark.read.parquet(f"{scratch}/token_model").select("kind").distinct().collect()}
    assert kinds == {"transition", "fine", "prior"}
    publish.publish_request_log(spark, small_dir, scratch)
    publish.publish_audit(spark, small_dir, scratch)
    review = spark.read.parquet(f"{scratch}/unauthorized_review")
    assert review.where(F.col("outcome") != "unauthorized").count() == 0


def test_json_documents(spark, small_dir):
    import json

    from candlewick.operators import requests as R
    from candlewick.plans import requests as plans
    from candlewick.sources.tables import read_table

    resp = R.response_json(plans.forecast_responses(spark, small_dir)).collect()
    for r in resp:
        d = json.loads(r.json)
        assert set(d) == {"series_id", "prediction", "model_version"} | ({"tokenizer_version"} if "tokenizer_version" in d else set())
        assert d["prediction"] and set(d["prediction"][0]) == {"timestamp", "open", "high", "low", "close", "volume", "amount"}
    errs = R.error_json(plans.request_errors(spark, small_dir), read_table(spark, small_dir, "payloads")).collect()
    for r in errs:
        d = json.loads(r.json)
        assert d["error"] in ("validation_error", "invalid_json") and "constraint" in d["details"]


def test_request_key_is_stable(spark):
    from candlewick.functions.columns import request_key

    df = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "given", "b")], "payload_id long, request_id string, body string")
    k1 = [r.k for r in df.select(request_key("request_id", "payload_id", "body").alias("k")).orderBy("payload_id").collect()]
    k2 = [r.k for r in df.repartition(3).select("payload_id", request_key("request_id", "payload_id", "body").alias("k")).orderBy("payload_id").collect()]
    assert k1 == k2 and k1[2] == "given" and k1[0] != k1[1] and k1[0].startswith("req-")


def test_answers_are_written_once_per_payload(spark, mid_dir, scratch):
    publish.publish_answers(spark, mid_dir, scratch)
    answers = requests.answer_payloads(spark, mid_dir).cache()
    errors = spark.read.parquet(f"{scratch}/errors")
    assert errors.count() == errors.select("payload_id").distinct().count() == answers.where("status_code <> 200").count()
    assert errors.where(F.get_json_object("json", "$.request_id") != F.col("request_id")).count() == 0
    assert errors.where(F.get_json_object("json", "$.error").isNull()).count() == 0
    assert spark.read.parquet(f"{scratch}/responses").count() == answers.agg(F.sum("n_series")).first()[0]


def test_made_requests_are_lines_of_text(spark, small_dir, scratch):
    publish.publish_forecast_requests(spark, small_dir, scratch)
    lines = spark.read.text(f"{scratch}/forecast_requests")
    assert lines.count() == bars.build_forecast_requests(spark, small_dir).count()
