"""Forecast requests: long forms, parameters and drift forecasts per request item.

An item carries its candles and future times as arrays, so the drift model
is evaluated inside the row: the context is the array's last 512 candles, the
slope and the means are array aggregates, and the points are one explode of
the future times.  No step here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS
from candlewick.operators.forecast import DEFAULT_CONTEXT, DRIFT_MODEL, series_interval
from candlewick.sources import payloads as P

CANDLE_FIELDS = ["open", "high", "low", "close", "volume", "amount"]
#: Newest candles of a series that a request made from it holds.
SENT_CANDLES = 400


def with_status(items: DataFrame) -> DataFrame:
    first = P.first_violation(F.col("violations"))
    return items.withColumn("first_error", first.getField("error")).withColumn(
        "status", F.when(F.size("violations") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    )


def accepted(items: DataFrame) -> DataFrame:
    return items.where(F.col("problem").isNull() & (F.size("violations") == 0))


def ingest_summary(items: DataFrame) -> DataFrame:
    """One row per item (or per payload without items) with its status and first error."""
    return with_status(items).select(
        "payload_id",
        "item",
        "series_id",
        "status",
        "first_error",
        F.when(F.col("has_candles") & ~F.col("candles_not_list"), F.size("candles")).cast("int").alias("n_candles"),
        F.when(F.col("has_horizon") & ~F.col("pts_not_list"), F.size("pts")).cast("int").alias("n_horizon"),
    )


def request_errors(items: DataFrame) -> DataFrame:
    """The structured error the service returns for each rejected item or bad payload."""
    rejected = items.where(F.size("violations") > 0).select("payload_id", "item", P.first_violation(F.col("violations")).alias("v"))
    msg = F.concat(
        F.lit("request item violates "),
        F.col("v.error"),
        F.lit(" at "),
        F.col("v.field"),
        F.when(F.col("v.index").isNotNull(), F.concat(F.lit("["), F.col("v.index").cast("string"), F.lit("]"))).otherwise(F.lit("")),
    )
    return rejected.select(
        "payload_id",
        "item",
        F.when(F.col("v.error") == "malformed_json", F.lit("invalid_json")).otherwise(F.lit("validation_error")).alias("error"),
        F.col("v.field").alias("field"),
        F.col("v.index").alias("index"),
        F.col("v.error").alias("constraint"),
        msg.alias("message"),
    )


def _passes(items: DataFrame, rules: list[str]) -> DataFrame:
    return items.where(~F.exists("violations", lambda v: v.getField("error").isin(rules)))


def request_candles(items: DataFrame) -> DataFrame:
    """Input candles in long form, paired by position with their timestamps.

    For items whose lists are present, typed and of equal length; missing
    volume and amount become 0, everything else is kept as sent.
    """
    ok = _passes(items.where(F.col("is_object")), ["missing_field", "wrong_type", "length_mismatch"])
    rows = ok.select("payload_id", "item", F.posexplode(F.arrays_zip(F.col("candles").alias("c"), F.col("ts").alias("t"))).alias("pos", "z"))
    return rows.select(
        "payload_id",
        "item",
        F.col("pos").cast("int").alias("pos"),
        F.col("z.t").alias("ts"),
        *[F.col(f"z.c.{f}").alias(f) for f in ["open", "high", "low", "close"]],
        *[F.coalesce(F.col(f"z.c.{f}"), F.lit(0.0)).alias(f) for f in ["volume", "amount"]],
    )


def request_horizon(items: DataFrame) -> DataFrame:
    """Requested future timestamps as numbered rows, unparseable ones as null."""
    rows = items.where(F.col("pts").isNotNull()).select("payload_id", "item", F.posexplode("pts").alias("i", "ts"))
    return rows.select("payload_id", "item", (F.col("i") + 1).cast("int").alias("step"), "ts")


def calendar_features(candles: DataFrame, horizon: DataFrame) -> DataFrame:
    past = candles.select("payload_id", "item", F.lit("past").alias("kind"), F.col("pos").alias("index"), "ts")
    future = horizon.select("payload_id", "item", F.lit("future").alias("kind"), F.col("step").alias("index"), "ts")
    rows = past.unionByName(future).where(F.col("ts").isNotNull())
    return rows.select(
        "payload_id",
        "item",
        "kind",
        "index",
        F.minute("ts").alias("minute"),
        F.hour("ts").alias("hour"),
        ((F.dayofweek("ts") + 5) % 7).alias("weekday"),
        F.dayofmonth("ts").alias("day"),
        F.month("ts").alias("month"),
    )


def drift_state(items: DataFrame, context: int = DEFAULT_CONTEXT) -> DataFrame:
    """Last candle, slope and channel means of each item's newest ``context`` candles."""
    c = F.col("candles")
    n_all = F.size(c)
    ctx = F.slice(c, F.greatest(n_all - F.lit(context - 1), F.lit(1)), F.lit(context))
    n = F.size(F.col("ctx"))
    first_close = F.get(F.col("ctx"), 0).getField("close")
    last = F.try_element_at(F.col("ctx"), F.lit(-1))

    def mean(f: str) -> Column:
        total = F.aggregate(F.col("ctx"), F.lit(0.0), lambda acc, x: acc + F.coalesce(x.getField(f), F.lit(0.0)))
        return total / n

    out = items.withColumn("ctx", ctx)
    return out.select(
        "payload_id",
        "item",
        "series_id",
        "pts",
        F.try_element_at("ts", F.lit(-1)).alias("last_ts"),
        n.alias("n"),
        last.alias("last"),
        F.when(n > 1, (last.getField("close") - first_close) / (n - 1)).otherwise(F.lit(0.0)).alias("slope"),
        mean("volume").alias("mean_volume"),
        mean("amount").alias("mean_amount"),
    )


def drift_points(state: DataFrame) -> DataFrame:
    """One drift forecast row per requested future timestamp."""
    rows = state.select("*", F.posexplode("pts").alias("i", "ts"))
    step = (F.col("i") + 1).cast("int")
    move = step * F.col("slope")
    return rows.select(
        "payload_id",
        "item",
        "series_id",
        step.alias("step"),
        "ts",
        *[(F.col(f"last.{f}") + move).alias(f) for f in ["open", "high", "low", "close"]],
        F.col("mean_volume").alias("volume"),
        F.col("mean_amount").alias("amount"),
    )


def drift_responses(state: DataFrame, model_version: str = DRIFT_MODEL, tokenizer_version: str | None = None) -> DataFrame:
    """One response per item: the points in step order with version stamps, built inside the row."""

    def point(t: Column, i: Column) -> Column:
        move = (i + 1) * F.col("slope")
        return F.struct(
            t.alias("timestamp"),
            *[(F.col(f"last.{f}") + move).alias(f) for f in ["open", "high", "low", "close"]],
            F.col("mean_volume").alias("volume"),
            F.col("mean_amount").alias("amount"),
        )

    pred = F.transform("pts", point)
    return state.where(F.size("pts") > 0).select(
        "payload_id",
        "item",
        "series_id",
        F.size("pts").cast("int").alias("n_points"),
        pred.alias("prediction"),
        F.lit(model_version).alias("model_version"),
        F.lit(tokenizer_version).cast("string").alias("tokenizer_version"),
    )


def response_json(responses: DataFrame) -> DataFrame:
    """Each response as the JSON document the service returns."""
    doc = F.struct("series_id", "prediction", "model_version", "tokenizer_version")
    return responses.select("payload_id", "item", F.to_json(doc, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}).alias("json"))


def error_json(errors: DataFrame, received: DataFrame) -> DataFrame:
    """Each error record as the service's JSON error body, with the request id and time."""
    j = errors.join(received.select("payload_id", "request_id", "received_at"), "payload_id")
    details = F.struct(F.col("field"), F.col("index"), F.lit(None).cast("string").alias("value"), F.col("constraint"))
    doc = F.struct("error", "message", details.alias("details"), "request_id", F.col("received_at").alias("timestamp"))
    return j.select("payload_id", "item", F.to_json(doc).alias("json"))


def refusals(refused: DataFrame, errors: DataFrame) -> DataFrame:
    """One error record per refused payload: why access or the parameters were refused, else its first broken rule.

    ``refused`` has (payload_id, request_id, status_code, received_at, day);
    ``errors`` comes from :func:`request_errors`.
    """
    first = errors.groupBy("payload_id").agg(F.min_by(F.struct("error", "message", "field", "constraint"), "item").alias("e"))
    code = F.col("status_code")
    reason = {403: ("forbidden", "client is not on the allowlist"), 500: ("internal_error", "items of a batch must share all parameters")}
    error, message = F.col("e.error"), F.col("e.message")
    for status, (name, text) in reason.items():
        error, message = F.when(code == status, name).otherwise(error), F.when(code == status, text).otherwise(message)
    broken = F.when(code == 422, F.struct("e.field", "e.constraint"))
    doc = F.struct(error.alias("error"), message.alias("message"), broken.alias("details"), "request_id", F.col("received_at").alias("timestamp"))
    return refused.join(first, "payload_id", "left").select("payload_id", "request_id", "status_code", F.to_json(doc).alias("json"), "day")


def _iso(ts: Column) -> Column:
    """A time as ISO 8601 text in UTC, down to the microsecond."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def request_bodies(context: DataFrame, steps: int = P.DEFAULT_PARAMS["pred_len"]) -> DataFrame:
    """One forecast request per series, as the JSON text of a single-series body.

    ``context`` has the candles to send, a bounded number per series.  Doubles
    are written with as many digits as it takes to read back the same number.
    The future times follow the last candle at the series' own interval;
    series without a known one are left out.
    """
    candle = F.struct("ts", F.struct(*CANDLE_FIELDS).alias("candle"))
    series = context.groupBy("series_id").agg(F.sort_array(F.collect_list(candle)).alias("rows"))
    series = series.withColumn("step_us", series_interval().cast("bigint") * F.lit(MICROS)).where(F.col("step_us").isNotNull())
    times = F.col("rows.ts")
    last = F.element_at(times, -1)
    later = F.transform(F.sequence(F.lit(1), F.lit(steps)), lambda k: _iso(F.timestamp_micros(F.unix_micros(last) + k * F.col("step_us"))))
    overrides = F.struct(*[F.lit(steps if name == "pred_len" else P.DEFAULT_PARAMS[name]).alias(name) for name in P.PARAM_ORDER])
    body = F.struct(
        "series_id",
        F.col("rows.candle").alias("candles"),
        F.transform(times, _iso).alias("timestamps"),
        later.alias("prediction_timestamps"),
        overrides.alias("overrides"),
    )
    return series.select(
        "series_id", F.size("rows").alias("n_candles"), F.get(times, F.lit(0)).alias("first_ts"), last.alias("last_ts"), F.to_json(body).alias("body")
    )
