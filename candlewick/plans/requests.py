"""Jobs over raw forecast request payloads: ingest, validation and drift answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import is_positive_finite, request_key
from candlewick.operators import access, trades
from candlewick.operators import requests as R
from candlewick.operators.asof import latest_before
from candlewick.session import stage_table, use_utc
from candlewick.sources import payloads as P
from candlewick.sources.tables import read_table

PAYLOAD_COLUMNS = ["payload_id", "received_at", "path", "request_id", "container", "client_ip", "body"]


def _payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw payloads in at least as many tasks as there are cores.

    Bodies reach a megabyte and parsing them dominates these jobs, so the rows
    of a table too small to keep all cores busy are dealt anew.  A larger one
    is parsed where it is read.
    """
    use_utc(spark)
    df = read_table(spark, table_dir, "payloads").select(*PAYLOAD_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, "payload_id")


def validated(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Classified payloads and their typed, validated items."""
    return P.validated_items(_payloads(spark, table_dir))


def quarantine_malformed_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bodies that are empty, not JSON, or not a request object, set aside with their size."""
    return P.quarantine(P.classify_bodies(_payloads(spark, table_dir)))


def parse_single_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Single-series bodies typed into the request schema; unknown keys ignored."""
    classified = P.classify_bodies(_payloads(spark, table_dir).where(F.col("path") == P.SINGLE_PATH))
    items = P.typed_items(P.explode_items(classified.where(F.col("problem").isNull())))
    return items.select(
        "payload_id",
        "series_id",
        F.when(~F.col("candles_not_list"), F.size("candles")).cast("int").alias("n_candles"),
        F.when(~F.col("ts_not_list"), F.size("ts")).cast("int").alias("n_timestamps"),
        F.when(~F.col("pts_not_list"), F.size("pts")).cast("int").alias("n_horizon"),
        (F.col("has_overrides") & ~F.col("ov_not_object")).alias("has_overrides"),
        F.get("ts", 0).alias("first_ts"),
        F.try_element_at("ts", F.lit(-1)).alias("last_ts"),
    ).withColumn("n_candles", F.when(F.col("n_candles") >= 0, F.col("n_candles"))).withColumn(
        "n_timestamps", F.when(F.col("n_timestamps") >= 0, F.col("n_timestamps"))
    ).withColumn("n_horizon", F.when(F.col("n_horizon") >= 0, F.col("n_horizon")))


def parse_batch_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """One typed request per batch item, in body order."""
    classified = P.classify_bodies(_payloads(spark, table_dir).where(F.col("path") == P.BATCH_PATH))
    items = P.typed_items(P.explode_items(classified.where(F.col("problem").isNull())))
    size = lambda c: F.when(F.size(c) >= 0, F.size(c)).cast("int")
    return items.select(
        "payload_id",
        F.col("item").cast("int").alias("item"),
        "series_id",
        size("candles").alias("n_candles"),
        size("pts").alias("n_horizon"),
        F.col("batch_size").cast("int").alias("batch_size"),
    )


def validate_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every rule violation of every request item, with the rule's rank and first index."""
    _, items = validated(spark, table_dir)
    return P.violations(items).select("payload_id", F.col("item").cast("int").alias("item"), "error", "rank", "index")


def ingest_forecast_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Status and first error of every request item (or bad payload)."""
    _, items = validated(spark, table_dir)
    out = R.ingest_summary(items)
    return out.select("payload_id", F.col("item").cast("int").alias("item"), "series_id", "status", "first_error", "n_candles", "n_horizon")


def request_errors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Structured error records of rejected items, one per item."""
    _, items = validated(spark, table_dir)
    return R.request_errors(items).withColumn("item", F.col("item").cast("int"))


def resolve_request_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """The id each request is traced by: the one its caller sent, else one derived from its row."""
    use_utc(spark)
    p = read_table(spark, table_dir, "payloads").select("payload_id", "received_at", "request_id")
    sent = F.coalesce(F.col("request_id") != "", F.lit(False)).alias("sent")
    return p.select("payload_id", request_key("request_id", "payload_id", "received_at").alias("request_id"), sent)


def request_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Input candles in long form, paired with their timestamps by position."""
    _, items = validated(spark, table_dir)
    return R.request_candles(items).withColumn("item", F.col("item").cast("int"))


def request_horizon(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requested future timestamps as numbered rows."""
    _, items = validated(spark, table_dir)
    return R.request_horizon(items).withColumn("item", F.col("item").cast("int"))


def calendar_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Minute, hour, weekday, day and month of past and future timestamps of every item."""
    _, items = validated(spark, table_dir)
    out = R.calendar_features(R.request_candles(items), R.request_horizon(items))
    return out.withColumn("item", F.col("item").cast("int"))


def resolve_forecast_params(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five resolved forecast parameters of every accepted item."""
    _, items = validated(spark, table_dir)
    return P.resolved_params(R.accepted(items)).withColumn("item", F.col("item").cast("int"))


def batch_param_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batches whose accepted items do not share all five resolved parameters.

    One aggregate per batch; a batch has a bounded number of items, so the
    distinct-value sets stay small.
    """
    _, items = validated(spark, table_dir)
    params = P.resolved_params(R.accepted(items.where(F.col("path") == P.BATCH_PATH)))
    g = params.groupBy("payload_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_items"),
        *[F.count_distinct(c).cast("int").alias(f"n_{c}") for c in P.PARAM_ORDER],
    )
    field = None
    for c in P.PARAM_ORDER:
        cond = F.col(f"n_{c}") > 1
        field = F.when(cond, F.lit(c)) if field is None else field.when(cond, F.lit(c))
    n_values = None
    for c in P.PARAM_ORDER:
        cond = F.col(f"n_{c}") > 1
        n_values = F.when(cond, F.col(f"n_{c}")) if n_values is None else n_values.when(cond, F.col(f"n_{c}"))
    out = g.select("payload_id", field.alias("field"), n_values.alias("n_values"), "n_items")
    return out.where(F.col("field").isNotNull() & (F.col("n_items") > 1))


def _drift_state(spark: SparkSession, table_dir: str) -> DataFrame:
    _, items = validated(spark, table_dir)
    return R.drift_state(R.accepted(items))


def forecast_requests_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Drift forecast at every requested future timestamp of every accepted item."""
    return R.drift_points(_drift_state(spark, table_dir)).withColumn("item", F.col("item").cast("int"))


def forecast_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """One response per accepted item with its points in step order and version stamps."""
    return R.drift_responses(_drift_state(spark, table_dir)).withColumn("item", F.col("item").cast("int"))


def forecast_preview(spark: SparkSession, table_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` forecast points of each item."""
    state = _drift_state(spark, table_dir)
    pts = R.drift_points(state.withColumn("horizon", F.size("pts")))
    horizon = F.max("step").over(Window.partitionBy("payload_id", "item"))
    rows = pts.withColumn("horizon", horizon)
    head = F.col("step") <= n
    tail = F.col("step") > F.col("horizon") - n
    return rows.where(head | tail).select(
        "payload_id",
        F.col("item").cast("int").alias("item"),
        "step",
        F.when(head, F.lit("head")).otherwise(F.lit("tail")).alias("where"),
        "ts",
        "close",
    )


def attach_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per batch with accepted items: accepted item count, items with results, and whether they pair up."""
    _, items = validated(spark, table_dir)
    acc = stage_table(R.accepted(items.where(F.col("path") == P.BATCH_PATH)), "batch-items")
    points = R.drift_points(R.drift_state(acc))
    per_item = points.groupBy("payload_id", "item").agg(F.count(F.lit(1)).alias("n_points"))
    j = acc.select("payload_id", "item", F.size("pts").alias("horizon")).join(per_item, ["payload_id", "item"], "left")
    g = j.groupBy("payload_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.count("n_points").cast("int").alias("n_results"),
        F.bool_and(F.coalesce(F.col("n_points") == F.col("horizon"), F.lit(False))).alias("_all"),
    )
    return g.select("payload_id", "n_items", "n_results", ((F.col("n_items") == F.col("n_results")) & F.col("_all")).alias("matched"))


def forecast_batch_equivalence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each accepted batch item forecast inside its batch and again as a single request; they must agree."""
    classified, items = P.validated_items(_payloads(spark, table_dir).where(F.col("path") == P.BATCH_PATH))
    accepted = stage_table(R.accepted(items), "batch-items")
    in_batch = R.drift_points(R.drift_state(accepted))
    # Each batch item re-sent as its own single request with the same body;
    # the batch position is kept so that both answers can be paired.
    singles = classified.where(F.col("problem").isNull() & F.col("is_batch")).select(
        "payload_id", "received_at", F.posexplode("items_text").alias("item", "body")
    )
    singles = P.pinned(
        singles.select("payload_id", F.lit(P.SINGLE_PATH).alias("path"), "received_at", "item", "body", F.lit(1).alias("batch_size")),
        m=F.from_json("body", "map<string,string>"),
    ).where(F.col("m").isNotNull()).drop("body")
    alone_items = P.item_violations(P.typed_items(singles))
    alone = R.drift_points(R.drift_state(R.accepted(alone_items)))
    return _equivalence(in_batch, alone.join(accepted.select("payload_id", "item"), ["payload_id", "item"], "left_semi"))


def _equivalence(in_batch: DataFrame, alone: DataFrame) -> DataFrame:
    chans = ["open", "high", "low", "close", "volume", "amount"]
    a = in_batch.select("payload_id", "item", "step", *[F.col(c).alias(f"b_{c}") for c in chans])
    b = alone.select("payload_id", "item", "step", *[F.col(c).alias(f"s_{c}") for c in chans])
    j = a.join(b, ["payload_id", "item", "step"], "full")
    diff = F.greatest(*[F.abs(F.col(f"b_{c}") - F.col(f"s_{c}")) for c in chans])
    missing = F.col("b_open").isNull() != F.col("s_open").isNull()
    d = F.when(missing, F.lit(float("inf"))).otherwise(F.coalesce(diff, F.lit(0.0)))
    return j.groupBy("payload_id", "item").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"), F.max(d).alias("max_abs_diff")
    ).select("payload_id", F.col("item").cast("int").alias("item"), "n_points", "max_abs_diff")


def traceable_ids(payloads: DataFrame) -> DataFrame:
    """An id for each payload without one, by ``payload_id``: the same in every run, and none that a caller sent.

    An id is made from the row's own number.  Callers may have sent such ids
    too; then as many dashes are added as it takes to differ from all of them.
    """
    made = r"^req-(-?\d+)(-*)$"
    sent = payloads.select(F.regexp_extract("request_id", made, 1).alias("_row"), F.length(F.regexp_extract("request_id", made, 2)).alias("dashes"))
    taken = sent.where(F.col("_row") != "").groupBy("_row").agg((F.max("dashes") + 1).alias("dashes"))
    missing = payloads.where(F.col("request_id").isNull()).select("payload_id", F.col("payload_id").cast("string").alias("_row"))
    dashes = F.repeat(F.lit("-"), F.coalesce("dashes", F.lit(0)))
    return missing.join(taken, "_row", "left").select("payload_id", F.concat(F.lit("req-"), "_row", dashes).alias("made_id"))


def answered_payloads(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every payload with its id, client and status code, and the validated items behind them."""
    received = _payloads(spark, table_dir)
    items = stage_table(P.with_params(P.validated_items(received)[1]), "answered-items")
    headers = received.select(
        "payload_id", "request_id", F.col("received_at").alias("ts"), F.col("path").alias("route"), F.col("container").alias("client"),
        F.col("client_ip").alias("client_host"),
    )
    named = access.client_name(headers, read_table(spark, table_dir, "hosts"))
    names, enabled = access.latest_setting(read_table(spark, table_dir, "allowlist"), "prod")
    params = F.struct(*P.PARAM_ORDER)
    found = items.groupBy("payload_id").agg(
        F.bool_or(F.size("violations") > 0).alias("_invalid"),
        (F.min(params) != F.max(params)).alias("_mixed"),
        F.count("item").cast("int").alias("_items"),
        F.sum(F.size("pts")).cast("bigint").alias("_points"),
    )
    status = (
        F.when(access.access_outcome(names, enabled) == "unauthorized", 403)
        .when(F.col("_invalid"), 422)
        .when(F.col("_mixed"), 500)
        .otherwise(200)
    )
    rows = named.join(found, "payload_id").join(traceable_ids(received), "payload_id", "left").withColumn("status_code", status)
    answered = F.col("status_code") == 200
    return rows.select(
        "payload_id",
        F.coalesce("request_id", "made_id").alias("request_id"),
        "client_name",
        "status_code",
        F.when(answered, F.col("_items")).otherwise(0).alias("n_series"),
        F.when(answered, F.col("_points")).otherwise(0).alias("n_points"),
    ), items


def answer_payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    """The answer to every received payload: who asked, the status code and the size of the response."""
    return answered_payloads(spark, table_dir)[0]


def score_request_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Error of every forecast given to a client against the prices traded afterwards, beside repeating the last close.

    The actual price at a forecast time is that of the symbol's last trade
    until then, if it was traded after the input ended.
    """
    ticks = read_table(spark, table_dir, "ticks").select("trade_id", "symbol", "ts", "price", "ingested_at")
    traded = trades.first_copies(ticks).where(is_positive_finite("price"))
    traded = stage_table(traded.select(trades.clean_symbol().alias("symbol"), "ts", "trade_id", "price"), "counted-trades")
    newest = traded.agg(F.max("ts")).first()[0]
    state = _drift_state(spark, table_dir)
    parts = F.split("series_id", ":")
    symbol = F.when(F.size(parts) == 3, trades.clean_symbol(F.get(parts, F.lit(1))))
    points = state.select(
        "payload_id", "item", symbol.alias("symbol"), "last_ts", F.col("last.close").alias("naive"), "slope", F.posexplode("pts").alias("_at", "ts")
    ).withColumn("close", F.col("naive") + (F.col("_at") + 1) * F.col("slope"))
    found = latest_before(points, traded, ["symbol"], order=["trade_id"])
    scored = (F.col("latest.ts") > F.col("last_ts")) & (F.col("ts") <= F.lit(newest))
    actual = F.when(scored, F.col("latest.price"))
    return found.groupBy("payload_id", F.col("item").cast("int").alias("item")).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.count(actual).cast("int").alias("n_scored"),
        F.avg(F.abs(F.col("close") - actual) / actual).alias("drift_error"),
        F.avg(F.abs(F.col("naive") - actual) / actual).alias("naive_error"),
    )


def _token_inputs(spark: SparkSession, table_dir: str):
    """The broadcast token model fitted on the vendor candles, and the per-item rollout state."""
    from candlewick.operators import sampling
    from candlewick.plans import bars

    model = sampling.load_model(bars.fit_token_model(spark, table_dir))
    _, items = validated(spark, table_dir)
    state = stage_table(sampling.item_state(P.with_params(R.accepted(items))), "forecast-items")
    return model, state


def sample_forecast_paths(spark: SparkSession, table_dir: str, seed: int = 0) -> DataFrame:
    """``sample_count`` seeded token paths per accepted item, drawn step by step from the fitted model."""
    from candlewick.operators import sampling

    model, state = _token_inputs(spark, table_dir)
    return sampling.sample_paths(state, model, seed)


def average_forecast_paths(spark: SparkSession, table_dir: str, seed: int = 0) -> DataFrame:
    """Sampled paths averaged per step and returned to price units, at the requested timestamps."""
    from candlewick.operators import sampling

    model, state = _token_inputs(spark, table_dir)
    return sampling.forecast_means(state, model, seed)


def forecast_requests_token_model(spark: SparkSession, table_dir: str, seed: int = 0) -> DataFrame:
    """Every accepted request answered by the stand-in token model, with version stamps."""
    from candlewick.operators import sampling

    out = average_forecast_paths(spark, table_dir, seed)
    return out.withColumn("model_version", F.lit(sampling.TOKEN_MODEL)).withColumn("tokenizer_version", F.lit(sampling.TOKENIZER))


def forecast_user_model(spark: SparkSession, table_dir: str, factory=None, timeout_s: float | None = None) -> DataFrame:
    """A user's forecasting model over every accepted item; failures and overruns become per-item rows.

    ``factory`` builds the model once per worker; the NumPy drift model is the default.
    """
    from candlewick.operators import user_model

    _, items = validated(spark, table_dir)
    acc = P.with_params(R.accepted(items))
    return user_model.run_user_model(
        acc, factory or user_model.DriftForecaster, timeout_s if timeout_s is not None else user_model.INFERENCE_TIMEOUT_S
    )
