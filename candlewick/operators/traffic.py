"""The request log and what is computed from it.

A served request leaves two log lines on the instance that handled it: the
middleware's ``request completed`` line (path, status code, latency, client)
and, for requests that reached the model, the handler's ``... prediction
completed|timeout|failed`` line (rows, horizon, series count, inference time).
:func:`build_request_log` pairs them; every other function here aggregates
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS

MIDDLEWARE_MESSAGE = "request completed"
HANDLER_WINDOW_S = 300
#: The longest time a request is taken to have been in flight: a week.
LONGEST_REQUEST_S = 7 * 86400.0
PREDICT_PATHS = ["/v1/predict/single", "/v1/predict/batch"]

# Histogram bucket upper bounds the service exports, in seconds or candles.
LATENCY_BOUNDS = [0.05, 0.1, 0.25, 0.5, 1.0, 2.0, 5.0, 10.0]
INFERENCE_BOUNDS = [0.05, 0.1, 0.5, 1.0, 2.0, 5.0, 10.0]
INPUT_SIZE_BOUNDS = [50.0, 100.0, 200.0, 400.0, 800.0, 1600.0]

REQUEST_LOG_COLUMNS = [
    "container",
    "request_id",
    "ts",
    "route",
    "status_code",
    "status",
    "latency_s",
    "client",
    "client_host",
    "rows",
    "pred_len",
    "series_count",
    "model_inference_ms",
]

# Status-code outcome names used by the service.
OUTCOME_BY_CODE = {
    200: "success",
    504: "timeout",
    500: "error",
    503: "not_ready",
    403: "forbidden",
    422: "invalid",
    429: "rate_limited",
}


def handler_status(message: F.Column) -> F.Column:
    return (
        F.when(message.endswith("prediction completed"), F.lit("success"))
        .when(message.endswith("prediction timeout"), F.lit("timeout"))
        .when(message.endswith("prediction failed"), F.lit("error"))
    )


def _bucket(ts: F.Column, seconds: int) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS)).cast("long")


def build_request_log(parsed: DataFrame, keep_line_fields: bool = False) -> DataFrame:
    """One row per middleware line, with the latest matching handler line attached.

    Handler lines qualify when they share container and request id and were
    logged at most 300 s before the middleware line.  Ids are reused, so the
    pairing is bounded in time: every line gets a 300 s bucket, handler lines
    are copied into their own and the next bucket, and a range window over
    ``(container, request_id, bucket)`` picks, for each middleware line, the
    latest handler line of the preceding 300 s.  The lines are read and
    shuffled once, and no window holds more than 600 s of one id.
    """
    lines = parsed.where(F.col("parsed") & F.col("request_id").isNotNull())
    is_mw = F.col("message") == MIDDLEWARE_MESSAGE
    status = handler_status(F.col("message"))
    lines = lines.where(is_mw | (status.isNotNull() & F.col("log_ts").isNotNull()))
    b = _bucket(F.col("log_ts"), HANDLER_WINDOW_S)
    lines = lines.select(
        "*",
        is_mw.alias("is_mw"),
        status.alias("h_status"),
        F.explode(F.when(is_mw, F.array(b)).otherwise(F.array(b, b + 1))).alias("bucket"),
    )
    # Handlers sort before a middleware line logged at the same instant, hence one more unit to the frame's start.
    order = F.unix_micros("log_ts") * 2 + F.col("is_mw").cast("long")
    frame = (
        Window.partitionBy("container", "request_id", "bucket")
        .orderBy(order)
        .rangeBetween(-2 * HANDLER_WINDOW_S * MICROS - 1, Window.currentRow)
    )
    handler = F.when(~F.col("is_mw"), F.struct(
        F.col("h_status").alias("status"), "rows", "pred_len", "series_count", "model_inference_ms"
    ))
    rank = F.when(~F.col("is_mw"), F.struct(F.col("log_ts"), F.col("line_id")))
    paired = lines.withColumn("h", F.max_by(handler, rank).over(frame)).where(F.col("is_mw"))
    out = paired.select(
        "container",
        "request_id",
        F.col("log_ts").alias("ts"),
        F.col("path").alias("route"),
        "status_code",
        F.col("h.status").alias("status"),
        (F.col("latency_ms") / 1000.0).alias("latency_s"),
        "client",
        "client_host",
        F.col("h.rows").alias("rows"),
        F.col("h.pred_len").alias("pred_len"),
        F.col("h.series_count").alias("series_count"),
        F.col("h.model_inference_ms").alias("model_inference_ms"),
        "latency_ms",
        "method",
        "logger",
    )
    return out if keep_line_fields else out.select(*REQUEST_LOG_COLUMNS)


def outcome(code: F.Column) -> F.Column:
    expr = None
    for k, v in OUTCOME_BY_CODE.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit("other"))


def request_outcome(log: DataFrame) -> DataFrame:
    return log.select("container", "request_id", "ts", "status_code", outcome(F.col("status_code")).alias("outcome"))


def served(log: DataFrame) -> DataFrame:
    """Requests that reached the model: success, timeout or error."""
    return log.where(F.col("status").isNotNull())


def hour_of(ts: str = "ts") -> F.Column:
    return F.date_trunc("hour", F.col(ts))


def day_of(ts: str = "ts") -> F.Column:
    return F.date_trunc("day", F.col(ts))


def request_counts(log: DataFrame) -> DataFrame:
    return served(log).groupBy(hour_of().alias("hour"), "route", "status").agg(F.count(F.lit(1)).alias("n"))


def bound_label(b: float) -> str:
    """Bucket label as the metrics exporter writes it: 0.05, 1.0, 10.0, 50.0."""
    return repr(float(b))


def cumulative_histogram(df: DataFrame, value: str, bounds: list[float], by: list[str], extra: list[F.Column] | None = None) -> DataFrame:
    """Cumulative ``<=`` bucket counts plus ``+Inf`` per group, in one aggregation pass.

    Each bound is a ``count_if`` in the same hash aggregate, so the group is
    read once and combined map-side; the buckets are then unpivoted.
    """
    v = F.col(value)
    aggs = [F.count_if(v <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)]
    aggs.append(F.count(v).alias("_binf"))
    agg = df.where(v.isNotNull()).groupBy(*by).agg(*aggs, *(extra or []))
    buckets = F.array(
        *[F.struct(F.lit(bound_label(b)).alias("le"), F.col(f"_b{i}").alias("cnt")) for i, b in enumerate(bounds)],
        F.struct(F.lit("+Inf").alias("le"), F.col("_binf").alias("cnt")),
    )
    keep = [c for c in agg.columns if not c.startswith("_b")]
    return agg.select(*keep, F.inline(buckets))


def latency_histogram(log: DataFrame) -> DataFrame:
    rows = served(log).where(F.col("latency_s").isNotNull()).withColumn("hour", hour_of())
    h = cumulative_histogram(
        rows, "latency_s", LATENCY_BOUNDS, ["hour", "route"],
        [F.sum("latency_s").alias("sum_s"), F.count(F.lit(1)).alias("count")],
    )
    return h.select("hour", "route", "le", "cnt", "sum_s", "count")


def inference_histogram(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("model_inference_ms").isNotNull()).select(
        hour_of().alias("hour"), F.col("route").alias("endpoint"), (F.col("model_inference_ms") / 1000.0).alias("s")
    )
    return cumulative_histogram(rows, "s", INFERENCE_BOUNDS, ["hour", "endpoint"]).select("hour", "endpoint", "le", "cnt")


def trailing_counts(rows: DataFrame, by: list[str], ts: str, step_s: int, range_s: int) -> DataFrame:
    """How many rows of each ``by`` lie in the ``range_s`` before every ``step_s`` grid time ``g``.

    Rows are counted per step first; only the counts are copied to the grid
    times that see them.  ``range_s`` is a multiple of ``step_s``.
    """
    step = step_s * MICROS
    first = F.ceil(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step)
    counted = rows.groupBy(*by, first.alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    later = F.sequence(F.lit(0), F.lit(range_s * MICROS - step), F.lit(step))
    seen = counted.select(*by, "_n", "_g", F.explode(later).alias("_later"))
    return seen.groupBy(*by, F.timestamp_micros(F.col("_g") + F.col("_later")).alias("g")).agg(F.sum("_n").alias("n"))


def input_size_histogram(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("rows").isNotNull()).select(day_of().alias("day"), F.col("route").alias("endpoint"), F.col("rows").cast("double").alias("r"))
    return cumulative_histogram(rows, "r", INPUT_SIZE_BOUNDS, ["day", "endpoint"]).select("day", "endpoint", "le", "cnt")


def outcome_ratios(log: DataFrame) -> DataFrame:
    g = served(log).groupBy(hour_of().alias("hour"), "route").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "success").alias("_s"),
        F.count_if(F.col("status") == "error").alias("_e"),
        F.count_if(F.col("status") == "timeout").alias("_t"),
    )
    return g.select(
        "hour",
        "route",
        "total",
        (F.col("_s") / F.col("total")).alias("success_share"),
        (F.col("_e") / F.col("total")).alias("error_share"),
        (F.col("_t") / F.col("total")).alias("timeout_share"),
    )


def _timed(log: DataFrame) -> DataFrame:
    return served(log).where(F.col("latency_s").isNotNull())


def exact_quantiles(log: DataFrame, period: F.Column, period_name: str) -> DataFrame:
    """Exact p50, p95 and p99 of latency with linear interpolation at ``(n - 1) q``."""
    rows = _timed(log).withColumn(period_name, period)
    q = exact_group_quantiles(rows, [period_name, "route"], "latency_s", [0.5, 0.95, 0.99])
    return q.select(period_name, "route", "n", F.col("q0").alias("p50"), F.col("q1").alias("p95"), F.col("q2").alias("p99"))


def latency_quantiles_exact(log: DataFrame) -> DataFrame:
    return exact_quantiles(log, day_of(), "day")


def latency_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Observed latencies whose rank is within ``n / accuracy`` of each exact rank.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot route costs
    the same memory as a quiet one.
    """
    q = F.percentile_approx(F.col("latency_s"), [0.5, 0.95, 0.99], accuracy)
    g = _timed(log).groupBy(hour_of().alias("hour"), "route").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("hour", "route", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def band(value: F.Column, low: float, high: float) -> F.Column:
    """green below ``low``, yellow from ``low`` to below ``high``, red from ``high``."""
    return F.when(value < low, "green").when(value < high, "yellow").when(value >= high, "red")


def grade_latency(log: DataFrame) -> DataFrame:
    """Hourly p95 and request rate against the dashboard bands and the 2 s p95 target."""
    q = exact_quantiles(log, hour_of(), "hour")
    rate = F.col("n") / F.lit(3600.0)
    return q.select(
        "hour",
        "route",
        "p95",
        band(F.col("p95"), 2.0, 5.0).alias("latency_grade"),
        rate.alias("rate"),
        band(rate, 50.0, 100.0).alias("rate_grade"),
        (F.col("p95") < 2.0).alias("meets_target"),
    )


def rate_key() -> F.Column:
    """Rate-limit key: the client name header when set, else the client address."""
    return F.coalesce(F.nullif(F.col("client"), F.lit("")), F.col("client_host"))


def audit_rate_limit(log: DataFrame, limit: int = 100) -> DataFrame:
    """Rank of each prediction request within its client's clock minute.

    The window is partitioned by ``(key, minute)``, so even a client sending a
    third of all traffic is spread over its minutes.
    """
    rows = log.where(F.col("route").isin(PREDICT_PATHS)).withColumn("rate_key", rate_key()).where(F.col("rate_key").isNotNull())
    w = Window.partitionBy("rate_key", F.date_trunc("minute", F.col("ts"))).orderBy("ts", "container", "request_id")
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "container",
        "request_id",
        "ts",
        "rate_key",
        "rank",
        (F.col("rank") > limit).alias("over_limit"),
        F.greatest(F.lit(0), F.lit(limit) - F.col("rank")).alias("remaining"),
    )


def rejection_counts(log: DataFrame) -> DataFrame:
    who = F.coalesce(F.nullif(F.col("client"), F.lit("")), F.lit("unknown"))
    kind = (
        F.when(F.col("status_code") == 429, F.lit("rate_limited"))
        .when(F.col("status_code") == 422, F.lit("invalid"))
        .when(F.col("status_code") == 504, F.lit("timeout"))
    )
    label = F.when(F.col("status_code") == 504, F.col("route")).otherwise(who)
    rows = log.select(day_of().alias("day"), kind.alias("kind"), label.alias("label")).where(F.col("kind").isNotNull())
    return rows.groupBy("day", "kind", "label").agg(F.count(F.lit(1)).alias("n"))


def request_concurrency(log: DataFrame) -> DataFrame:
    """Peak requests in flight per container and minute.

    A request is in flight over ``[ts - latency, ts)``, for ``LONGEST_REQUEST_S``
    at most, so that one absurd latency cannot fill the table.  Each interval is
    cut into the minutes it overlaps and
    becomes a +1 and, if it ends inside that minute, a -1 event.  A running sum
    per ``(container, minute)`` with ends sorted before starts at the same
    instant gives the peak; no window ever spans more than one minute.
    """
    minute = 60 * MICROS
    iv = log.where(F.col("latency_s").isNotNull() & (F.col("latency_s") > 0) & F.col("ts").isNotNull()).select(
        "container",
        (F.unix_micros("ts") - F.round(F.least("latency_s", F.lit(LONGEST_REQUEST_S)) * F.lit(MICROS)).cast("long")).alias("s"),
        F.unix_micros("ts").alias("e"),
    )
    iv = iv.withColumn(
        "m",
        F.explode(
            F.sequence(
                F.floor(F.col("s") / minute).cast("long"),
                F.floor((F.col("e") - 1) / minute).cast("long"),
            )
        ),
    )
    m0 = F.col("m") * F.lit(minute)
    start = F.struct(F.greatest(F.col("s"), m0).alias("t"), F.lit(1).alias("d"))
    end = F.struct(F.col("e").alias("t"), F.lit(-1).alias("d"))
    events = iv.select(
        "container",
        "m",
        F.explode(F.when(F.col("e") < m0 + F.lit(minute), F.array(start, end)).otherwise(F.array(start))).alias("ev"),
    ).select("container", "m", "ev.t", "ev.d")
    w = Window.partitionBy("container", "m").orderBy("t", "d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn("active", F.sum("d").over(w))
    peak = running.groupBy("container", "m").agg(F.max("active").cast("int").alias("peak"))
    return peak.select("container", F.timestamp_micros(F.col("m") * F.lit(minute)).alias("minute"), "peak")


def reused_request_ids(parsed: DataFrame) -> DataFrame:
    mw = parsed.where(F.col("parsed") & (F.col("message") == MIDDLEWARE_MESSAGE) & F.col("request_id").isNotNull())
    g = mw.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts")
    )
    return g.where(F.col("n_requests") >= 2)


def format_log_lines(log_with_fields: DataFrame) -> DataFrame:
    """Middleware JSON lines again, keeping only listed keys that are not null.

    ``to_json`` drops null fields, and the struct fixes the key order.
    """
    ts_text = F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    obj = F.struct(
        ts_text.alias("timestamp"),
        F.lit("INFO").alias("level"),
        F.col("logger"),
        F.lit(MIDDLEWARE_MESSAGE).alias("message"),
        F.col("request_id"),
        F.col("route").alias("path"),
        F.col("method"),
        F.col("status_code"),
        F.col("latency_ms"),
    )
    return log_with_fields.select("container", "request_id", "ts", F.to_json(obj).alias("line"))


def counter_from_logs(log: DataFrame, step_s: int = 15, origin_micros: int = 1772409600 * MICROS) -> DataFrame:
    """The request counter as a scraper would have read it every ``step_s`` seconds.

    One row per ``(container, route, status)`` key and grid time from the
    key's first request to the last request overall.  The grid is built per
    key and UTC day, so no window or explode is larger than one day of one
    key: the value is the key's count before that day (a running sum over
    small per-day totals) plus a running sum within the day.
    """
    step = step_s * MICROS
    day = 86400 * MICROS
    rows = served(log).where(F.col("ts").isNotNull())
    # A request at ts is counted from the first grid time at or after it.
    first_g = F.lit(origin_micros) + F.ceil((F.unix_micros("ts") - F.lit(origin_micros)) / F.lit(step)).cast("long") * F.lit(step)
    key = ["container", "route", "status"]
    per_g = rows.groupBy(*key, first_g.alias("g")).agg(F.count(F.lit(1)).alias("k"))
    per_g = per_g.withColumn("d", F.floor((F.col("g") - F.lit(origin_micros)) / F.lit(day)).cast("long"))
    # The last grid time at or before the last request, as a scalar subquery.
    last_u = rows.select(F.max(F.unix_micros("ts"))).scalar()
    last_g = F.lit(origin_micros) + F.floor((last_u - F.lit(origin_micros)) / F.lit(step)).cast("long") * F.lit(step)
    bounds = per_g.groupBy(*key).agg(F.min("g").alias("start_g")).withColumn("last_g", last_g)
    # A key whose first request comes after the last grid time has no value on the grid.
    bounds = bounds.where(F.col("start_g") <= F.col("last_g"))
    days = bounds.select(
        *key,
        "start_g",
        "last_g",
        F.explode(
            F.sequence(
                F.floor((F.col("start_g") - F.lit(origin_micros)) / F.lit(day)).cast("long"),
                F.floor((F.col("last_g") - F.lit(origin_micros)) / F.lit(day)).cast("long"),
            )
        ).alias("d"),
    )
    day_tot = per_g.groupBy(*key, "d").agg(F.sum("k").alias("day_k"))
    wk = Window.partitionBy(*key).orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(day_tot, [*key, "d"], "left").withColumn("before", F.coalesce(F.sum("day_k").over(wk), F.lit(0)))
    d0 = F.lit(origin_micros) + F.col("d") * F.lit(day)
    grid = days.select(
        *key,
        "d",
        "before",
        F.explode(
            F.sequence(F.greatest(F.col("start_g"), d0), F.least(F.col("last_g"), d0 + F.lit(day - step)), F.lit(step))
        ).alias("g"),
    )
    grid = grid.join(per_g.drop("d"), [*key, "g"], "left")
    wd = Window.partitionBy(*key, "d").orderBy("g").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.withColumn("value", F.col("before") + F.sum(F.coalesce(F.col("k"), F.lit(0))).over(wd))
    return out.select(*key, F.timestamp_micros("g").alias("ts"), F.col("value").cast("long").alias("value"))


def exact_group_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float], weight: str | None = None) -> DataFrame:
    """Exact quantiles per group, interpolated at rank ``(n - 1) q``.

    Equal values are counted first, so a group costs as much as it has
    different values, however many rows hold them; running counts then tell the
    value at each rank.  ``weight`` says how many times a row counts.  Output:
    the ``by`` columns, ``n`` and one ``q<i>`` column per quantile, in the order
    of ``qs``.
    """
    times = F.col(weight) if weight else F.lit(1)
    counted = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_x")).agg(F.sum(times).alias("_k"))
    group = Window.partitionBy(*by)
    ranked = counted.withColumns({"n": F.sum("_k").over(group), "_upto": F.sum("_k").over(group.orderBy("_x"))})

    def at(rank: F.Column) -> F.Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("_x")))

    ends = [f((F.col("n") - 1) * F.lit(q)) for q in qs for f in (F.floor, F.ceil)]
    found = ranked.groupBy(*by, "n").agg(*[at(rank).alias(f"_v{i}") for i, rank in enumerate(ends)])
    out = []
    for i, q in enumerate(qs):
        position = (F.col("n") - 1) * F.lit(q)
        share, low, high = position - F.floor(position), F.col(f"_v{2 * i}"), F.col(f"_v{2 * i + 1}")
        out.append(F.when(share == 0, low).otherwise((F.lit(1.0) - share) * low + share * high).alias(f"q{i}"))
    return found.select(*by, "n", *out)


def with_quantiles(df: DataFrame, by: list[str], value: str, quantiles: dict[str, float], counts: list[F.Column]) -> DataFrame:
    """Aggregates ``counts`` and exact quantiles per group; null is a group like any other, and so is one without values."""
    found = df.groupBy(*by).agg(*counts)
    q = exact_group_quantiles(df, by, value, list(quantiles.values()))
    same = [found[c].eqNullSafe(q[c]) for c in by]
    columns = [q[f"q{i}"].alias(name) for i, name in enumerate(quantiles)]
    return found.join(q, same, "left").select(*[found[c] for c in found.columns], *columns)
