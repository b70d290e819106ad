"""The service's shipped alert rules, deployment verdicts and dashboard panels over archived samples.

Each rule is a condition evaluated every 30 s, keyed by the labels it is
grouped by, with a hold time (see :mod:`candlewick.operators.alerts`).  The
rule set is data: :data:`RULES` names each rule, its severity, hold time and
the function that builds its condition table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import alerts, metrics, traffic
from candlewick.operators.asof import count_within
from candlewick.plans import logs as log_plans
from candlewick.plans.metrics import MEMORY_MATCH, REQUESTS, _samples
from candlewick.session import stage_table, use_utc

MICROS = 1_000_000


def _labels_text(*names: str) -> F.Column:
    return F.concat_ws(",", *[F.concat(F.lit(f"{n}="), F.coalesce(F.col(n), F.lit(""))) for n in names])


GAUGES = ["up", "forecast_concurrent_requests", "container_memory_usage_bytes", "container_spec_memory_limit_bytes", REQUESTS]


@dataclass(frozen=True)
class MetricFrames:
    """The two grid tables every rule reads: counter rates and latest values.

    Both are built once per evaluation and shared by all rules, so the
    samples are scanned and windowed once, not once per rule.
    """

    rates: DataFrame
    values: DataFrame

    @staticmethod
    def build(samples: DataFrame) -> MetricFrames:
        rates = metrics.grid_rates(samples)
        values = metrics.value_at(samples, GAUGES)
        return MetricFrames(stage_table(rates, "rates"), stage_table(values, "values"))

    def rate(self, name: str, labels: list[str]) -> DataFrame:
        return metrics.with_labels(self.rates, name, labels)

    def value(self, names: list[str]) -> DataFrame:
        return self.values.where(F.col("name").isin(names))


def up_values(m: MetricFrames) -> DataFrame:
    return m.value(["up"]).select(F.col("labels").getItem("instance").alias("instance"), "ts", "value")


def service_down(m: MetricFrames) -> DataFrame:
    return up_values(m).select(_labels_text("instance").alias("series"), "ts", "value", (F.col("value") == 0).alias("cond"))


def high_error_rate(m: MetricFrames, threshold: float = 0.05) -> DataFrame:
    r = m.rate(REQUESTS, ["route", "status"])
    g = r.groupBy("g", "route").agg(
        F.sum("rate").alias("total"), F.sum(F.when(F.col("status") == "error", F.col("rate"))).alias("errors")
    ).where(F.col("total") != 0)
    share = F.coalesce(F.col("errors"), F.lit(0.0)) / F.col("total")
    return g.select(_labels_text("route").alias("series"), F.col("g").alias("ts"), share.alias("value"), (share > threshold).alias("cond"))


def model_not_loaded(m: MetricFrames) -> DataFrame:
    v = m.value([REQUESTS, "up"])
    inst = F.col("labels").getItem("instance")
    errs = v.where((F.col("name") == REQUESTS) & (F.col("labels").getItem("status") == "error") & (F.col("value") > 0)).select(
        inst.alias("instance"), F.col("labels").getItem("route").alias("route"), "ts", "value"
    )
    up = v.where((F.col("name") == "up") & (F.col("value") == 1)).select(inst.alias("instance"), "ts").distinct()
    j = errs.join(up, ["instance", "ts"], "left_semi")
    return j.select(_labels_text("instance", "route").alias("series"), "ts", "value", F.lit(True).alias("cond"))


def _quantile_rule(m: MetricFrames, base: str, by: str, q: float, threshold: float) -> DataFrame:
    h = metrics.quantiles_from_rates(m.rate(f"{base}_bucket", [by, "le"]), (q,), by)
    return h.select(_labels_text(by).alias("series"), "ts", "value", (F.col("value") > threshold).alias("cond"))


def high_latency(m: MetricFrames) -> DataFrame:
    return _quantile_rule(m, "forecast_request_duration_seconds", "route", 0.95, 5.0)


def slow_inference(m: MetricFrames) -> DataFrame:
    return _quantile_rule(m, "forecast_model_inference_seconds", "endpoint", 0.95, 3.0)


def high_timeout_rate(m: MetricFrames, threshold: float = 0.005) -> DataFrame:
    """Timeouts over requests, matched on the endpoint and route labels after summing."""
    t = m.rate("forecast_timeouts_total", ["endpoint"]).groupBy("g", F.col("endpoint").alias("route")).agg(F.sum("rate").alias("timeouts"))
    r = m.rate(REQUESTS, ["route"]).groupBy("g", "route").agg(F.sum("rate").alias("total"))
    j = t.join(r, ["g", "route"]).where(F.col("total") != 0)
    share = F.col("timeouts") / F.col("total")
    return j.select(_labels_text("route").alias("series"), F.col("g").alias("ts"), share.alias("value"), (share > threshold).alias("cond"))


def memory_ratio(m: MetricFrames) -> DataFrame:
    v = m.value(["container_memory_usage_bytes", "container_spec_memory_limit_bytes"])
    name = F.col("labels").getItem("name")
    v = v.where(F.coalesce(name, F.lit("")).rlike(f"^(?:{MEMORY_MATCH})$")).select(name.alias("container"), "name", "ts", "value")
    used = v.where(F.col("name") == "container_memory_usage_bytes").select("container", "ts", F.col("value").alias("used"))
    limit = v.where(F.col("name") == "container_spec_memory_limit_bytes").select("container", "ts", F.col("value").alias("limit"))
    j = used.join(limit, ["container", "ts"])
    return j.select("container", "ts", F.when(F.col("limit") != 0, F.col("used") / F.col("limit")).alias("ratio"))


def high_memory(m: MetricFrames, threshold: float = 0.90) -> DataFrame:
    r = memory_ratio(m)
    return r.select(_labels_text("container").alias("series"), "ts", F.col("ratio").alias("value"), (F.col("ratio") > threshold).alias("cond"))


def high_concurrency(m: MetricFrames) -> DataFrame:
    v = m.value(["forecast_concurrent_requests"]).select(F.col("labels").getItem("instance").alias("instance"), "ts", "value")
    return v.select(_labels_text("instance").alias("series"), "ts", "value", (F.col("value") > 20).alias("cond"))


def _per_series_rate(m: MetricFrames, name: str, labels: list[str], cond: Callable[[F.Column], F.Column], where: F.Column | None = None) -> DataFrame:
    r = m.rate(name, labels)
    if where is not None:
        r = r.where(where)
    return r.select(_labels_text(*labels).alias("series"), F.col("g").alias("ts"), F.col("rate").alias("value"), cond(F.col("rate")).alias("cond"))


def excessive_rate_limiting(m: MetricFrames) -> DataFrame:
    return _per_series_rate(m, "forecast_rate_limit_hits_total", ["instance", "container"], lambda r: r > 1)


def low_throughput(m: MetricFrames) -> DataFrame:
    return _per_series_rate(m, REQUESTS, ["instance", "route", "status"], lambda r: r < 0.1)


def security_events(m: MetricFrames) -> DataFrame:
    return _per_series_rate(
        m, "forecast_security_events_total", ["instance", "event", "container"], lambda r: r > 0.1,
        where=F.col("event") == "unauthorized",
    )


@dataclass(frozen=True)
class Rule:
    name: str
    title: str
    severity: str
    hold_s: int
    condition: Callable[[MetricFrames], DataFrame]


# The eleven shipped rules: name, title in reports, severity, hold time in seconds, condition.
RULES = [
    Rule("service_down", "ServiceDown", "critical", 60, service_down),
    Rule("high_error_rate", "HighErrorRate", "critical", 120, high_error_rate),
    Rule("model_not_loaded", "ModelNotLoaded", "critical", 300, model_not_loaded),
    Rule("high_latency", "HighLatency", "warning", 300, high_latency),
    Rule("high_timeout_rate", "HighTimeoutRate", "warning", 180, high_timeout_rate),
    Rule("high_memory", "HighMemoryUsage", "warning", 300, high_memory),
    Rule("high_concurrency", "HighConcurrency", "warning", 300, high_concurrency),
    Rule("excessive_rate_limiting", "ExcessiveRateLimiting", "warning", 300, excessive_rate_limiting),
    Rule("slow_inference", "SlowInference", "info", 600, slow_inference),
    Rule("low_throughput", "LowThroughput", "info", 900, low_throughput),
    Rule("security_events", "SecurityEvents", "info", 300, security_events),
]


def holding(m: MetricFrames, rules: list[Rule] = RULES) -> DataFrame:
    """Every rule, series and grid time at which the rule's condition holds."""
    found = [
        rule.condition(m)
        .where(F.col("cond"))
        .select(
            F.lit(rule.name).alias("rule"), F.lit(rule.severity).alias("severity"), F.lit(rule.hold_s).alias("hold_s"), "series", "ts", "value"
        )
        for rule in rules
    ]
    return reduce(DataFrame.unionByName, found)


def states(held: DataFrame) -> DataFrame:
    """Pending and firing states of the rows of :func:`holding`."""
    out = alerts.alert_states(held, ["rule", "series"], F.col("hold_s"))
    return out.select("rule", "severity", "series", "ts", "value", "state", "active_since")


def evaluate_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All eleven shipped alert rules evaluated every 30 s."""
    return states(holding(MetricFrames.build(_samples(spark, table_dir))))


def incidents(found: DataFrame, troubles: DataFrame) -> DataFrame:
    """Every alert that fired as one row, with the others firing meanwhile and the ``troubles`` (times ``ts``) since it began.

    ``found`` has the rows of :func:`states`.  Overlapping alerts are counted
    from their starts and ends, never pair by pair.
    """
    firing = F.when(F.col("state") == "firing", F.col("ts"))
    runs = found.groupBy("rule", "severity", "series", "active_since").agg(F.min(firing).alias("fired_at"), F.max("ts").alias("last_ts"))
    runs = stage_table(runs.where(F.col("fired_at").isNotNull()), "incidents")
    events = troubles.select(F.lit("trouble").alias("kind"), F.unix_micros("ts").alias("u"))
    for kind in ("fired_at", "last_ts"):
        events = events.unionByName(runs.select(F.lit(kind).alias("kind"), F.unix_micros(kind).alias("u")))
    counts = {
        "n_alongside": [(1, "fired_at", "<= last_ts"), (-1, "last_ts", "< fired_at")],
        "n_log_lines": [(1, "trouble", "<= last_ts"), (-1, "trouble", "< active_since")],
    }
    counted = count_within(runs, events, counts)
    titles = F.create_map(*[F.lit(text) for rule in RULES for text in (rule.name, rule.title)])
    return counted.select(
        titles[F.col("rule")].alias("alert"), "series", "severity", "active_since", "fired_at", "last_ts",
        (F.col("n_alongside") - 1).alias("n_alongside"), "n_log_lines",
    )


def alert_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every alert that fired, with the alerts firing alongside and the warnings and errors logged meanwhile."""
    lines = log_plans.parse_service_logs(spark, table_dir)
    troubles = lines.where(F.col("level").isin("WARNING", "ERROR") & F.col("log_ts").isNotNull()).select(F.col("log_ts").alias("ts"))
    return incidents(evaluate_alerts(spark, table_dir), troubles)


# Rollback triggers of a deployment: condition, hold time in seconds.
ROLLBACK_HOLD = {"error_rate": 120, "p95_latency": 300, "service_down": 60, "memory": 300}


def _log_p95(log: DataFrame, step_s: int = 30, range_s: int = 300) -> DataFrame:
    """p95 of raw request latency over the trailing ``range_s`` at each grid time.

    Raw latencies are not capped by the top histogram bucket, so a 30 s
    request counts as 30 s.
    """
    rows = traffic.served(log).where(F.col("latency_s").isNotNull() & F.col("ts").isNotNull())
    counted = traffic.trailing_counts(rows, ["latency_s"], "ts", step_s, range_s)
    return traffic.exact_group_quantiles(counted, ["g"], "latency_s", [0.95], weight="n").select(
        F.col("g").alias("ts"), F.col("q0").alias("p95")
    )


def deployment_verdict(spark: SparkSession, table_dir: str, window_s: int = 3600) -> DataFrame:
    """Rollback or success per deployment window (an hour by default).

    Rollback when, inside the window, the error share stays above 5% for
    2 minutes, the raw-log p95 latency above 10 s for 5 minutes, the service
    is down for 1 minute or memory stays above 95% for 5 minutes.  Otherwise
    ``success`` when the four success checks hold at every evaluation (error
    rate under 0.01/s, bucket p95 under 5 s, timeout rate under 0.005/s, up),
    else ``watch``.
    """
    use_utc(spark)
    m = MetricFrames.build(_samples(spark, table_dir))
    log = log_plans.build_request_log(spark, table_dir)
    err = high_error_rate(m, 0.05)
    p95 = _log_p95(log).select(F.lit("all").alias("series"), "ts", F.col("p95").alias("value"), (F.col("p95") > 10).alias("cond"))
    down = service_down(m)
    mem = high_memory(m, 0.95)
    triggers = None
    for name, cond in (("error_rate", err), ("p95_latency", p95), ("service_down", down), ("memory", mem)):
        st = alerts.evaluate(cond, ["series"], F.col("cond"), ROLLBACK_HOLD[name], ["value"]).where(F.col("state") == "firing")
        st = st.select(F.lit(name).alias("trigger"), "ts")
        triggers = st if triggers is None else triggers.unionByName(st)
    window = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(window_s * MICROS)).cast("long") * F.lit(window_s * MICROS))
    fired = triggers.groupBy(window.alias("window_start")).agg(F.array_sort(F.collect_set("trigger")).alias("triggers"))

    errors = m.rate(REQUESTS, ["status"]).where(F.col("status") == "error").groupBy("g").agg(F.sum("rate").alias("v"))
    timeouts = m.rate("forecast_timeouts_total", []).groupBy("g").agg(F.sum("rate").alias("v"))
    bucket_p95 = metrics.quantiles_from_rates(m.rate("forecast_request_duration_seconds_bucket", ["route", "le"]), (0.95,))
    bucket_p95 = bucket_p95.groupBy(F.col("ts").alias("g")).agg(F.max("value").alias("v"))
    up = up_values(m).groupBy(F.col("ts").alias("g")).agg(F.min("value").alias("v"))
    checks = None
    for name, df, ok in (
        ("error_rate_ok", errors, F.col("v") < 0.01),
        ("timeout_rate_ok", timeouts, F.col("v") < 0.005),
        ("latency_ok", bucket_p95, F.coalesce(F.col("v") < 5, F.lit(True))),
        ("service_up", up, F.col("v") == 1),
    ):
        start = F.timestamp_micros(F.floor(F.unix_micros("g") / F.lit(window_s * MICROS)).cast("long") * F.lit(window_s * MICROS))
        c = df.select(start.alias("window_start"), ok.alias("ok")).groupBy("window_start").agg(F.bool_and("ok").alias(name))
        checks = c if checks is None else checks.join(c, "window_start", "full")
    out = checks.join(fired, "window_start", "full")
    all_ok = F.coalesce(F.col("error_rate_ok"), F.lit(True)) & F.coalesce(F.col("timeout_rate_ok"), F.lit(True)) & F.coalesce(
        F.col("latency_ok"), F.lit(True)
    ) & F.coalesce(F.col("service_up"), F.lit(False))
    verdict = F.when(F.size(F.coalesce(F.col("triggers"), F.array().cast("array<string>"))) > 0, F.lit("rollback")).when(all_ok, F.lit("success")).otherwise(
        F.lit("watch")
    )
    return out.select(
        "window_start",
        F.coalesce(F.col("triggers"), F.array().cast("array<string>")).alias("triggers"),
        "error_rate_ok",
        "latency_ok",
        "timeout_rate_ok",
        "service_up",
        verdict.alias("verdict"),
    )


def dashboard_panels(spark: SparkSession, table_dir: str, refresh_s: int = 10, span_s: int = 3600) -> DataFrame:
    """The monitoring dashboard's nine panels over the last hour of samples, on a 10 s refresh grid.

    Long form: ``panel, ts, series, value``.  The request-rate panels use
    one-minute rates, all others five minutes, as the dashboard does.  Archived
    samples carry no input-size histogram, so that panel's buckets are counted
    from the request log.
    """
    samples = _samples(spark, table_dir)
    end = samples.select(F.max("ts")).scalar()
    # Only the shown hour and the longest rate range before it are read.
    recent = samples.where(F.col("ts") > end - F.expr(f"INTERVAL {span_s + 300} SECONDS"))
    shown = F.col("ts") > end - F.expr(f"INTERVAL {span_s} SECONDS")

    def rates(range_s: int) -> DataFrame:
        r = metrics.counter_rate(recent, range_s=range_s)
        return metrics.value_at_grid(r, ["name", "lk"], ["rate"], step_s=refresh_s, lookback_s=range_s, until=end).withColumnRenamed("g", "ts")

    r1, r5 = stage_table(rates(60), "rates_1m"), stage_table(rates(300), "rates_5m")

    def labelled(r: DataFrame, name: str, labels: list[str]) -> DataFrame:
        return r.where(F.col("name") == name).select("ts", *[F.map_from_entries("lk").getItem(k).alias(k) for k in labels], "rate")

    def panel(df: DataFrame, name: str, series: F.Column) -> DataFrame:
        return df.select(F.lit(name).alias("panel"), "ts", series.alias("series"), F.col("value").cast("double").alias("value"))

    req, req5 = (labelled(r, REQUESTS, ["route", "status"]) for r in (r1, r5))
    p1 = panel(req.groupBy("ts", "route", "status").agg(F.sum("rate").alias("value")), "request_rate", _labels_text("route", "status"))
    p2 = panel(req.groupBy("ts").agg(F.sum("rate").alias("value")), "total_request_rate", F.lit("all"))
    buckets = labelled(r5, "forecast_request_duration_seconds_bucket", ["route", "le"])
    overall = metrics.quantiles_from_rates(buckets.withColumn("all", F.lit("all")).withColumnRenamed("ts", "g"), (0.95,), "all")
    p3 = panel(overall, "p95_latency", F.lit("all"))
    by_route = metrics.quantiles_from_rates(buckets.withColumnRenamed("ts", "g"), (0.5, 0.95, 0.99), "route")
    p4 = panel(by_route, "latency_percentiles", F.concat(_labels_text("route"), F.lit(",q="), F.col("q").cast("string")))
    shares = req5.groupBy("ts").agg(
        F.sum("rate").alias("total"),
        F.sum(F.when(F.col("status") == "error", F.col("rate"))).alias("error"),
        F.sum(F.when(F.col("status") == "timeout", F.col("rate"))).alias("timeout"),
    ).where(F.col("total") != 0)
    shares = shares.select("ts", F.explode(F.array(
        F.struct(F.lit("error_pct").alias("k"), (F.coalesce(F.col("error"), F.lit(0.0)) / F.col("total") * 100).alias("value")),
        F.struct(F.lit("timeout_pct").alias("k"), (F.coalesce(F.col("timeout"), F.lit(0.0)) / F.col("total") * 100).alias("value")),
    )).alias("x")).select("ts", "x.k", "x.value")
    p5 = panel(shares, "error_timeout_rate", F.col("k"))
    conc = metrics.value_at_grid(
        metrics.numeric_samples(recent.where(F.col("name") == "forecast_concurrent_requests")).drop("u"), ["lk"], ["value"],
        step_s=refresh_s, lookback_s=300, until=end,
    ).withColumnRenamed("g", "ts")
    p6 = panel(conc, "concurrent_requests", F.concat(F.lit("instance="), F.map_from_entries("lk").getItem("instance")))
    inf = labelled(r5, "forecast_model_inference_seconds_bucket", ["endpoint", "le"]).withColumnRenamed("ts", "g")
    p7 = panel(metrics.quantiles_from_rates(inf, (0.5, 0.95), "endpoint"), "inference_time",
               F.concat(_labels_text("endpoint"), F.lit(",q="), F.col("q").cast("string")))
    sec = labelled(r5, "forecast_security_events_total", ["event", "container"]).groupBy("ts", "event", "container").agg(F.sum("rate").alias("value"))
    lim = labelled(r5, "forecast_rate_limit_hits_total", ["container"]).groupBy("ts", "container").agg(F.sum("rate").alias("value"))
    p9 = panel(sec, "security_events", _labels_text("event", "container")).unionByName(
        panel(lim.withColumn("event", F.lit("rate_limited")), "security_events", _labels_text("event", "container"))
    )
    log = log_plans.build_request_log(spark, table_dir)
    sized = log.where(F.col("rows").isNotNull() & (F.col("ts") <= end) & (F.col("ts") > end - F.expr(f"INTERVAL {span_s + 300} SECONDS")))
    over = [F.when(F.col("rows") <= bound, F.lit(traffic.bound_label(bound))) for bound in traffic.INPUT_SIZE_BOUNDS]
    bounded = sized.select("ts", F.explode(F.array_compact(F.array(*over, F.lit("+Inf")))).alias("le"), F.lit("all").alias("all"))
    sizes = traffic.trailing_counts(bounded, ["all", "le"], "ts", refresh_s, 300).where(F.col("g") <= end)
    p8 = panel(metrics.quantiles_from_rates(sizes.withColumnRenamed("n", "rate"), (0.95,), "all"), "input_size", F.lit("all"))
    return reduce(DataFrame.unionByName, [p1, p2, p3, p4, p5, p6, p7, p8, p9]).where(shown)
