"""Archived metric samples: as-of values, counter rates, histograms and label queries.

A series is a metric ``name`` plus its ``labels`` map.  Spark cannot group or
partition by a map, so every operator keys series by ``lk``, the label
entries sorted by key, and rebuilds the map from it on output.

Evaluation happens on a fixed grid (every 30 s from 2026-03-02T00:00Z) as a
metrics server's rule evaluation would.  Looking up "the latest sample within
five minutes before each grid time" is an as-of join; here each sample learns
when the next one of its series comes and answers the grid times until then.
Series are cut into time chunks that carry copies of their neighbours' edge
samples, so nothing is partitioned by series alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS

GRID_ORIGIN_MICROS = 1772409600 * MICROS  # 2026-03-02T00:00:00Z
EVAL_STEP_S = 30
LOOKBACK_S = 300
RATE_RANGE_S = 300
COUNTER_SUFFIXES = ("_total", "_bucket", "_sum", "_count")


def series_key(labels: str = "labels") -> F.Column:
    return F.array_sort(F.map_entries(F.col(labels)))


def labels_of(lk: str = "lk") -> F.Column:
    return F.map_from_entries(F.col(lk))


def label(name: str, labels: str = "labels") -> F.Column:
    return F.col(labels).getItem(name)


def numeric_samples(samples: DataFrame) -> DataFrame:
    """Samples with a value that is a number, keyed by ``lk``, with ``u`` the time in microseconds."""
    s = samples.where(~F.isnan("value") & F.col("value").isNotNull())
    return s.select("name", series_key().alias("lk"), "ts", "value", F.unix_micros("ts").alias("u"))


def chunked_series(numeric: DataFrame, chunk: int, edge: int, ahead: bool) -> DataFrame:
    """Series rows spread by ``(name, lk, time chunk)`` with neighbour copies, exact repeats merged.

    The single hash exchange on ``(name, lk, _chunk)`` serves both the merge
    of repeated samples and every window that follows, which are all keyed
    by a superset of it.
    """
    rows = with_copies(numeric, "u", chunk, edge, ahead).repartition("name", "lk", "_chunk")
    return rows.groupBy("name", "lk", "_chunk", "_own", "ts", "u").agg(F.max("value").alias("value"))


def _grid_after(u: F.Column, step: int) -> F.Column:
    """First grid time (micros) at or after ``u``."""
    return F.lit(GRID_ORIGIN_MICROS) + F.ceil((u - F.lit(GRID_ORIGIN_MICROS)) / F.lit(step)).cast("long") * F.lit(step)


def grid_times(u: F.Column, until_u: F.Column, step_s: int = EVAL_STEP_S) -> F.Column:
    """Grid times (micros) in ``[u, until_u)``, as an array; empty when there is none."""
    step = step_s * MICROS
    first = _grid_after(u, step)
    end = until_u - F.lit(1)
    last = F.lit(GRID_ORIGIN_MICROS) + F.floor((end - F.lit(GRID_ORIGIN_MICROS)) / F.lit(step)).cast("long") * F.lit(step)
    return F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<bigint>"))


def with_copies(rows: DataFrame, u: str, chunk: int, edge: int, ahead: bool) -> DataFrame:
    """Adds ``_chunk`` and ``_own``: each row in its own time chunk, plus a copy in the neighbouring chunk.

    With ``ahead`` false, rows in the last ``edge`` microseconds of a chunk are
    also placed in the next chunk as look-back rows; with ``ahead`` true, rows
    in the first ``edge`` of a chunk are placed in the previous one as
    look-ahead rows.  One generator produces both, so the input is read once.
    """
    c = F.floor(F.col(u) / F.lit(chunk)).cast("long")
    if ahead:
        near = F.col(u) < c * F.lit(chunk) + F.lit(edge)
        other = c - 1
    else:
        near = F.col(u) >= (c + 1) * F.lit(chunk) - F.lit(edge)
        other = c + 1
    own = F.struct(c.alias("_chunk"), F.lit(True).alias("_own"))
    copy = F.struct(other.alias("_chunk"), F.lit(False).alias("_own"))
    return rows.select("*", F.inline(F.when(near, F.array(own, copy)).otherwise(F.array(own))))


def value_at_grid(
    df: DataFrame,
    keys: list[str],
    value_cols: list[str],
    ts: str = "ts",
    step_s: int = EVAL_STEP_S,
    lookback_s: int = LOOKBACK_S,
    until: F.Column | None = None,
    chunk_s: int = 3600,
) -> DataFrame:
    """Latest row of each key at or before every grid time, within ``lookback_s``.

    Output has the keys, ``g`` (grid time as timestamp) and ``value_cols``.
    A row at ``t`` answers the grid times in ``[t, min(next t, t + lookback))``,
    where ``next t`` is the key's following row; each grid time is then
    answered by exactly one row, so the rows are simply exploded and never
    aggregated.  The following row comes from ``lead`` over ``(keys, hour
    chunk)``, with the first ``lookback`` of the next chunk copied in as
    look-ahead rows, so a long series is spread over many tasks.  Rows at
    the same ``t`` are ordered by their values and the last one answers, so
    repeated rows need no merging, which would hold a task's rows once more.
    """
    look = lookback_s * MICROS
    chunk = chunk_s * MICROS
    rows = df.select(*keys, ts, *value_cols).withColumn("_u", F.unix_micros(F.col(ts)))
    rows = with_copies(rows, "_u", chunk, look, ahead=True).repartition(*keys, "_chunk")
    w = Window.partitionBy(*keys, "_chunk").orderBy("_u", *value_cols)
    nxt = F.lead("_u").over(w)
    rows = rows.withColumn("_end", F.least(F.coalesce(nxt, F.col("_u") + F.lit(look)), F.col("_u") + F.lit(look)))
    rows = rows.where(F.col("_own"))
    if until is not None:
        rows = rows.withColumn("_end", F.least(F.col("_end"), F.unix_micros(until) + F.lit(1)))
    ex = rows.select(*keys, *value_cols, F.explode(grid_times(F.col("_u"), F.col("_end"), step_s)).alias("g"))
    return ex.select(*keys, F.timestamp_micros("g").alias("g"), *value_cols)


def value_at(samples: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Latest non-NaN sample of each series at or before every 30 s grid time, within five minutes.

    The grid stops at the last sample time of the input.
    """
    s = samples if names is None else samples.where(F.col("name").isin(names))
    s = numeric_samples(s).drop("u")
    span_end = samples.select(F.max("ts")).scalar()
    v = value_at_grid(s, ["name", "lk"], ["value"], until=span_end)
    return v.select("name", labels_of().alias("labels"), F.col("g").alias("ts"), "value")


def counter_rate(samples: DataFrame, range_s: int = RATE_RANGE_S, chunk_s: int = 3600) -> DataFrame:
    """Per-second increase of every counter series over ``(t - range, t]`` at each sample time.

    A drop counts as a reset, so the increase of a pair is the later value.
    Two samples at least are needed and the rate is divided by the span they
    cover, without extrapolation.

    The range window is evaluated per ``(series, hour chunk)``; samples from the
    last ``range`` of a chunk are also copied into the next chunk as look-back
    rows, so a series of any length is spread over many tasks.
    """
    counters = samples.where(
        F.lit(False) if not COUNTER_SUFFIXES else F.col("name").rlike("(" + "|".join(COUNTER_SUFFIXES) + ")$")
    )
    rows = chunked_series(numeric_samples(counters), chunk_s * MICROS, range_s * MICROS, ahead=False)
    part = Window.partitionBy("name", "lk", "_chunk").orderBy("u")
    prev = F.lag("value").over(part)
    delta = F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    rows = rows.withColumn("delta", delta)
    frame = part.rangeBetween(-(range_s * MICROS - 1), 0)
    rows = rows.select(
        "name",
        "lk",
        "ts",
        "_own",
        "u",
        F.count(F.lit(1)).over(frame).alias("n"),
        F.min("u").over(frame).alias("u0"),
        (F.sum("delta").over(frame) - F.first("delta").over(frame)).alias("inc"),
    )
    out = rows.where(F.col("_own") & (F.col("n") >= 2))
    return out.select(
        "name",
        "lk",
        "ts",
        (F.col("inc") / ((F.col("u") - F.col("u0")) / F.lit(float(MICROS)))).alias("rate"),
    )


def counter_rate_table(samples: DataFrame) -> DataFrame:
    return counter_rate(samples).select("name", labels_of().alias("labels"), "ts", "rate")


def gauge_over_time(samples: DataFrame, names: list[str], range_s: int = 300, chunk_s: int = 3600) -> DataFrame:
    """Moving maximum and mean of gauges over ``(t - range, t]`` at each sample time."""
    rows = chunked_series(numeric_samples(samples.where(F.col("name").isin(names))), chunk_s * MICROS, range_s * MICROS, ahead=False)
    frame = Window.partitionBy("name", "lk", "_chunk").orderBy("u").rangeBetween(-(range_s * MICROS - 1), 0)
    out = rows.select(
        "name",
        "lk",
        "ts",
        "_own",
        F.max("value").over(frame).alias("max_value"),
        F.avg("value").over(frame).alias("mean_value"),
    ).where(F.col("_own"))
    return out.select("name", labels_of().alias("labels"), "ts", "max_value", "mean_value")


def grid_rates(samples: DataFrame, until: F.Column | None = None) -> DataFrame:
    """Latest counter rate of every counter series at each grid time, within five minutes.

    Returns ``name, lk, g, rate``; one window pass and one as-of step cover
    every counter, so rules that share counters can share this table.
    """
    r = counter_rate(samples)
    return value_at_grid(r, ["name", "lk"], ["rate"], until=until)


def with_labels(rates: DataFrame, name: str, keep_labels: list[str]) -> DataFrame:
    """Rows of one metric from :func:`grid_rates`, with the requested labels as columns."""
    r = rates.where(F.col("name") == name)
    return r.select("g", *[F.map_from_entries("lk").getItem(k).alias(k) for k in keep_labels], "lk", "rate")


def rates_at_grid(samples: DataFrame, name: str, keep_labels: list[str], until: F.Column | None = None) -> DataFrame:
    """Latest counter rate of every series of ``name`` at each grid time, within five minutes.

    Returns ``g``, the requested label columns, ``lk`` and ``rate``.
    """
    return with_labels(grid_rates(samples.where(F.col("name") == name), until), name, keep_labels)


def sum_series(samples: DataFrame, name: str = "forecast_requests_total", by: list[str] | None = None) -> DataFrame:
    """Rates of a counter summed over all series sharing the ``by`` labels, at every grid time."""
    by = by if by is not None else ["route"]
    r = rates_at_grid(samples, name, by)
    return r.groupBy("g", *by).agg(F.sum("rate").alias("rate")).withColumnRenamed("g", "ts")


def histogram_mean(samples: DataFrame, base: str = "forecast_request_duration_seconds", by: str = "route") -> DataFrame:
    s = sum_series(samples, f"{base}_sum", [by]).withColumnRenamed("rate", "sum_rate")
    c = sum_series(samples, f"{base}_count", [by]).withColumnRenamed("rate", "count_rate")
    j = s.join(c, ["ts", by])
    return j.select("ts", by, F.when(F.col("count_rate") != 0, F.try_divide(F.col("sum_rate"), F.col("count_rate"))).alias("mean_s"))


def le_value(le: F.Column) -> F.Column:
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def bucket_quantile(buckets: F.Column, q: F.Column) -> F.Column:
    """Quantile ``q`` of one histogram given its buckets as a sorted ``array<struct<le, rate>>``.

    The first bucket whose cumulative rate reaches ``q x total`` is
    interpolated linearly from its lower bound (0 for the first bucket).
    Landing in ``+Inf`` gives the largest finite bound; an empty histogram
    gives null.
    """
    total = F.try_element_at(buckets, F.lit(-1)).getField("rate")
    has_inf = F.try_element_at(buckets, F.lit(-1)).getField("le") == F.lit(float("inf"))
    rank = q * total
    idx = F.array_position(F.transform(buckets, lambda b: b.getField("rate") >= rank), True).cast("int")
    hit = F.try_element_at(buckets, F.greatest(idx, F.lit(1)))
    below = F.when(idx > 1, F.try_element_at(buckets, F.greatest(idx - 1, F.lit(1))))
    lower = F.coalesce(below.getField("le"), F.lit(0.0))
    rate_below = F.coalesce(below.getField("rate"), F.lit(0.0))
    interp = lower + (hit.getField("le") - lower) * F.try_divide(rank - rate_below, hit.getField("rate") - rate_below)
    top_finite = F.when(F.size(buckets) > 1, F.try_element_at(buckets, F.lit(-2)).getField("le"))
    return (
        F.when(~has_inf | total.isNull() | (total == 0), F.lit(None).cast("double"))
        .when(idx == 0, F.lit(None).cast("double"))
        .when(hit.getField("le") == F.lit(float("inf")), top_finite)
        .otherwise(interp)
    )


def quantiles_from_rates(
    bucket_rates: DataFrame,
    qs: tuple[float, ...] = (0.5, 0.95, 0.99),
    by: str = "route",
) -> DataFrame:
    """Quantiles per ``by`` label and grid time from bucket rates (``g, by, le, rate``).

    The buckets of one histogram at one grid time are gathered into a small
    sorted array; its length is the number of configured bounds, never the
    data size.  A bucket without a readable bound is left out.
    """
    readable = bucket_rates.where(le_value(F.col("le")).isNotNull())
    per_le = readable.groupBy("g", by, "le").agg(F.sum("rate").alias("rate"))
    hist = per_le.groupBy("g", by).agg(
        F.array_sort(F.collect_list(F.struct(le_value(F.col("le")).alias("le"), F.col("rate")))).alias("b")
    )
    qcol = F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")
    out = hist.select(F.col("g").alias("ts"), by, "b", qcol)
    return out.select("ts", by, "q", bucket_quantile(F.col("b"), F.col("q")).alias("value"))


def histogram_quantile(
    samples: DataFrame,
    qs: tuple[float, ...] = (0.5, 0.95, 0.99),
    base: str = "forecast_request_duration_seconds",
    by: str = "route",
) -> DataFrame:
    """Quantiles per ``by`` label on the grid from bucket rates summed over instances."""
    return quantiles_from_rates(rates_at_grid(samples, f"{base}_bucket", [by, "le"]), qs, by)


def top_series(samples: DataFrame, k: int = 5, name: str = "forecast_requests_total") -> DataFrame:
    r = rates_at_grid(samples, name, ["instance", "route"])
    per = r.groupBy("g", "instance", "route").agg(F.sum("rate").alias("rate"))
    w = Window.partitionBy("g").orderBy(F.col("rate").desc(), F.col("instance"), F.col("route"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("g").alias("ts"), "instance", "route", "rate", "rank")


def label_values(samples: DataFrame, name: str, label_name: str) -> DataFrame:
    v = samples.where(F.col("name") == name).select(label(label_name).alias("value"))
    return v.where(F.col("value").isNotNull()).distinct()


def select_series(samples: DataFrame, name: str, matchers: list[tuple[str, str, str]]) -> DataFrame:
    """Samples of ``name`` whose labels satisfy every ``(label, op, value)`` matcher.

    ``op`` is ``=`` (equality) or ``=~`` (regular expression matching the whole
    value); a missing label reads as the empty string.
    """
    cond = F.col("name") == name
    for lab, op, val in matchers:
        v = F.coalesce(label(lab), F.lit(""))
        if op == "=":
            cond = cond & (v == F.lit(val))
        elif op == "=~":
            cond = cond & v.rlike(f"^(?:{val})$")
        elif op == "!=":
            cond = cond & (v != F.lit(val))
        elif op == "!~":
            cond = cond & ~v.rlike(f"^(?:{val})$")
        else:
            raise ValueError(f"unknown matcher {op}")
    return samples.where(cond)


def relabel(samples: DataFrame, team: str = "ml-platform") -> DataFrame:
    """Scrape relabel rules: tag service metrics with a team, drop runtime series."""
    keep = samples.where(~F.col("name").rlike("^(?:process_.*|python_.*)$"))
    tagged = F.map_concat(F.map_filter("labels", lambda k, v: k != F.lit("team")), F.create_map(F.lit("team"), F.lit(team)))
    labels = F.when(F.col("name").rlike("^(?:forecast_.*)$"), tagged).otherwise(F.col("labels"))
    return keep.select("name", labels.alias("labels"), "ts", "value")


def _escape(v: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(v, r"\\", r"\\\\"), '"', r'\\"'), "\n", r"\\n")


def _unescape(v: F.Column) -> F.Column:
    placeholder = "\u0000"
    v = F.regexp_replace(v, r"\\\\", placeholder)
    v = F.regexp_replace(F.regexp_replace(v, r'\\"', '"'), r"\\n", "\n")
    return F.regexp_replace(v, placeholder, r"\\")


def sample_value_text(v: F.Column) -> F.Column:
    return (
        F.when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("+Inf"))
        .when(v == F.lit(float("-inf")), F.lit("-Inf"))
        .otherwise(v.cast("string"))
    )


def format_metric_text(samples: DataFrame) -> DataFrame:
    """One exposition text per ``(instance, ts)`` scrape; lines sorted by name, then labels."""
    s = samples.select("name", series_key().alias("lk"), "ts", "value", label("instance").alias("instance")).distinct()
    pairs = F.transform("lk", lambda e: F.concat(e.getField("key"), F.lit('="'), _escape(e.getField("value")), F.lit('"')))
    label_text = F.when(F.size("lk") > 0, F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))).otherwise(F.lit(""))
    lines = s.select("instance", "ts", "name", label_text.alias("lt"), sample_value_text(F.col("value")).alias("vt"))
    text = lines.groupBy("instance", "ts").agg(
        F.array_sort(F.collect_list(F.struct("name", "lt", "vt"))).alias("ls")
    )
    joined = F.array_join(F.transform("ls", lambda x: F.concat(x.getField("name"), x.getField("lt"), F.lit(" "), x.getField("vt"))), "\n")
    return text.select("instance", "ts", joined.alias("text"))


LINE_PATTERN = r"^([a-zA-Z_:][a-zA-Z0-9_:]*)(\{(.*)\})?\s+(\S+)$"
PAIR_PATTERN = r'([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"'


def parse_metric_text(texts: DataFrame) -> DataFrame:
    """Exposition text back to long-form samples, one per non-empty line."""
    lines = texts.select("ts", F.explode(F.split("text", "\n")).alias("line")).where(F.trim("line") != "")
    lines = lines.select(
        "ts",
        F.regexp_extract("line", LINE_PATTERN, 1).alias("name"),
        F.regexp_extract("line", LINE_PATTERN, 3).alias("lt"),
        F.regexp_extract("line", LINE_PATTERN, 4).alias("vt"),
    )
    keys = F.regexp_extract_all("lt", F.lit(PAIR_PATTERN), 1)
    vals = F.transform(F.regexp_extract_all("lt", F.lit(PAIR_PATTERN), 2), _unescape)
    value = (
        F.when(F.col("vt") == "+Inf", F.lit(float("inf")))
        .when(F.col("vt") == "-Inf", F.lit(float("-inf")))
        .otherwise(F.col("vt").try_cast("double"))
    )
    return lines.select("name", F.map_from_arrays(keys, vals).alias("labels"), "ts", value.alias("value"))
