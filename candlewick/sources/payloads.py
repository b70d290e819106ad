"""Forecast request bodies: parsing and validation.

A body is parsed as ``map<string,string>``: Spark's JSON reader returns the
raw text of every non-string value, so a field can be told absent (no key),
null (key with null) or of the wrong type (text that does not cast).  Lists
are parsed again into ``array<string>`` and candles into
``array<map<string,string>>``.

Every check runs on the arrays of one item with higher-order functions
(``transform``, ``exists``, ``array_position``), so validation needs no
shuffle: an item is at most 2,048 candles and 512 future times, and each row
is checked where it was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import json_object

SINGLE_PATH = "/v1/predict/single"
BATCH_PATH = "/v1/predict/batch"

MAX_CANDLES = 2048
MAX_HORIZON = 512

# Service defaults of the five forecast parameters.
DEFAULT_PARAMS = {"pred_len": 120, "temperature": 1.0, "top_k": 0, "top_p": 0.9, "sample_count": 1}
INT_PARAMS = ["pred_len", "top_k", "sample_count"]
PARAM_ORDER = ["pred_len", "temperature", "top_k", "top_p", "sample_count"]

# Validation rules in the order they are reported; the first one an item breaks is its error.
RULES = [
    "malformed_json",
    "empty_batch",
    "missing_field",
    "wrong_type",
    "size",
    "price_range",
    "volume_range",
    "ohlc",
    "length_mismatch",
    "history_order",
    "horizon_order",
    "horizon_follows",
    "override_range",
    "pred_len_mismatch",
]
RANK = {r: i + 1 for i, r in enumerate(RULES)}

PRICES = ["open", "high", "low", "close"]
QUANTITIES = ["volume", "amount"]

NUMBER = r'^"?\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity)))\s*"?$'
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}"
LARGEST_INT = 2**31 - 1

VIOLATION_TYPE = "struct<error:string,rank:int,index:int,field:string>"


def number(text: Column) -> Column:
    """A JSON number or numeric string as double; null when it is neither.

    Spark writes the NaN and Infinity tokens back as quoted text, so one
    level of quotes may stand around the number.  Its cast also takes suffixes
    and hexadecimal digits, hence the pattern.
    """
    return F.regexp_extract(text, NUMBER, 1).try_cast("double")


def instant(text: Column) -> Column:
    """ISO 8601 date and time with Z, an offset, or none (read as UTC); null for anything shorter."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def pinned(df: DataFrame, **cols: Column) -> DataFrame:
    """Adds columns that later filters read without computing them again.

    Catalyst pushes a filter below the projection that defines its column by
    substituting the definition, so a filter on a parsed field would parse a
    1 MB body once more inside the filter.  A generator output is not
    substituted: the columns come out of ``inline`` of a one-element array and
    filters on them stay above it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def classify_bodies(payloads: DataFrame) -> DataFrame:
    """Adds ``body_map``, ``is_batch``, ``items_text`` and ``problem``.

    ``problem`` is null for a usable body, else ``empty``, ``invalid_json``,
    ``not_object`` (not an object, or a batch without an items list) or
    ``empty_batch``.
    """
    out = payloads.withColumn("body_map", json_object("body"))
    out = out.withColumn("is_batch", F.col("path") == BATCH_PATH)
    out = out.withColumn("items_text", F.when(F.col("is_batch"), F.from_json(F.col("body_map").getItem("items"), "array<string>")))
    body = F.col("body")
    wrapped = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"end":"end"}')), "struct<v:string,end:string>")
    valid_json = (wrapped.getField("end") == "end") & (wrapped.getField("v").isNotNull() | (F.trim(body) == "null"))
    problem = (
        F.when(body.isNull() | (F.trim(body) == ""), F.lit("empty"))
        .when(F.col("body_map").isNull() & ~F.coalesce(valid_json, F.lit(False)), F.lit("invalid_json"))
        .when(F.col("body_map").isNull(), F.lit("not_object"))
        .when(F.col("is_batch") & F.col("items_text").isNull(), F.lit("not_object"))
        .when(F.col("is_batch") & (F.size("items_text") == 0), F.lit("empty_batch"))
    )
    return pinned(out, problem=problem)


def quarantine(classified: DataFrame) -> DataFrame:
    bad = classified.where(F.col("problem").isin("empty", "invalid_json", "not_object"))
    return bad.select("payload_id", "path", F.col("problem").alias("reason"), F.octet_length("body").cast("long").alias("body_bytes"))


def explode_items(classified: DataFrame, keep_bad: bool = False) -> DataFrame:
    """One row per request item of every usable body, with the item parsed as a map.

    A single body is item 0; a batch body gives items ``0..n-1`` in body
    order.  Each JSON text is parsed once: the body, then its items list, then
    each item.  With ``keep_bad`` a payload that has no items (malformed or
    an empty batch) keeps one row with a null item and its ``problem``, so
    that one pass over the bodies serves item and payload results alike.
    """
    maps = F.when(
        F.col("problem").isNull(),
        F.when(F.col("is_batch"), F.transform("items_text", lambda t: F.from_json(t, "map<string,string>"))).otherwise(
            F.array(F.col("body_map"))
        ),
    )
    size = F.when(F.col("is_batch"), F.size("items_text")).otherwise(F.lit(1))
    rows = classified.select(
        "payload_id", "path", "received_at", "problem", size.alias("batch_size"), F.posexplode_outer(maps).alias("item", "m")
    )
    keep = F.col("item").isNotNull() | (F.col("problem").isNotNull() if keep_bad else F.lit(False))
    return rows.where(keep).select("payload_id", "path", "received_at", "item", "m", "batch_size", "problem")


def _has(m: Column, key: str) -> Column:
    """Whether a key is there with a value; null counts as absent."""
    return m.getItem(key).isNotNull()


def typed_items(items: DataFrame) -> DataFrame:
    """Typed columns of each item: candles as structs, times as timestamps, overrides as numbers."""
    m = F.col("m")
    candle_maps = F.from_json(m.getItem("candles"), "array<map<string,string>>")
    ts_text = F.from_json(m.getItem("timestamps"), "array<string>")
    pts_text = F.from_json(m.getItem("prediction_timestamps"), "array<string>")
    ov = F.from_json(m.getItem("overrides"), "map<string,string>")

    def candle(c: Column) -> Column:
        fields = [number(c.getItem(f)).alias(f) for f in PRICES + QUANTITIES]
        raw_null = [c.getItem(f).isNull().alias(f"{f}_null") for f in PRICES + QUANTITIES]
        wrong = F.lit(False)
        for f in PRICES + QUANTITIES:
            wrong = wrong | (c.getItem(f).isNotNull() & number(c.getItem(f)).isNull())
        return F.struct(*fields, *raw_null, wrong.alias("wrong"))

    problem = F.col("problem") if "problem" in items.columns else F.lit(None).cast("string")
    out = items.select(
        "payload_id",
        "path",
        "received_at",
        "item",
        "batch_size",
        problem.alias("problem"),
        m.isNotNull().alias("is_object"),
        m.getItem("series_id").alias("series_id"),
        _has(m, "series_id").alias("has_series_id"),
        _has(m, "candles").alias("has_candles"),
        _has(m, "timestamps").alias("has_timestamps"),
        _has(m, "prediction_timestamps").alias("has_horizon"),
        _has(m, "overrides").alias("has_overrides"),
        (m.getItem("candles").isNotNull() & candle_maps.isNull()).alias("candles_not_list"),
        (m.getItem("timestamps").isNotNull() & ts_text.isNull()).alias("ts_not_list"),
        (m.getItem("prediction_timestamps").isNotNull() & pts_text.isNull()).alias("pts_not_list"),
        (m.getItem("overrides").isNotNull() & ov.isNull()).alias("ov_not_object"),
        F.transform(candle_maps, candle).alias("candles"),
        ts_text.alias("ts_text"),
        pts_text.alias("pts_text"),
        F.transform(ts_text, instant).alias("ts"),
        F.transform(pts_text, instant).alias("pts"),
        ov.alias("ov"),
    )
    return out


def _first(arr: Column, pred) -> Column:
    """0-based index of the first element satisfying ``pred``, else null."""
    pos = F.array_position(F.transform(arr, pred), True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def _first_i(arr: Column, pred) -> Column:
    """Like :func:`_first` for a predicate of (element, index)."""
    pos = F.array_position(F.transform(arr, pred), True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def _v(rule: str, cond: Column, index: Column | None, field: Column | str) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    idx = index if index is not None else F.lit(None).cast("int")
    return F.when(cond, F.struct(F.lit(rule).alias("error"), F.lit(RANK[rule]).alias("rank"), idx.alias("index"), f.alias("field")))


def _price_ok(c: Column, f: str) -> Column:
    v = c.getField(f)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & (v > 0)


def _price_bad(c: Column) -> Column:
    """A price that is absent, null, or numeric but not a finite positive number."""
    bad = F.lit(False)
    for f in PRICES:
        v = c.getField(f)
        bad = bad | c.getField(f"{f}_null") | (v.isNotNull() & ~_price_ok(c, f))
    return bad


def _qty_bad(c: Column) -> Column:
    bad = F.lit(False)
    for f in QUANTITIES:
        v = c.getField(f)
        bad = bad | (v.isNotNull() & (F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | (v < 0)))
    return bad


def _ohlc_bad(c: Column) -> Column:
    ok = _price_ok(c, "open") & _price_ok(c, "high") & _price_ok(c, "low") & _price_ok(c, "close")
    o, h, lo, cl = (c.getField(x) for x in PRICES)
    return ok & ((lo > F.least(o, cl)) | (h < F.greatest(o, cl)) | (lo > h))


def _not_ascending(arr: Column) -> Column:
    return _first_i(arr, lambda x, i: (i > 0) & F.coalesce(x <= F.get(arr, i - 1), F.lit(False)))


def _override(ov: Column, name: str) -> Column:
    return number(ov.getItem(name))


def _override_wrong(ov: Column) -> Column:
    wrong = F.lit(False)
    for name in PARAM_ORDER:
        raw = ov.getItem(name)
        v = number(raw)
        bad = raw.isNotNull() & v.isNull()
        if name in INT_PARAMS:
            bad = bad | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | (v != F.rint(v))
        wrong = wrong | F.coalesce(bad, F.lit(False))
    return wrong


def item_violations(typed: DataFrame) -> DataFrame:
    """Adds ``violations``: every rule the item breaks, with its first index and field."""
    c = F.col("candles")
    ts, pts = F.col("ts"), F.col("pts")
    batch = F.col("path") == BATCH_PATH

    missing = (
        F.when(~F.col("has_candles"), F.lit("candles"))
        .when(~F.col("has_timestamps"), F.lit("timestamps"))
        .when(~F.col("has_horizon"), F.lit("prediction_timestamps"))
        .when(batch & ~F.col("has_series_id"), F.lit("series_id"))
    )
    bad_candle = _first(c, lambda x: x.getField("wrong") | x.isNull())
    bad_ts = _first_i(ts, lambda x, i: x.isNull())
    bad_pts = _first_i(pts, lambda x, i: x.isNull())
    ov = F.col("ov")
    wrong_field = (
        F.when(F.col("candles_not_list") | bad_candle.isNotNull(), F.lit("candles"))
        .when(F.col("ts_not_list") | bad_ts.isNotNull(), F.lit("timestamps"))
        .when(F.col("pts_not_list") | bad_pts.isNotNull(), F.lit("prediction_timestamps"))
        .when(F.col("ov_not_object") | F.coalesce(_override_wrong(ov), F.lit(False)), F.lit("overrides"))
    )
    wrong_index = (
        F.when(wrong_field == "candles", bad_candle)
        .when(wrong_field == "timestamps", bad_ts)
        .when(wrong_field == "prediction_timestamps", bad_pts)
    )
    size_field = (
        F.when((F.size(c) < 1) | (F.size(c) > MAX_CANDLES), F.lit("candles"))
        .when(F.size(ts) < 1, F.lit("timestamps"))
        .when((F.size(pts) < 1) | (F.size(pts) > MAX_HORIZON), F.lit("prediction_timestamps"))
    )
    price_i = _first(c, lambda x: x.isNotNull() & _price_bad(x))
    qty_i = _first(c, lambda x: x.isNotNull() & _qty_bad(x))
    ohlc_i = _first(c, lambda x: x.isNotNull() & _ohlc_bad(x))
    hist_i = _not_ascending(ts)
    hor_i = _not_ascending(pts)
    follows_bad = F.coalesce(F.get(pts, 0) <= F.try_element_at(ts, F.lit(-1)), F.lit(False)) & (F.size(ts) > 0) & (F.size(pts) > 0)

    def positive(name: str) -> Column:
        v = _override(ov, name)
        return v.isNull() | (~F.isnan(v) & (v > 0))

    top_k, top_p = _override(ov, "top_k"), _override(ov, "top_p")
    range_bad = ~(
        positive("pred_len")
        & positive("sample_count")
        & positive("temperature")
        & (top_k.isNull() | (top_k >= 0))
        & (top_p.isNull() | (~F.isnan(top_p) & (top_p > 0) & (top_p <= 1)))
    )
    for name in INT_PARAMS:
        range_bad = F.coalesce(range_bad, F.lit(False)) | F.coalesce(_override(ov, name) > LARGEST_INT, F.lit(False))
    pred_len = _override(ov, "pred_len")
    mismatch = pred_len.isNotNull() & pts.isNotNull() & (pred_len != F.size(pts))

    vs = F.array(
        _v("missing_field", missing.isNotNull(), None, missing),
        _v("wrong_type", wrong_field.isNotNull(), wrong_index, wrong_field),
        _v("size", size_field.isNotNull(), None, size_field),
        _v("price_range", price_i.isNotNull(), price_i, "candles"),
        _v("volume_range", qty_i.isNotNull(), qty_i, "candles"),
        _v("ohlc", ohlc_i.isNotNull(), ohlc_i, "candles"),
        _v("length_mismatch", c.isNotNull() & ts.isNotNull() & (F.size(c) != F.size(ts)), None, "timestamps"),
        _v("history_order", hist_i.isNotNull(), hist_i, "timestamps"),
        _v("horizon_order", hor_i.isNotNull(), hor_i, "prediction_timestamps"),
        _v("horizon_follows", follows_bad, None, "prediction_timestamps"),
        _v("override_range", ov.isNotNull() & F.coalesce(range_bad, F.lit(False)), None, "overrides"),
        _v("pred_len_mismatch", F.coalesce(mismatch, F.lit(False)), None, "overrides"),
    )
    not_object = _v("missing_field", F.lit(True), None, "candles")
    vs = (
        F.when(F.col("problem").isNotNull(), F.array(_payload_violation()))
        .when(~F.col("is_object"), F.array(not_object))
        .otherwise(F.filter(vs, lambda x: x.isNotNull()))
    )
    return pinned(typed, violations=vs)


def _payload_violation() -> Column:
    """Violation of a payload with no items: an empty batch, or a body that is not a request object."""
    empty = F.col("problem") == "empty_batch"
    return F.struct(
        F.when(empty, F.lit("empty_batch")).otherwise(F.lit("malformed_json")).alias("error"),
        F.when(empty, F.lit(RANK["empty_batch"])).otherwise(F.lit(RANK["malformed_json"])).alias("rank"),
        F.lit(None).cast("int").alias("index"),
        F.when(empty, F.lit("items")).otherwise(F.lit("body")).alias("field"),
    )


def validated_items(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(classified payloads, validated rows)``.

    The validated rows are one per request item plus one per payload without
    items (``item`` null), each with its ``violations``.
    """
    classified = classify_bodies(payloads)
    items = item_violations(typed_items(explode_items(classified, keep_bad=True)))
    return classified, items


def violations(items: DataFrame) -> DataFrame:
    """Every violation: ``payload_id, item, error, rank, index, field``."""
    per_item = items.select("payload_id", "item", F.explode_outer("violations").alias("v")).where(F.col("v").isNotNull())
    return per_item.select("payload_id", "item", "v.error", "v.rank", "v.index", "v.field")


def first_violation(vs: Column) -> Column:
    """The violation of lowest rank in an array of violations, or null."""
    ordered = F.array_sort(vs, lambda a, b: a.getField("rank") - b.getField("rank"))
    return F.when(F.size(vs) > 0, F.try_element_at(ordered, F.lit(1)))


def resolved_params(items: DataFrame) -> DataFrame:
    """The five forecast parameters of each item: override when present and not null, else the default.

    ``pred_len`` is the horizon length, which sets how many points are produced.
    """
    return with_params(items).select("payload_id", "item", *PARAM_ORDER)


def with_params(items: DataFrame) -> DataFrame:
    """Items with the five resolved parameters added as columns."""
    ov = F.col("ov")
    cols = []
    for name in PARAM_ORDER:
        if name == "pred_len":
            v = F.size("pts").cast("int")
        else:
            raw = _override(ov, name)
            v = F.coalesce(raw, F.lit(float(DEFAULT_PARAMS[name])))
            v = v.try_cast("int") if name in INT_PARAMS else v.cast("double")
        cols.append(v.alias(name))
    return items.select("*", *cols)
