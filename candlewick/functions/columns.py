"""Small Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_COLUMNS = ["open", "high", "low", "close"]
CHANNELS = ["open", "high", "low", "close", "volume", "amount"]

MICROS = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the NaN test
    has to be explicit.
    """
    x = col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def is_positive_finite(c: str | Column) -> Column:
    return F.coalesce(is_finite(c) & (col(c) > 0), F.lit(False))


def bad_quantity(c: str | Column) -> Column:
    """Volume or amount that is present but NaN, infinite or negative. Null is fine."""
    x = col(c)
    return F.coalesce(x.isNotNull() & (~is_finite(x) | (x < 0)), F.lit(False))


def bad_price(*cols: str) -> Column:
    cols = cols or tuple(PRICE_COLUMNS)
    out = F.lit(False)
    for c in cols:
        out = out | ~is_positive_finite(c)
    return out


def ohlc_rule(open_: str = "open", high: str = "high", low: str = "low", close: str = "close") -> Column:
    """First failing bracket rule of a candle, or null when it is a valid candle.

    ``low_above_high`` is listed for completeness; the first two rules imply it.
    """
    o, h, lo, c = F.col(open_), F.col(high), F.col(low), F.col(close)
    return (
        F.when(lo > F.least(o, c), F.lit("low_above_body"))
        .when(h < F.greatest(o, c), F.lit("high_below_body"))
        .when(lo > h, F.lit("low_above_high"))
    )


def interval_seconds(suffix: Column) -> Column:
    """Length in seconds of a series interval code: 1m, 5m, 1h or 1d; null otherwise."""
    return (
        F.when(suffix == "1m", F.lit(60))
        .when(suffix == "5m", F.lit(300))
        .when(suffix == "1h", F.lit(3600))
        .when(suffix == "1d", F.lit(86400))
    )


def request_key(given: str | Column, *source: str | Column) -> Column:
    """The caller's request id when it sent one, else a stable id derived from the source row.

    The derived id is a hash of the row's position and content, so a retry of
    the same job gives the same id.
    """
    derived = F.concat(F.lit("req-"), F.lower(F.hex(F.xxhash64(*[col(c) for c in source]))))
    return F.coalesce(F.nullif(col(given), F.lit("")), derived)


def json_object(text: str | Column) -> Column:
    """A text that is one JSON object and nothing else, as ``map<string,string>``; else null.

    The JSON reader stops after the first value and ignores what follows.  So
    the text is read inside an object that has one more key after it: the key
    is only there, and alone, when the text ends with its own object.
    """
    around = F.concat(F.lit('{"text":'), col(text), F.lit(',"text ends":{}}'))
    read = F.from_json(around, "map<string,map<string,string>>")
    whole = F.transform(
        F.array(read), lambda m: F.when((F.size(m) == 2) & F.map_contains_key(m, "text ends"), F.element_at(m, F.lit("text")))
    )
    return F.get(whole, F.lit(0))
