"""As-of lookups and counts along time, without comparing pairs.

Both operators mix the rows that ask with the rows that answer and pass over
them once in time order.  Time is cut into pieces, so a key of any size is
spread over tasks; what a piece hands on to the later ones (its last row, its
number of events) is one small row, carried over by a window over the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS

PIECE_S = 3600


def latest_before(
    rows: DataFrame, history: DataFrame, keys: list[str], ts: str = "ts", order: list[str] | None = None, into: str = "latest", piece_s: int = PIECE_S
) -> DataFrame:
    """Adds to each row the newest row of ``history`` with equal keys at or before its own time, as a struct.

    Of history rows with equal keys and times, the one with the largest
    ``order`` columns counts.  The struct is null where there is none; rows
    without a key or time find none.  How old the found row may be is for the
    caller to filter.
    """
    known = history.where(F.col(ts).isNotNull())
    for key in keys:
        known = known.where(F.col(key).isNotNull())
    found = F.struct(*[F.col(c) for c in history.columns if c not in keys])
    tie = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    piece = F.floor(F.unix_micros(ts) / F.lit(piece_s * MICROS)).alias("_piece")
    at = F.unix_micros(ts).alias("_at")
    answers = known.select(*keys, piece, at, F.lit(False).alias("_asks"), tie.alias("_tie"), found.alias(into))
    tie_type = answers.schema["_tie"].dataType
    asks = rows.select(
        *keys, piece, at, F.lit(True).alias("_asks"), F.lit(None).cast(tie_type).alias("_tie"), F.struct(*rows.columns).alias("_row")
    )

    # The last answer before each piece that asks or answers.
    ends = answers.groupBy(*keys, "_piece").agg(F.max_by(into, F.struct("_at", "_tie")).alias("_end"))
    pieces = ends.unionByName(asks.select(*keys, "_piece").distinct(), allowMissingColumns=True)
    pieces = pieces.groupBy(*keys, "_piece").agg(F.first("_end", ignorenulls=True).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = pieces.select(*keys, "_piece", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    carried = carried.where(F.col("_carried").isNotNull())

    mixed = answers.unionByName(asks, allowMissingColumns=True)
    upto = Window.partitionBy(*keys, "_piece").orderBy("_at", "_asks", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = mixed.withColumn(into, F.last(into, ignorenulls=True).over(upto)).where("_asks")
    joined = own.join(carried, [*keys, "_piece"], "left")
    return joined.select("_row.*", F.coalesce(into, "_carried").alias(into))


def count_within(spans: DataFrame, events: DataFrame, counts: dict[str, list[tuple[int, str, str]]], piece_s: int = PIECE_S) -> DataFrame:
    """Adds to each span how many events lie in or before it.

    ``events`` has (kind, u): what happened and when, in microseconds.  Each
    entry of ``counts`` names a column and what it sums: (sign, kind of event,
    bound), where a bound is ``<= column`` or ``< column`` with a time of the
    span.  Events between two times are those up to the end less those before
    the start; spans that overlap another are the starts up to its end less the
    ends before its start.
    """
    numbered = spans.withColumn("_span", F.struct(*spans.columns))
    questions: list[Column] = []
    for name, terms in counts.items():
        for sign, kind, bound in terms:
            relation, column = bound.split()
            # Events stand on even places, so a bound is just after or just before its own time.
            place = F.unix_micros(column) * 2 + (1 if relation == "<=" else -1)
            questions.append(F.struct(F.lit(kind).alias("kind"), place.alias("_place"), F.lit(name).alias("_name"), F.lit(sign).alias("_sign")))
    asks = numbered.select("_span", F.inline(F.array(*questions)))
    happened = events.groupBy("kind", (F.col("u") * 2).alias("_place")).agg(F.count(F.lit(1)).alias("_n"))
    piece = F.floor(F.col("_place") / F.lit(2 * piece_s * MICROS))
    mixed = happened.unionByName(asks, allowMissingColumns=True).withColumn("_piece", piece)
    totals = mixed.groupBy("kind", "_piece").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"))
    earlier = Window.partitionBy("kind").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("kind", "_piece", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy("kind", "_piece").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = mixed.withColumn("_n", F.coalesce(F.sum("_n").over(upto), F.lit(0))).where(F.col("_span").isNotNull())
    value = F.col("_sign") * (F.col("_n") + F.col("_before"))
    found = counted.join(before, ["kind", "_piece"]).groupBy("_span").agg(
        *[F.sum(F.when(F.col("_name") == name, value)).cast("bigint").alias(name) for name in counts]
    )
    return found.select("_span.*", *counts)
