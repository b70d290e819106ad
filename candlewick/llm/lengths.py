"""Token totals for every context limit from one exact histogram of text lengths.

Texts are encoded once and reduced to (length, documents): a table that has at
most as many rows as there are different lengths.  Its running sums answer, for
any limit, how many documents fit, how many tokens remain after truncation, and
every quantile.

Defined results: a null or empty text has length 0; an empty table gives an
empty histogram; repeated rows count each time; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm import arrays
from candlewick.llm.tokens import text_encoder


def length_histogram(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """How many documents have each encoded length: (n_tokens, n_docs)."""
    arrays.ready(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(folder)
        for block in arrays.text_blocks(batches, "text"):
            length, count = np.unique(encoder.lengths(block.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(count)], ["n_tokens", "n_docs"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(measure, "n_tokens bigint, n_docs bigint")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For every length taken as context limit: what fits, what is cut, and its quantile.

    Between two listed limits nothing changes but ``kept_tokens``, which grows
    by ``longer_docs`` per token, so the rows answer every limit.
    """
    up = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (
        histogram.withColumn("fitting_docs", F.sum("n_docs").over(up))
        .withColumn("fitting_tokens", F.sum(tokens).over(up))
        .withColumn("longer_docs", F.coalesce(F.sum("n_docs").over(after), F.lit(0)))
        .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(after), F.lit(0)))
        .withColumn("quantile", F.col("fitting_docs") / F.sum("n_docs").over(whole))
        .select(
            F.col("n_tokens").alias("context_limit"),
            "n_docs",
            "fitting_docs",
            "longer_docs",
            "quantile",
            (F.col("fitting_tokens") + F.col("longer_tokens")).alias("total_tokens"),
            (F.col("fitting_tokens") + F.col("longer_docs") * F.col("n_tokens")).alias("kept_tokens"),
            (F.col("longer_tokens") - F.col("longer_docs") * F.col("n_tokens")).alias("cut_tokens"),
        )
    )
