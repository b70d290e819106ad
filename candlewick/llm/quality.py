"""Line-first text cleaning with built-in expressions only.

Each line is judged on its own: lines that are menus, boilerplate, symbol
noise or loose fragments go, and a document goes when too much of its text
went with them.  Whole-text statistics (repeated lines, repeated three-word
windows, symbols) reject a document before its lines are looked at.

Everything is computed inside the row, so the job has no shuffle and one
source or one repeated text cannot overload a task.  Cost grows with
``n log n`` in the words of a text.

Defined results: a null or empty text has no words and is rejected; a text
that only repeats one line is rejected by its repeated windows; rows are
never merged, so repeated rows give repeated results; all input columns are
kept, and the added statistics sit in one struct column whose name the caller
chooses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.texts import SPACE, WORD, bind, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"

#: Marks that close a sentence, a quotation or a list lead-in.
LINE_END = r"[.!?:;,…。！？\"'”’»)\]]\s*$"
#: Separators of menu entries, and arrows of bread-crumb trails.
MENU_MARK = r"\s[|»›•·>]\s"
#: Notices that sites repeat on every page.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie policy|"
    r"(accept|use|uses) cookies|enable javascript|subscribe to our|sign up for our|"
    r"click here to|share on (facebook|twitter)|skip to (main )?content"
)
#: An unpunctuated line this short is a heading or a fragment, not prose.
FRAGMENT_WORDS = 12
#: Menus have several separators; one alone may be punctuation.
MENU_MARKS = 3
#: A document stays while at least this share of its words stays.
MIN_KEPT_PERCENT = 50


def repeated_words(tokens: Column, window: int = 3) -> Column:
    """How many words lie in ``window``-word runs that occur twice or more.

    Runs are sorted by hash with their position, so equal runs are neighbours;
    the covered words are counted from the sorted positions.
    """

    def runs(w: Column) -> Column:
        return F.when(
            F.size(w) >= window,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - window),
                lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("h"), i.alias("i")),
            ),
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))

    def repeated(s: Column) -> Column:
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))

        return F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    return bind(F.sort_array(bind(tokens, runs)), lambda s: bind(F.sort_array(repeated(s)), covered))


def line_fails(line: Column, n_words: Column) -> Column:
    """Whether a line is a menu, a notice, symbol noise or a loose fragment."""
    return (
        (F.regexp_count(line, F.lit(MENU_MARK)) >= MENU_MARKS)
        | line.rlike(BOILERPLATE)
        | (2 * F.regexp_count(line, F.lit(SYMBOLS)) > n_words)
        | ((n_words < FRAGMENT_WORDS) & ~line.rlike(LINE_END))
    )


def text_quality(text: Column) -> Column:
    """Struct of the statistics, the verdict and the cleaned text of one text."""
    text = F.coalesce(text, F.lit(""))

    def judge(t: Column) -> Column:
        lines = F.transform(
            F.split(t, "\n"),
            lambda x: bind(
                F.regexp_count(x, F.lit(WORD)),
                lambda n: F.struct(x.alias("line"), n.alias("n"), ((n > 0) & line_fails(x, n)).alias("fails")),
            ),
        )
        return bind(
            F.struct(
                words(t).alias("w"),
                lines.alias("lines"),
                (F.char_length(t) - F.regexp_count(t, F.lit(SPACE))).cast("long").alias("word_chars"),
                F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            ),
            summary,
        )

    def summary(s: Column) -> Column:
        worded = F.transform(F.filter(s["lines"], lambda x: x["n"] > 0), lambda x: x["line"])
        stays = F.filter(s["lines"], lambda x: ~x["fails"])
        return F.struct(
            F.size(s["w"]).cast("long").alias("n_words"),
            s["word_chars"].alias("word_chars"),
            s["n_symbols"].alias("n_symbols"),
            bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(s["w"]).alias("n_repeat_words"),
            F.aggregate(stays, F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("n_kept_words"),
            F.concat_ws("\n", F.transform(stays, lambda x: x["line"])).alias("clean_text"),
        )

    return bind(text, judge)


def clean_lines(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Every row of ``docs`` with a struct column of statistics, verdict and cleaned text.

    The struct is put out by a generator, so that a filter on the verdict is
    not copied below it and the text is read once.
    """
    measured = docs.select("*", F.explode(F.array(text_quality(F.col(text)))).alias(into))
    m = F.col(into)
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    kept = ~failed & (100 * m["n_kept_words"] >= MIN_KEPT_PERCENT * m["n_words"])
    return measured.withColumn(into, m.withField("base_failed", failed).withField("kept", kept))
