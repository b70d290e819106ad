"""Text quality, near copies and repeated passages against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlewick.llm import components, jaccard, quality, repeats
from candlewick.session import checkpoint_root, fewer_parts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 1 << 63


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def statistics(text: str | None) -> tuple:
    w = words(text)
    runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    counts = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_text_statistics_match_brute_force(docs, documents):
    q = F.col("quality")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = quality.clean_lines(docs).select(*[q[n] for n in names]).collect()
    assert sorted(map(tuple, got)) == sorted(statistics(d[1]) for d in documents)


def test_lines_go_first_and_documents_with_little_left_follow(spark):
    good = "\n".join(" ".join(f"word{i}of{line}" for i in range(14)) + "." for line in range(6))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, good), (2, f"{menu}\n{good}\nAll rights reserved by nobody"), (3, "\n".join([menu + str(i) for i in range(30)]))]
    judged = quality.clean_lines(spark.createDataFrame(rows, "id int, text string"))
    got = {r.id: r.quality for r in judged.collect()}
    assert got[1].kept and got[1].clean_text == good
    assert got[2].kept and got[2].clean_text == good
    assert not got[3].kept


def test_cleaning_keeps_every_row_and_column(docs):
    judged = quality.clean_lines(docs)
    assert judged.columns == [*docs.columns, "quality"]
    assert judged.count() == docs.count()
    assert quality.clean_lines(docs.limit(0)).count() == 0


def components_of(rows: list[tuple], width: int, num: int, den: int) -> list[tuple]:
    sets = []
    for i, text, *_ in rows:
        w = words(lower(text))
        runs = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
        sets.append((LAST if i is None else i, runs))
    label = [i for i, _ in sets]
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if den * len(sets[a][1] & sets[b][1]) >= num * len(sets[a][1] | sets[b][1]) > 0
    ]
    while True:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return sorted((i, len(s), c) for (i, s), c in zip(sets, label, strict=True))


@pytest.mark.parametrize("width,num,den", [(4, 85, 100), (5, 80, 100), (1, 50, 100)])
def test_links_match_brute_force(docs, documents, width, num, den):
    got = jaccard.link_documents(docs, width=width, num=num, den=den).collect()
    assert sorted((LAST if a is None else a, b, LAST if c is None else c) for a, b, c in got) == components_of(documents, width, num, den)


def test_links_of_many_small_sets_match_brute_force(spark):
    """Small sets often have empty segments, which the one-deletion neighbourhoods must make up for."""
    import random

    draw = random.Random(3)
    rows = []
    for i in range(400):
        kept = [w for w in range(30) if draw.random() < 0.9]
        rows.append((i, " ".join(f"g{i % 20}w{w}" for w in kept)))
    got = jaccard.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), width=1, num=80).collect()
    assert sorted(map(tuple, got)) == components_of(rows, 1, 80, 100)


def test_empty_table_has_no_links(docs):
    assert jaccard.link_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(5, 5), (3, 2)], "a bigint, b bigint")
    got = dict(map(tuple, components.connected_components(edges).collect()))
    assert got == {i: 0 if i <= 30 else 31 for i in range(61)}


def without_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(LAST if i is None else i, words(t)) for i, t, *_ in rows]
    first: dict[tuple, int] = {}
    for i, w in texts:
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            first[run] = min(i, first.get(run, i))
    out = []
    for i, w in texts:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("window", [13, 5, 1])
def test_repeats_match_brute_force(docs, documents, window):
    left = repeats.remove_repeats(docs, window=window)
    assert left.columns == [*docs.columns, *repeats.ADDED]
    got = [(LAST if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, " ".join(words(r.kept_text))) for r in left.collect()]
    assert sorted(got) == without_repeats(documents, window)


def test_text_without_repeats_is_untouched(spark):
    rows = [(1, "  Odd   spacing\n\n stays "), (2, None)]
    left = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: r.kept_text for r in left.collect()} == dict(rows)
    assert repeats.remove_repeats(left.limit(0)).count() == 0


def test_texts_not_asked_for_are_ruled_out_before_the_shuffle(spark, capsys):
    texts = spark.range(-3000, 3000).selectExpr("id", "'text ' || id AS text")
    wanted = [-2999, -1, 0, 7, 2048]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = jaccard._with_ids(texts, spark.createDataFrame([(i,) for i in [*wanted, 7, 5000]], "id bigint"))
        found.explain()
        assert sorted(found.collect()) == [(i, f"text {i}") for i in wanted]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")


def test_small_graphs_stay_in_few_files(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        found = components.connected_components(chain)
        assert len(found.inputFiles()) == 1
        assert {r.component for r in found.collect()} == {0} and found.count() == 301
    finally:
        spark.conf.unset(coalesce)


def test_small_tables_are_not_spread_over_a_file_per_shuffle_partition(spark, docs):
    thin = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in thin}
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    old = set(root.iterdir())
    for k, v in thin.items():
        spark.conf.set(k, v)
    try:
        assert jaccard.link_documents(docs).count() == repeats.remove_repeats(docs).count() == docs.count()
        large = spark.range(9).groupBy("id").count()
        assert fewer_parts(large, 10**6) is large
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = {p.name: len(list(p.glob("*.parquet"))) for p in root.iterdir() if p not in old}
    assert len(files) > 8 and max(files.values()) <= docs.rdd.getNumPartitions(), files
