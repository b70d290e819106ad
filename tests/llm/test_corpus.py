"""Archives, shards, benchmark leaks, the language model and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import leaks, maxent, shards, warc


def digest(payload: str | None) -> str:
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    tricky = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [(5, "<p>é</p>"), (3, "<p>é</p>"), (9, "<p>é</p>"), (9, "<p>é</p>"), (1, None), (2, ""), (4, tricky), (None, tricky), (6, "x" * 300_000)]
    rows = [(i, f"http://example.test/{i}\r\nX: y", h, "more") for i, h in html] + [(7, None, "only", "more")]
    return rows, spark.createDataFrame(rows, "page_id bigint, url string, html string, row string").repartition(4)


def records(spark, pages, path, **options) -> list[tuple]:
    warc.write_archives(pages, path, **options)
    found = warc.read_archives(spark, path).collect()
    assert all(r.digest_ok for r in found if r.record_type == "response")
    return sorted(
        ((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found),
        key=lambda r: tuple(math.inf if x is None else x for x in (r[0], r[4])) + (r[3],),
    )


def test_archives_store_each_payload_once(spark, pages, scratch):
    rows, table = pages
    got = records(spark, table, f"{scratch}/archives")
    assert [r[:3] for r in got] == sorted(
        ((i, len((h or "").encode()), digest(h)) for i, _, h, _ in rows), key=lambda r: math.inf if r[0] is None else r[0]
    )
    revisits = [(r[0], r[4]) for r in got if r[3] == "revisit"]
    assert revisits == [(2, 1), (5, 3), (9, 3), (9, 3), (None, 4)]


def test_small_payloads_are_stored_each_time(spark, pages, scratch):
    got = records(spark, pages[1], f"{scratch}/archives", min_bytes=20)
    assert [(r[0], r[4]) for r in got if r[3] == "revisit"] == [(None, 4)]


def test_equal_rows_have_one_original(spark, scratch):
    rows = spark.createDataFrame([(1, "u", "same")] * 5, "page_id bigint, url string, html string").repartition(3)
    got = records(spark, rows, f"{scratch}/archives")
    assert Counter(r[3] for r in got) == {"response": 1, "revisit": 4}


def test_no_pages_no_records(spark, pages, scratch):
    assert records(spark, pages[1].limit(0), f"{scratch}/archives") == []


@pytest.mark.parametrize("limit", [400, 5_000, 10**9])
def test_every_shard_fits_and_shards_are_disjoint(spark, limit):
    rows = [(i if i % 3 else 7, 40 + i % 90) for i in range(900)] + [(None, None), (7, 600), (1000, 0)]
    table = spark.createDataFrame(rows, "key bigint, size bigint").repartition(4)
    got = shards.assign_shards(table, "key", "size", limit).collect()
    assert Counter((r.key, r["size"]) for r in got) == Counter(rows)
    weight, count = Counter(), Counter(r.shard for r in got)
    for r in got:
        weight[r.shard] += r["size"] or 0
    for r in got:
        assert (r.shard_bytes, r.shard_rows, r.shard_depth) == (weight[r.shard], count[r.shard], len(r.shard))
        assert weight[r.shard] <= limit or count[r.shard] == 1
    names = sorted(count)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:
        parent = sum(w for other, w in weight.items() if name and other.startswith(name[:-1]))
        assert not name or parent > limit


def test_sharded_files_hold_all_documents(spark, docs, scratch):
    shards.write_shards(docs, f"{scratch}/shards", "doc_id", "text", limit=20_000)
    again = spark.read.parquet(f"{scratch}/shards")
    assert again.select("shard").distinct().count() > 1
    assert again.drop("shard").exceptAll(docs).count() == 0 == docs.count() - again.count()
    assert shards.assign_shards(docs.limit(0), "doc_id", "n_chars").count() == 0


ITEM = [f"term{i}" for i in range(30)]


def test_leaks_are_found_and_near_misses_left(spark):
    draw = random.Random(4)

    def filler(n: int) -> list[str]:
        return [f"w{draw.randrange(4000)}" for _ in range(n)]

    items = spark.createDataFrame(
        [(1, " ".join(ITEM[:24]), " ".join(ITEM[24:])), (1, " ".join(ITEM[:24]), " ".join(ITEM[24:])), (2, "", ""), (3, None, None), (4, "term1 w5", "zz")],
        "item_id bigint, question string, answer string",
    )
    shuffled = draw.sample(ITEM, len(ITEM))
    texts = [
        filler(900) + ITEM + filler(50),
        [w.upper() + "," for w in ITEM],
        filler(40) + ITEM[:24] + filler(500),
        filler(40) + ITEM[24:] + filler(40),
        shuffled,
        [ITEM[k // 40] if k % 40 == 0 else f"x{k}" for k in range(1200)],
        filler(5000),
        [],
    ]
    rows = [(i, " ".join(t), "kept") for i, t in enumerate(texts)] + [(None, None, "kept")]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string, item_id string"), items)
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect() if r.leaks} == {0: [1, 1], 1: [1, 1]}
    assert found.filter("item_id = 'kept'").count() == len(rows)
    assert leaks.find_leaks(found.drop("leaks"), items.limit(0)).filter(F.size("leaks") > 0).count() == 0


def test_best_passage_is_found_behind_a_stray_run():
    question, answer = ITEM[:24], ITEM[24:]
    index = leaks.ItemIndex([(1, " ".join(question), " ".join(answer))])
    partial = question + answer[:4]
    far = [f"x{k}" for k in range(100)]
    stray = ITEM[:3] + [f"y{k}" for k in range(20)]
    assert index.verify(partial + far, 0) == (1.0, 0.5)
    assert index.verify(partial + far + stray + ITEM, 0) == (1.0, 1.0)


def test_blocks_and_several_indexes_lose_no_item(spark, monkeypatch):
    monkeypatch.setattr(leaks, "ITEMS_PER_INDEX", 90)
    items = [(i, " ".join(f"q{i}n{k}" for k in range(9)) + " the of", f"a{i} b{i} c{i}") for i in range(200)]
    docs = spark.createDataFrame([(i, f"the {q} {a} of") for i, q, a in items], "doc_id bigint, text string")
    table = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    got = leaks.find_leaks(docs, table).select("doc_id", F.inline("leaks")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(200)]


def topical(n: int) -> list[tuple]:
    """Made-up texts in two vocabularies, so that a word tells which words follow."""
    draw = random.Random(5)
    return [
        (i, " ".join(f"{'ab'[i % 2]}{int(draw.paretovariate(0.7)) % 900}{'ing' if i % 2 else 'ed'}" for _ in range(60)))
        for i in range(n)
    ]


def test_scores_on_held_out_texts(spark):
    rows = topical(400) + [(900, None), (901, ""), (None, "A1ed a1ED"), (3, "a1ed"), (3, "a1ed")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    held_out = F.col("doc_id") % 4 == 3
    got = maxent.score_texts(table, held_out).collect()
    tokens = [(i, i is not None and i % 4 == 3, [*(t or "").lower().split(), None]) for i, t in rows]
    counts = Counter(w for _, held, ws in tokens if not held for w in ws)
    total, kinds = sum(counts.values()), len(counts)

    def base(ws):
        return sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws)

    def order(row):
        return -1 if row[0] is None else row[0], row[2], row[3]

    want = sorted(((i, held, len(ws), sum(counts[w] > 0 for w in ws), total, base(ws)) for i, held, ws in tokens), key=order)
    assert [tuple(r)[:5] for r in sorted(got, key=order)] == [w[:5] for w in want]
    assert np.allclose(sorted(r.base_score for r in got), sorted(w[5] for w in want))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
    assert all(r.score < 0 for r in got)


def test_rare_words_are_counted_by_a_join(spark, monkeypatch):
    table = spark.createDataFrame(topical(40), "doc_id bigint, text string")
    whole = maxent.score_texts(table, F.lit(False)).collect()
    monkeypatch.setattr(maxent, "SENT_WORDS", 450)
    parts = maxent.score_texts(table, F.lit(False)).collect()
    assert np.allclose(*[sorted(r.base_score for r in x) for x in (whole, parts)])
    assert np.allclose(*[sorted(r.score for r in x) for x in (whole, parts)])


def test_model_is_a_distribution():
    draw = np.random.default_rng(1)
    n = 300
    cluster = draw.integers(0, maxent.CLUSTERS - 3, n)
    tree = maxent.Tree.of(draw.pareto(1, n) + 1, cluster)
    model = maxent.Model.empty(tree, n)
    model.weights[:] = draw.normal(size=len(model.weights))
    for last, before in draw.integers(0, n, (20, 2)):
        log_p = model.log_probability(np.full(n, last), np.full(n, before), np.arange(n))
        assert np.isclose(np.exp(log_p).sum(), 1)


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("group_tokens", [2_000_000, 9_000])
def test_each_word_tells_the_next(spark, monkeypatch, distance, group_tokens):
    """Every word has one follower, at some distance; all words are alike in ending and frequency."""
    monkeypatch.setattr(maxent, "GROUP_TOKENS", group_tokens)
    draw = random.Random(6)
    follower = draw.sample(range(1000), 1000)
    rows = []
    for i in range(1500):
        words = [draw.randrange(1000) for _ in range(distance)]
        while len(words) < 40:
            words.append(follower[words[-distance]])
        rows.append((i, " ".join(f"{w}word" for w in words)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    held = [r for r in maxent.score_texts(table, F.col("doc_id") % 5 == 0).collect() if r.held_out]
    assert sum(r.score - r.base_score for r in held) > 1.0 * sum(r.n_tokens for r in held)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert maxent.score_texts(table.limit(0), F.lit(False)).count() == 0
    row = maxent.score_texts(table, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_pipeline_takes_odd_tables(spark, docs, scratch):
    import corpus_pipeline

    docs.drop("row").write.parquet(f"{scratch}/documents.parquet")
    passage = "\n".join(docs.filter("doc_id = 8").first().text.split("\n")[2:5])
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table, columns = spark.read.parquet(f"{scratch}/documents.parquet"), docs.drop("row").columns
    counts = [table.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch, stage.__name__)
        stage(spark, table, scratch).write.parquet(path)
        table = spark.read.parquet(path)
        assert table.columns == columns
        counts.append(table.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 8
    left = {r.doc_id for r in table.collect()}
    assert 8 not in left and {5, 6, 9, 10, 11} <= left
    assert len(left & {20, 21, None, *range(30, 36)}) == 1
    result = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in result.collect()} == left
    assert corpus_pipeline.STAGES[-1][1](spark, table.limit(0), scratch).count() == 0
