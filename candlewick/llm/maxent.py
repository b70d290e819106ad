"""A maximum-entropy language model over word n-grams with class-factored softmax, and its scores.

Every text is a row of lower-cased words and one end.  Words seen at least
``LEAST_COUNT`` times are symbols of their own; the others share a symbol with
the words of like ending, within which a word has its share of the counts plus
one, so no word has probability zero.

Symbols stand at the leaves of a binary tree of nested classes: first clusters
by what follows and precedes a word, then ever smaller classes down to the
symbol.  A text's next symbol is predicted by one choice at each class on its
way, from the words before it: the last one, the last two, and the last but one
alone (a skip feature).  Each feature has a hashed weight at each class, on top
of the class's overall odds.

Tokens are dealt to groups by the last word before them, and each group fits and
applies its own weights in one task.  So what the last word and the last two say
is learnt from all their occurrences; what the last but one says alone is learnt
in each group from the tokens there, and depends a little on how many groups
there are.  The number of weights grows with the training tokens, and no task
holds more than its group.  A word with more than a quarter of a group's tokens
is spread over several groups by text, which learn it from a share of its
occurrences each.

Word counts are exact for every word: the most frequent ones are sent to the
tasks, and the rest are joined.

Defined results: a null or empty text is one end; a null id is trained on;
without training texts every word is unknown and each symbol equally likely;
repeated rows are trained on and scored each time; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm import arrays
from candlewick.session import stage_table

#: Frequent words that are clustered by their neighbours; the others follow their ending.
PROFILED_WORDS = 416
ENDINGS = 96
PROFILES = PROFILED_WORDS + ENDINGS
CLUSTERS = 32
#: Occurrences from which on a word is a symbol of its own.
LEAST_COUNT = 3
#: Tokens that one task fits weights to, and weights for each of them.
GROUP_TOKENS = 500_000
TOKEN_WEIGHTS = 4
PASSES = 1
BATCH_TOKENS = 8192
STEP_SIZE = 0.5
#: Observations that each weight's start at zero counts for.
PRIOR = 1.0
#: Words whose counts are sent to the tasks; the others are joined.
SENT_WORDS = 400_000
END = np.uint64(0x5DEECE66D1234567)


@dataclass
class Tokens:
    """Tokens of a block of texts: hash, ending and text of each."""

    hash: np.ndarray
    ending: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, offsets = arrays.text_bytes(texts)
        words = arrays.find_words(data, offsets, lower=True)
        last = [data[np.maximum(words.end - k, words.start)].astype(np.uint64) << np.uint64(8 * k) for k in (1, 2, 3)]
        ending = (arrays.mix(last[0] | last[1] | last[2]) % np.uint64(ENDINGS)).astype(np.int64)
        after = np.cumsum(np.bincount(words.text, minlength=len(texts)))
        owner = np.insert(words.text, after, np.arange(len(texts)))
        return cls(np.insert(words.hash, after, END), np.insert(ending, after, 0), owner)

    def symbols(self, words: np.ndarray, size: int) -> np.ndarray:
        """Place of each token in ``words``, hashes in order, or ``size`` plus its ending."""
        at, known = lookup(words, self.hash)
        return np.where(known, at, size + self.ending)

    def before(self, values: np.ndarray, steps: int, start: int) -> np.ndarray:
        """The value ``steps`` tokens earlier in the same text, or ``start``."""
        out = np.full(len(values), start)
        same = self.text[steps:] == self.text[:-steps]
        out[steps:][same] = values[:-steps][same]
        return out


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` values are in the ordered ``keys``, and whether they are."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _count(texts: DataFrame, cells, name: str) -> DataFrame:
    """Sum over all tokens of how often ``cells(tokens)`` gives each number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in arrays.text_blocks(batches, "text"):
            found = cells(Tokens.of(block.column("text")))
            total = found if total is None else total + found
        if total is not None:
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], [name, "n"])

    return texts.select("text").mapInArrow(count, f"{name} bigint, n bigint").groupBy(name).agg(F.sum("n").alias("n"))


def _dense(counted: DataFrame, size: int) -> np.ndarray:
    """A bounded table of counts on the driver."""
    table = counted.toArrow()
    out = np.zeros(size)
    out[table.column(0).to_numpy()] = table.column(1).to_numpy()
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """(token, ending, n) of every different token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, "text", 4 * arrays.BLOCK_BYTES):
            tokens = Tokens.of(block.column("text"))
            token, first, n = np.unique(tokens.hash, return_index=True, return_counts=True)
            columns = [pa.array(token.view(np.int64)), pa.array(tokens.ending[first]), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["token", "ending", "n"])

    counted = texts.select("text").mapInArrow(count, "token bigint, ending bigint, n bigint")
    return counted.groupBy("token").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of at most ``most`` words: all that are more frequent than the rest."""
    sizes = counts.groupBy("n").count().orderBy(F.desc("n"))
    taken, least = 0, None
    for n, words in sizes.limit(most).toLocalIterator():
        if taken + words > most:
            break
        taken, least = taken + words, n
    table = counts.filter(F.col("n") >= least if least else F.lit(False)).select("token", "n").toArrow()
    token = table["token"].to_numpy().view(np.uint64)
    order = np.argsort(token)
    return token[order], table["n"].to_numpy()[order]


def cluster_symbols(following: np.ndarray) -> np.ndarray:
    """Cluster of each symbol from the counts of neighbouring symbols, by k-means on their profiles."""
    both = np.concatenate([following, following.T], axis=1) + 0.0
    total = both.sum() or 1.0
    expected = both.sum(axis=1, keepdims=True) * both.sum(axis=0, keepdims=True) / total
    profile = np.log((both + 1) / (expected + 1))
    profile /= np.linalg.norm(profile, axis=1, keepdims=True) + 1e-9
    order = np.argsort(-following.sum(axis=1), kind="stable")
    centers = profile[order[:CLUSTERS]].copy()
    for _ in range(20):
        cluster = np.argmax(profile @ centers.T, axis=1)
        for c in range(CLUSTERS):
            if (own := cluster == c).any():
                mean = profile[own].mean(axis=0)
                centers[c] = mean / (np.linalg.norm(mean) + 1e-9)
    return cluster


@dataclass
class Tree:
    """Binary tree of classes.  Nodes below ``size`` are the symbols, the last one is the root."""

    size: int
    #: Twice the number, less ``size``, of the class above each node, plus one if the node is on its right.
    above: np.ndarray
    #: Natural-log odds of the right side of each class, by its number less ``size``.
    odds: np.ndarray
    #: Classes of four levels have their weights side by side: hash of the uppermost, its last four bits the place after it.
    code: np.ndarray

    @classmethod
    def of(cls, mass: np.ndarray, cluster: np.ndarray) -> Tree:
        """Halve the symbols by ``mass``, those of a cluster side by side, until each is alone."""
        size = len(mass)
        order = np.lexsort((-mass, cluster))
        total = np.concatenate([[0.0], np.cumsum(mass[order])])
        parents, odds = np.zeros(2 * size - 1, np.int32), np.zeros(size - 1)
        low, high, node = np.array([0]), np.array([size]), np.array([2 * size - 2])
        free = 2 * size - 2
        code = np.zeros(size - 1, np.uint32)
        top, at, level = node, np.array([1]), 0
        while len(node):
            if level % 4 == 0:
                top, at = node, np.ones(len(node), np.int64)
            code[node - size] = arrays.mix(top.astype(np.uint64)) >> np.uint64(36) << np.uint64(4) | at.astype(np.uint64)
            cut = np.searchsorted(total, (total[low] + total[high]) / 2)
            cut -= total[cut] + total[cut - 1] > total[low] + total[high]
            cut = np.clip(cut, low + 1, high - 1)
            odds[node - size] = np.log((total[high] - total[cut]) / (total[cut] - total[low]))
            above, side = np.concatenate([node, node]), np.repeat([False, True], len(node))
            low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
            inner = high - low > 1
            child = order[low].copy()
            child[inner] = free - 1 - np.arange(inner.sum())
            free -= int(inner.sum())
            parents[child] = 2 * (above - size) + side
            top, at = np.tile(top, 2)[inner], (2 * np.tile(at, 2) + side)[inner]
            low, high, node, level = low[inner], high[inner], child[inner], level + 1
        return cls(size, parents, odds.astype(np.float32), code)

    def choices(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices on the way to some symbols: number of the symbol, class, and whether right is taken."""
        owner, node, root = np.arange(len(symbol)), symbol.astype(np.int64), self.size - 2
        found = []
        while len(node):
            # No index is out of range; "clip" spares the copy that checking them takes.
            way = self.above.take(node, mode="clip")
            class_ = (way >> 1).astype(np.int64)
            found.append((owner, class_, (way & 1).astype(bool)))
            go = np.flatnonzero(class_ != root)
            if len(go) < len(node):
                owner, class_ = owner.take(go, mode="clip"), class_.take(go, mode="clip")
            node = class_ + self.size
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class Model:
    """Hashed weights of (feature, class) pairs, and how much each has been learnt from."""

    tree: Tree
    weights: np.ndarray
    seen: np.ndarray

    @classmethod
    def empty(cls, tree: Tree, tokens: int) -> Model:
        size = 1 << max(20, int(TOKEN_WEIGHTS * tokens - 1).bit_length())
        return cls(tree, np.zeros(size, np.float32), np.full(size, PRIOR, np.float32))

    def features(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Hashes of the last word, the last but one, and both."""
        a, b = last.astype(np.uint64), before.astype(np.uint64)
        kinds = [a, b, (a + np.uint64(1)) << np.uint64(32) | b]
        return np.stack([arrays.mix(x + (np.uint64(k + 1) << np.uint64(60))) for k, x in enumerate(kinds)]).astype(np.uint32)

    def _look(self, last: np.ndarray, before: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        owner, node, right = self.tree.choices(symbol)
        code = self.tree.code.take(node, mode="clip")
        place = code & np.uint32(15)
        code ^= place
        logit = self.tree.odds.take(node, mode="clip")
        slot = np.empty((3, len(node)), np.int64)
        for k, feature in enumerate(self.features(last, before)):
            keys = feature.take(owner, mode="clip")
            keys ^= code
            keys *= np.uint32(0x9E3779B1)
            keys >>= np.uint32(33 - len(self.weights).bit_length())
            keys &= np.uint32(0xFFFFFFF0)
            keys |= place
            slot[k] = keys
            logit += self.weights.take(slot[k], mode="clip")
        return owner, right, slot, logit

    def learn(self, last: np.ndarray, before: np.ndarray, symbol: np.ndarray) -> None:
        """Move each weight by its gradient, the less the more it has been learnt from."""
        _, right, slot, logit = self._look(last, before, symbol)
        error = (right - 1 / (1 + np.exp(-logit))).astype(np.float32)
        squared = error * error
        error *= np.float32(STEP_SIZE)
        for slots in slot:
            np.add.at(self.seen, slots, squared)
            np.add.at(self.weights, slots, error / self.seen.take(slots, mode="clip"))

    def log_probability(self, last: np.ndarray, before: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Natural-log probability of each symbol after the two before it."""
        owner, right, _, logit = self._look(last, before, symbol)
        against = np.where(right, -logit, logit)
        surprise = np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against)))
        return -np.bincount(owner, surprise, len(symbol))


#: Tokens of a group in a block of texts: twice the text's number plus held out, the step from the last word of the
#: token before to that of this one, and two symbols.
PACKED = {"own": np.uint16, "last": np.int32, "before": np.int32, "symbol": np.int32}


def _pack(values: np.ndarray) -> bytes:
    """All first bytes of ``values``, then all second ones: bytes that are alike compress better side by side."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _read(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    planes = (np.frombuffer(x.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1) for x in column)
    return [x.T.copy().view(kind).ravel() for x in planes]


def _deal(tokens: DataFrame, groups: int, spread: np.ndarray, start: int) -> DataFrame:
    """Tokens with the two symbols before them, packed by group and block of texts.

    ``tokens`` has (row, block, nth, held_out, symbols); ``spread`` is the number of groups each last word takes.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
            for first, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                block = batch.slice(first, end - first)
                symbol = block["symbols"].flatten().to_numpy()
                sizes = block["symbols"].value_lengths().to_numpy()
                nth, held = block["nth"].to_numpy(), block["held_out"].to_numpy(zero_copy_only=False)
                own = np.repeat(2 * nth + held, sizes)
                last, before = (Tokens(symbol, symbol, own).before(symbol, k, start) for k in (1, 2))
                part = np.repeat(arrays.mix(block["row"].to_numpy().astype(np.uint64)), sizes) % spread[last].astype(np.uint64)
                group = ((arrays.mix(last.astype(np.uint64) + np.uint64(1)) + part) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group << 32 | last, kind="stable")
                ends = np.searchsorted(group[order], np.arange(groups + 1))
                filled = np.flatnonzero(np.diff(ends))
                # Last words ascend within a group; their steps, mostly zero, take less room.
                last = last[order]
                step = np.diff(last, prepend=0)
                step[ends[filled]] = last[ends[filled]]
                packed = []
                for values, kind in zip((own[order], step, before[order], symbol[order]), PACKED.values(), strict=True):
                    values = values.astype(kind)
                    packed.append(pa.array([_pack(values[ends[g] : ends[g + 1]]) for g in filled], pa.binary()))
                same = [pa.array(np.full(len(filled), block[name][0].as_py())) for name in ("block", "nth")]
                yield pa.RecordBatch.from_arrays([pa.array(filled), *same, *packed], ["group", "block", "nth", *PACKED])

    fields = ", ".join(f"{name} binary" for name in PACKED)
    return tokens.select("row", "block", "nth", "held_out", "symbols").mapInArrow(deal, f"group bigint, block bigint, nth bigint, {fields}")


def _fit_and_score(dealt: DataFrame, tree: Tree) -> DataFrame:
    """(block, nth, model): log10 probability of the tokens of each text, summed over all groups."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("nth", "ascending")])
        packed = {name: _read(table[name], kind) for name, kind in PACKED.items()}
        packed["last"] = [np.cumsum(x, dtype=np.int32) for x in packed["last"]]
        part = np.repeat(np.arange(len(table)), [len(x) for x in packed["own"]])
        own, last, before, symbol = map(np.concatenate, packed.values())
        learnt = np.random.default_rng(0).permutation(np.flatnonzero(own % 2 == 0))
        model = Model.empty(tree, len(learnt))
        for _ in range(PASSES):
            for k in range(0, len(learnt), BATCH_TOKENS):
                at = learnt[k : k + BATCH_TOKENS]
                model.learn(last[at], before[at], symbol[at])
        # Tokens that repeat after the same two words have the same probability.
        # The order needs only equal ones side by side, so the three may overlap in the key.
        key = last.astype(np.uint64) << np.uint64(43) ^ before.astype(np.uint64) << np.uint64(22) ^ symbol.astype(np.uint64)
        order = np.argsort(key)
        changed = np.zeros(len(order), bool)
        for values in (last, before, symbol):
            changed[1:] |= values[order[1:]] != values[order[:-1]]
        changed[0] = True
        one = order[changed]
        parts = (one[k : k + 4 * BATCH_TOKENS] for k in range(0, len(one), 4 * BATCH_TOKENS))
        different = np.concatenate([model.log_probability(last[p], before[p], symbol[p]) for p in parts])
        scores = np.zeros(len(order))
        scores[order] = different[np.cumsum(changed) - 1]
        text, at = np.unique(part * arrays.BLOCK_TEXTS + own // 2, return_inverse=True)
        sums = (np.bincount(at, scores) / np.log(10)).astype(np.float32)
        ends = np.searchsorted(text, np.arange(len(table) + 1) * arrays.BLOCK_TEXTS)
        numbers = (text % arrays.BLOCK_TEXTS).astype(np.uint16)
        spans = list(zip(ends[:-1], ends[1:], strict=True))
        packed = [pa.array([_pack(x[a:b]) for a, b in spans], pa.binary()) for x in (numbers, sums)]
        return pa.table({"block": table["block"], "text": packed[0], "model": packed[1]})

    def add(table: pa.Table) -> pa.Table:
        text, model = (np.concatenate(_read(table[name], kind)) for name, kind in (("text", np.uint16), ("model", np.float32)))
        total, filled = np.bincount(text, model), np.unique(text)
        block = np.full(len(filled), table["block"][0].as_py())
        return pa.table({"block": block, "nth": filled.astype(np.int64), "model": total[filled]})

    fitted = dealt.groupBy("group").applyInArrow(fit, "block bigint, text binary, model binary")
    return fitted.groupBy("block").applyInArrow(add, "block bigint, nth bigint, model double")


SCORED = (
    "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, share double, "
    "rare array<bigint>, symbols array<int>, block bigint, nth bigint"
)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Base and model score of every row, learnt from the rows that are not ``held_out``.

    The base score gives each token its count plus one as share of all counts.
    """
    arrays.ready(docs.sparkSession)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(text).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    learnt = texts.filter(~F.col("held_out"))
    counts = stage_table(count_words(learnt), "word-counts")
    n_all, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sent, sent_counts = frequent(counts, SENT_WORDS)
    words = sent[np.sort(np.argsort(-sent_counts, kind="stable")[:PROFILED_WORDS])]

    def neighbours(tokens: Tokens) -> np.ndarray:
        profile = tokens.symbols(words, PROFILED_WORDS)
        last = tokens.before(profile, 1, profile_of_end)
        return np.bincount(last * PROFILES + profile, minlength=PROFILES * PROFILES)

    at, known = lookup(words, np.array([END]))
    profile_of_end = int(at[0]) if known[0] else PROFILED_WORDS
    following = _dense(_count(learnt, neighbours, "cell"), PROFILES * PROFILES).reshape(PROFILES, PROFILES)
    profile_cluster = cluster_symbols(following)

    own = counts.filter(F.col("n") >= LEAST_COUNT).select("token", "ending", "n").toArrow()
    order = np.argsort(own["token"].to_numpy().view(np.uint64))
    known_words = own["token"].to_numpy().view(np.uint64)[order]
    size = len(known_words)
    others = counts.filter(F.col("n") < LEAST_COUNT)
    mass = _dense(others.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")), ENDINGS) + 1
    at, profiled = lookup(words, known_words)
    profile = np.where(profiled, at, PROFILED_WORDS + own["ending"].to_numpy()[order])
    cluster = profile_cluster[np.concatenate([profile, PROFILED_WORDS + np.arange(ENDINGS)])].astype(np.int32)
    symbol_mass = np.concatenate([own["n"].to_numpy()[order] + 1.0, mass])
    tree = Tree.of(symbol_mass, cluster)
    at, found_end = lookup(known_words, np.array([END]))
    start = int(at[0]) if found_end[0] else size
    groups = 1 + n_all // GROUP_TOKENS
    spread = np.minimum(groups, 1 + symbol_mass * 4 // GROUP_TOKENS).astype(np.int32)
    log_mass, log_counts = np.log10(mass), np.log10(sent_counts + 1.0)
    log_all = float(np.log10(n_all + n_types + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.text_blocks(batches, "text"):
            tokens = Tokens.of(block.column("text"))
            different, each = np.unique(tokens.hash, return_inverse=True)
            at, own_symbol = (x[each] for x in lookup(known_words, different))
            symbol = np.where(own_symbol, at, size + tokens.ending)
            at, found = (x[each] for x in lookup(sent, different))
            log_count = np.where(found, log_counts[at] if len(sent) else 0.0, 0.0)
            shared = symbol >= size
            share = np.where(shared, log_count - log_mass[tokens.ending], 0.0)
            rows = len(block)
            n = np.bincount(tokens.text, minlength=rows)
            rare = ~found
            ends = np.concatenate([[0], np.cumsum(np.bincount(tokens.text[rare], minlength=rows))]).astype(np.int32)
            columns = {
                "row": block["row"],
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": pa.array(n),
                "n_known": pa.array(np.bincount(tokens.text[found], minlength=rows)),
                "base": pa.array(np.bincount(tokens.text, log_count, rows) - n * log_all),
                "share": pa.array(np.bincount(tokens.text, share, rows)),
                "rare": pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.hash[rare].view(np.int64))),
                "symbols": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32)), pa.array(symbol.astype(np.int32))
                ),
                "block": pa.array(np.full(rows, block["row"][0].as_py())),
                "nth": pa.array(np.arange(rows)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    scored = stage_table(texts.mapInArrow(score, SCORED), "scores")
    fitted = _fit_and_score(_deal(scored, groups, spread, start), tree)
    log_count = F.log10(F.coalesce("n", F.lit(0)) + 1)
    shared = F.coalesce("n", F.lit(0)) < LEAST_COUNT
    rare = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(counts.select("token", "n"), "token", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("known"),
            F.sum(log_count).alias("log_counts"),
            F.sum(F.when(shared, log_count).otherwise(0.0)).alias("log_shares"),
        )
    )
    return scored.drop("rare", "symbols").join(fitted, ["block", "nth"]).join(rare, "row", "left").select(
        F.col("doc_id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("log_counts", F.lit(0.0))).alias("base_score"),
        (F.col("model") + F.col("share") + F.coalesce("log_shares", F.lit(0.0))).alias("score"),
    )
