"""SentencePiece encoding by suffix-array matching, and decoding.

For a batch of texts, the distinct words that were not seen before are written
one after another and indexed by a suffix array.  A binary search for every
vocabulary piece at once gives all its occurrences as one range.  The
occurrences are the edges of the segmentation: taken in merge order, and by
position within a piece, an edge is relaxed where it spans exactly two symbols,
which become one.  That is how a BPE model of the library segments, and the ids
are the same.

Characters outside the vocabulary become one id per byte.

Defined results: null stays null; an empty text has no ids; decoding gives the
text back, except that the vocabulary's space mark is read as a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from candlewick.llm import arrays
from candlewick.llm.tokens import Remembering
from candlewick.session import worker_cache

MODEL_FILE = "piece_bpe_32k.model"
#: Texts decoded at once.
DECODED_ROWS = 1000
#: Words in one suffix array at most.
INDEXED_WORDS = 80_000
SPACE_MARK = "▁"
#: Never part of UTF-8 text, so no piece matches across it.
BETWEEN = b"\xff"


class Vocabulary:
    """Pieces of a model file as bytes, in merge order."""

    def __init__(self, folder: str | None, name: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        count = model.get_piece_size()
        plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        text = {i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in plain}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        order = sorted(plain, key=lambda i: -model.get_score(i))
        self.ids = np.array(order)
        self.scores = np.array([model.get_score(i) for i in order])
        self.texts = [text[i] for i in order]
        self.sizes = np.array(list(map(len, self.texts)))
        self.letters = np.array([len(t.decode()) == 1 for t in self.texts])
        self.depth = -(-int(self.sizes.max()) // 8)
        shown = text | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        parts = [shown.get(i, b"") for i in range(count)]
        self.shown = np.frombuffer(b"".join(parts), np.uint8)
        self.shown_sizes = np.array(list(map(len, parts)))
        self.shown_starts = np.cumsum(self.shown_sizes) - self.shown_sizes

    def keys(self, fill: bytes) -> np.ndarray:
        """Pieces as rows of 64-bit numbers that compare like their bytes."""
        wide = b"".join(t.ljust(8 * self.depth, fill) for t in self.texts)
        return np.frombuffer(wide, ">u8").reshape(len(self.texts), -1).astype(np.uint64)


class SuffixArray:
    """Suffixes of a byte string in order, compared by their first ``8 * depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        n, self.depth = len(data), depth
        padded = np.concatenate([data, np.zeros(8 * (depth + 1), np.uint8)]).astype(np.uint64)
        self.words = np.zeros(n + 8 * depth, np.uint64)
        for k in range(8):
            self.words |= padded[k : k + len(self.words)] << np.uint64(56 - 8 * k)
        key, width = self.words[:n], 8
        while True:
            self.order = np.argsort(key)
            if width >= 8 * depth:
                break
            ranked = key[self.order]
            rank = np.zeros(n + width, np.uint64)
            rank[self.order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
            key = (rank[:n] << np.uint64(32)) | rank[width:]
            width *= 2

    def search(self, keys: np.ndarray) -> np.ndarray:
        """For each row of ``keys``, how many suffixes are smaller."""
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(self.order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = self.order[np.minimum(middle, len(self.order) - 1)]
            less, equal = np.zeros(len(keys), bool), open_.copy()
            for k in range(self.depth):
                word = self.words[at + 8 * k]
                less |= equal & (word < keys[:, k])
                equal &= word == keys[:, k]
            low = np.where(less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low


class PieceEncoder(Remembering):
    """Encodes and decodes texts with one SentencePiece BPE model."""

    remembered = 300_000
    before_text = b" "

    def __init__(self, folder: str | None = None, name: str = MODEL_FILE):
        super().__init__()
        self.vocabulary = Vocabulary(folder, name)
        self.first_keys, self.last_keys = self.vocabulary.keys(b"\x00"), self.vocabulary.keys(b"\xff")

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return super().pieces(pc.replace_substring(texts, SPACE_MARK, " "))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where a run of spaces starts; no piece of the vocabulary has a space after other characters."""
        space = data == 32
        return space & ~np.append(False, space[:-1])[: len(data)]

    def encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._match(list(words)) for words in batched(pieces, INDEXED_WORDS)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def _match(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words that share one suffix array."""
        data = np.frombuffer(BETWEEN.join(pieces) + BETWEEN, np.uint8)
        voc, suffixes = self.vocabulary, SuffixArray(data, self.vocabulary.depth)
        low, high = suffixes.search(self.first_keys), suffixes.search(self.last_keys)

        starts = np.flatnonzero((data & 0xC0) != 0x80)
        following = np.full(len(data) + 1, -1)
        following[starts] = np.append(starts[1:], len(data))
        following[:-1][data == BETWEEN[0]] = -1
        symbol = np.full(len(data), -1)
        found = np.flatnonzero(high > low)
        for p in found[voc.letters[found]]:
            symbol[suffixes.order[low[p] : high[p]]] = voc.ids[p]

        def relax(at: np.ndarray, piece: int) -> np.ndarray:
            """Edges of a piece that span exactly two symbols."""
            middle = following[at]
            at, middle = at[middle > 0], middle[middle > 0]
            return at[following[middle] == at + voc.sizes[piece]]

        def join(at: np.ndarray, piece: int) -> None:
            following[following[at]] = -1
            following[at] = at + voc.sizes[piece]
            symbol[at] = voc.ids[piece]

        merges = found[~voc.letters[found]]
        scores = np.concatenate([[np.inf], voc.scores[merges], [-np.inf]])
        alone = (np.diff(scores[:-1]) != 0) & (np.diff(scores[1:]) != 0)
        for p in merges[alone]:
            at = relax(suffixes.order[low[p] : high[p]], p)
            if len(at) > 1:
                at = np.sort(at)
                if np.diff(at).min() < voc.sizes[p]:
                    at = _apart(at, voc.sizes[p])
            join(at, p)
        ties = merges[~alone]
        for score in np.unique(voc.scores[ties])[::-1]:
            self._join_ties(ties[voc.scores[ties] == score], suffixes.order, low, high, relax, join)

        begins = np.flatnonzero(following[:-1] >= 0)
        sizes = np.where(symbol[begins] >= 0, 1, following[begins] - begins)
        ids = np.repeat(symbol[begins], sizes)
        unknown = symbol[begins] < 0
        ids[ids < 0] = voc.byte_ids[data[arrays.expand(begins[unknown], sizes[unknown])]]
        lengths = np.array(list(map(len, pieces))) + 1
        word = np.searchsorted(np.cumsum(lengths), begins, side="right")
        return ids.astype(np.uint32), np.bincount(word, sizes, len(pieces)).astype(np.int64)

    @staticmethod
    def _join_ties(pieces, order, low, high, relax, join) -> None:
        """Pieces of one score join from left to right, one edge at a time.

        Only runs of spaces have such pieces.
        """
        edges = {int(p): order[low[p] : high[p]] for p in pieces}
        while True:
            ready = [(int(at.min()), p) for p, e in edges.items() if len(at := relax(e, p))]
            if not ready:
                return
            at, piece = min(ready)
            join(np.array([at]), piece)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts whose ids lie in a row, ``counts`` each."""
        voc = self.vocabulary
        sizes = voc.shown_sizes[ids]
        data = voc.shown[arrays.expand(voc.shown_starts[ids], sizes)]
        ends = np.concatenate([[0], self._text_sizes(sizes, counts).cumsum()])
        keep = np.ones(len(data), bool)
        keep[ends[:-1][counts > 0]] = False
        offsets = ends - np.concatenate([[0], np.cumsum(counts > 0)])
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])]
        return pa.Array.from_buffers(pa.large_string(), len(counts), buffers)


def _apart(at: np.ndarray, size: int) -> np.ndarray:
    """The edges that do not overlap one kept before them."""
    kept, end = [], -1
    for a in at.tolist():
        if a >= end:
            kept.append(a)
            end = a + size
    return np.array(kept)


def piece_encoder(folder: str | None = None, name: str = MODEL_FILE) -> PieceEncoder:
    """The worker's encoder for a model file, made once per process."""
    made = worker_cache("piece encoders")
    if (folder, name) not in made:
        made[folder, name] = PieceEncoder(folder, name)
    return made[folder, name]


def encode_texts(
    docs: DataFrame, text: str = "text", into: str = "piece_ids", folder: str | None = None, model: str = MODEL_FILE
) -> DataFrame:
    """``docs`` with the piece ids of its texts as ``array<int>``."""
    arrays.ready(docs.sparkSession)
    docs = docs.drop(into)
    schema = StructType([*docs.schema.fields, StructField(into, ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(folder, model)
        for block in arrays.text_blocks(batches, text):
            column = block.column(text)
            ids, counts = encoder.encode(column)
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            values = pa.array(ids.view(np.int32))
            yield block.append_column(into, pa.ListArray.from_arrays(ends, values, mask=column.is_null()))

    return docs.mapInArrow(encode, schema)


def decode_texts(
    docs: DataFrame, ids: str = "piece_ids", into: str = "text", folder: str | None = None, model: str = MODEL_FILE
) -> DataFrame:
    """``docs`` with the texts that its piece ids stand for."""
    arrays.ready(docs.sparkSession)
    docs = docs.drop(into)
    schema = StructType([*docs.schema.fields, StructField(into, StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_encoder(folder, model)
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                block = batch.slice(first, DECODED_ROWS)
                column = block.column(ids)
                counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = decoder.decode(column.flatten().to_numpy(), counts)
                yield block.append_column(into, pc.if_else(column.is_null(), None, texts).cast(pa.string()))

    return docs.mapInArrow(decode, schema)
