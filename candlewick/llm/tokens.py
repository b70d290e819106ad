"""Token ids of whole texts from the ``tokenizers`` library, for blocks of text at a time.

A byte-level BPE splits a text before it merges letters, always so between two
words with one space, between a word and a full stop or comma, and before a
line break.  Texts are cut at those places, and each distinct piece is encoded
once and remembered by the worker process.
"""

from __future__ import annotations

import os
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from candlewick.llm.arrays import byte_ranges, expand, text_bytes
from candlewick.session import worker_cache

TOKENIZER_FILE = "byte_bpe_50k.json"


def _bytes(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_ASCII_SPACE = _bytes(*range(9, 14), *range(28, 33))
_ASCII_LETTER = _bytes(*range(48, 58), *range(65, 91), *range(97, 123))
#: First bytes of the characters among which the other white space is.
_MAYBE_SPACE = _bytes(0xC2, 0xE1, 0xE2, 0xE3)

def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class _Numbers(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class Remembering:
    """Encodes texts piece by piece and remembers the ids of every piece.

    Subclasses say where a text may be cut into pieces whose ids do not depend
    on their neighbours, and encode new pieces.  Equal pieces of a block are
    found by hash, so Python handles each different piece once.
    """

    #: Pieces that a worker remembers; later ones are encoded again in each block.
    remembered = 1_000_000
    #: Written before the first piece of every text.
    before_text = b""

    def __init__(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a piece may start at each byte, judged by the bytes around it."""
        raise NotImplementedError

    def encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        raise NotImplementedError

    def _forget(self) -> None:
        for key in list(islice(self.numbers, self.remembered, None)):
            del self.numbers[key]
        self.ends = self.ends[: self.remembered + 1]
        self.ids = self.ids[: self.ends[-1]]

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts in a row, and how many each text has."""
        self._forget()
        data, offsets = text_bytes(texts)
        begins = self.cuts(data)
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        kind = byte_ranges(data).hash(start, end)
        if self.before_text:
            kind[np.searchsorted(start, heads)] ^= np.uint64(1)
        _, first, which = np.unique(kind, return_index=True, return_inverse=True)
        raw, number, leads = data.tobytes(), self.numbers.__getitem__, set(heads.tolist()) if self.before_text else ()
        keys = (
            self.before_text + raw[a:b] if a in leads else raw[a:b]
            for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)
        )
        found = np.fromiter(map(number, keys), np.int64, len(first))
        new = list(islice(self.numbers, len(self.ends) - 1, None))
        if new:
            ids, sizes = self.encode_new(new)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return found[which], np.diff(np.searchsorted(start, offsets))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        pieces, counts = self.pieces(texts)
        return self._text_sizes(np.diff(self.ends)[pieces], counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        pieces, counts = self.pieces(texts)
        sizes = np.diff(self.ends)[pieces]
        return self.ids[expand(self.ends[pieces], sizes)], self._text_sizes(sizes, counts)

    @staticmethod
    def _text_sizes(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums, ends = np.concatenate([[0], np.cumsum(sizes)]), np.cumsum(counts)
        return sums[ends] - sums[ends - counts]


class TextEncoder(Remembering):
    """Encodes texts to arrays of token ids with one tokenizer file."""

    def __init__(self, folder: str | None = None, name: str = TOKENIZER_FILE):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.line_break = self._library("\n")

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """A space or line break between two characters that are not white space, and a mark after a letter.

        Characters that may be white space beyond ASCII start with one of a few
        bytes; there, and after other letters than ASCII ones, nothing is cut.
        """
        wide = np.concatenate([np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)])
        lead = _MAYBE_SPACE[wide]
        after = ~(_ASCII_SPACE[wide[4:]] | lead[4:])
        last = wide[2:-2]
        before = ~(_ASCII_SPACE[last] | ((last >= 0x80) & (lead[1:-3] | lead[:-4])))
        here = wide[3:-1]
        return ((here == 32) | (here == 10)) & before & after | ((here == 44) | (here == 46)) & _ASCII_LETTER[last]

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        word, before = (text[1:], self.line_break) if text[0] == "\n" else (text, [])
        if not word.removeprefix(" ").isalpha():
            return self._library(text)
        letters = word.encode().decode("latin-1").translate(self.letters)
        return before + [t.id for t in self.model.tokenize(letters)]

    def encode_new(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._piece(p) for p in pieces]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts


def text_encoder(folder: str | None = None, name: str = TOKENIZER_FILE) -> TextEncoder:
    """The worker's encoder for a tokenizer file, made once per process."""
    made = worker_cache("text encoders")
    if (folder, name) not in made:
        made[folder, name] = TextEncoder(folder, name)
    return made[folder, name]
