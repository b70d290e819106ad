"""Range asymmetric numeral system (rANS) with a static table, on NumPy lanes.

A block of symbols is dealt over many lanes; each lane is one coder state, and
one array operation moves all lanes by a symbol.  The lanes' final states are
the checkpoint from which a block is decoded without any other block.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
#: Frequencies of a table add up to 2 to this power.
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


def make_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies, at least 1 for every symbol that occurs, that fill the scale."""
    scale, total = 1 << SCALE_BITS, int(counts.sum())
    if not total:
        return np.zeros(len(counts), np.int64)
    freq = np.where(counts > 0, np.maximum(1, counts * scale // total), 0).astype(np.int64)
    spare = scale - int(freq.sum())
    if spare >= 0:
        freq[np.argmax(freq)] += spare
        return freq
    order = np.argsort(-freq, kind="stable")
    room = np.cumsum(freq[order] - 1)
    taken = np.minimum(room, -spare)
    freq[order] -= np.diff(taken, prepend=0)
    return freq


def encode(symbols: np.ndarray, freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lane states and 32-bit words of a block."""
    f, start = freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64)
    states, words = np.full(LANES, LOW, np.uint64), []
    shift = np.uint64(SCALE_BITS)
    limit = f << np.uint64(31 - SCALE_BITS + 32)
    for first in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
        s = symbols[first : first + LANES]
        x = states[: len(s)]
        full = x >= limit[s]
        if full.any():
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> WORD_BITS, x)
        fs = f[s]
        over = x // fs
        states[: len(s)] = (over << shift) + (x - over * fs) + start[s]
    return states, np.concatenate(words) if words else np.zeros(0, np.uint32)


class Decoder:
    """Decodes any block that was encoded with one table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.start = (np.cumsum(freq) - freq).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        out = np.empty(count, np.uint32)
        states, at = states.copy(), len(words)
        mask, shift = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        for first in range(0, count, LANES):
            n = min(LANES, count - first)
            x = states[:n]
            slot = x & mask
            s = self.symbol[slot]
            out[first : first + n] = s
            x = self.freq[s] * (x >> shift) + slot - self.start[s]
            short = np.flatnonzero(x < LOW)
            if len(short):
                x[short] = (x[short] << WORD_BITS) | words[at - len(short) : at]
                at -= len(short)
            states[:n] = x
        return out
