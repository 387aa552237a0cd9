"""Phrases of a prefix-free parse: content decides where they begin, so equal text is parsed alike wherever it stands."""

from __future__ import annotations

import numpy as np

from aerocast.llm.buffers import Buffer
from aerocast.llm.shingles import mix

LENGTH = 100                  # bytes of a string whose repetition counts
TRIGGER = 24                  # bytes of the rolling hash
_SPAN = LENGTH - TRIGGER + 1  # triggers within a string
_BASE = 0xD1342543DE82EF95
_SIZE = 1 << 17
_VALUES = np.random.default_rng(23).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_SIZE, base, np.uint64)])


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Rolling:
    """Hashes of any substring of a buffer of at most 128 KB."""

    def __init__(self, data: np.ndarray):
        self.sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * _UP[:len(data)])]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _DOWN[starts])

    def every(self, length: int) -> np.ndarray:
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * _DOWN[:n])


def parse(part: Buffer) -> tuple[np.ndarray, ...]:
    """The phrases of a buffer: hash of the trigger, hash of the phrase, piece, start in the piece, how far behind that the
    trigger stands, and how many strings start there.

    Each string of LENGTH bytes belongs to the leftmost of its triggers with the least hash. A phrase is all that strings in a
    row with one trigger cover: equal phrases hold equal strings, and equal strings have equal triggers.
    """
    rolling = Rolling(part.data)
    triggers = rolling.every(TRIGGER)
    n = len(triggers) - _SPAN + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    # The place is in the low bits, so that the least value is also the leftmost of equal ones.
    ranked = (triggers & np.uint64(~(_SIZE * 2 - 1) & (1 << 64) - 1)) | np.arange(len(triggers), dtype=np.uint64)
    least, width = ranked, 1
    while width * 2 <= _SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[_SPAN - width:][:n])
    at = (least & np.uint64(_SIZE * 2 - 1)).astype(np.int64)
    piece = np.repeat(np.arange(len(part.starts) - 1), np.diff(part.starts))[:n]
    whole = np.arange(n) + LENGTH <= part.starts[piece + 1]
    starts = np.flatnonzero(whole & np.r_[True, (at[1:] != at[:-1]) | (piece[1:] != piece[:-1])])
    strings = np.add.reduceat(whole.astype(np.int64), starts) if len(starts) else starts
    ends = starts + strings + LENGTH - 1
    return triggers[at[starts]], rolling.hashes(starts, ends), piece[starts], starts - part.starts[piece[starts]], at[starts] - starts, strings
