"""Texts laid end to end in byte buffers of bounded size, for work on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Buffer(NamedTuple):
    data: np.ndarray    # uint8, the pieces end to end
    starts: np.ndarray  # where each piece starts in data, and the end of the last one
    owners: np.ndarray  # each piece's text, by number
    offsets: np.ndarray  # where each piece starts in its text


def buffers(texts: Sequence[bytes], size: int, overlap: int) -> Iterator[Buffer]:
    """Yield all texts in buffers of about ``size`` bytes.

    A text longer than ``size`` comes in pieces; each repeats the last ``overlap`` bytes of the one before.
    Empty texts have one empty piece.
    """
    parts: list[bytes] = []
    owners: list[int] = []
    offsets: list[int] = []
    filled = 0

    def packed() -> Buffer:
        starts = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=starts[1:])
        return Buffer(np.frombuffer(b"".join(parts), np.uint8), starts, np.array(owners), np.array(offsets))

    for i, text in enumerate(texts):
        at = 0
        while True:
            part = text[at:at + size] if at or len(text) > size else text
            parts.append(part)
            owners.append(i)
            offsets.append(at)
            filled += len(part)
            if filled >= size:
                yield packed()
                parts, owners, offsets, filled = [], [], [], 0
            if at + len(part) >= len(text):
                break
            at += len(part) - overlap
    if parts:
        yield packed()
