"""Hashes of words and of word shingles, computed on whole arrays."""

from __future__ import annotations

import re

import numpy as np

_SIZE = 1 << 16                       # bytes hashed at once
_BASE = 0x9E3779B97F4A7C15            # odd, so it has an inverse modulo 2 ** 64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LAST_SPACE = re.compile(rb"[\x20\x09-\x0D](?=[^\x20\x09-\x0D]*\Z)")


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]    # A-Z count as a-z
    return values


_VALUES = _byte_values()


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_SIZE, base, np.uint64)])


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word; ``data`` ends in white space."""
    if len(data) > _SIZE:             # a single word of that length
        up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(data), _BASE, np.uint64)])
        down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)])
    else:
        up, down = _UP, _DOWN
    space = _SPACE[data]
    change = np.flatnonzero(np.diff(np.r_[True, space]))
    starts, ends = change[::2], change[1::2]
    sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * up[:len(data)])]
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and how many each text has.

    Words are what stands between white space (0x20, 0x09 to 0x0D); A-Z count as a-z.
    """
    hashes, counts = [], np.zeros(len(texts), np.int64)
    group: list[bytes] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        data = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
        found, starts = _hash_words(data)
        bounds = np.cumsum([0] + [len(g) + 1 for g in group])
        np.add.at(counts, owners, np.diff(np.searchsorted(starts, bounds)))
        hashes.append(found)

    for i, text in enumerate(texts):
        while text or not owners or owners[-1] != i:
            part = text
            if len(text) >= _SIZE:
                cut = _LAST_SPACE.search(text[:_SIZE - 1]) or re.search(rb"[\x20\x09-\x0D]", text)
                part = text[:cut.start() + 1] if cut else text
            if group and held + len(part) + 1 >= _SIZE:
                flush()
                group, owners, held = [], [], 0
            group.append(part)
            owners.append(i)
            held += len(part) + 1
            text = text[len(part):]
            if not text:
                break
    if group:
        flush()
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of ``words`` words of each text, as sorted 64-bit hashes end to end, and how many there are.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    factors = np.random.default_rng(words).integers(0, 1 << 63, words, np.uint64) * np.uint64(2) + np.uint64(1)
    n = max(len(hashes) - words + 1, 0)
    shingles = mix(sum((hashes[k:k + n] * factors[k] for k in range(words)), np.zeros(n, np.uint64)))
    sets, at = [], 0
    for count in counts.tolist():
        if count >= words:
            sets.append(np.unique(shingles[at:at + count - words + 1]))
        elif count:
            sets.append(mix((hashes[at:at + count] * factors[:count]).sum(keepdims=True, dtype=np.uint64) + np.uint64(count)))
        else:
            sets.append(hashes[:0])
        at += count
    return np.concatenate(sets) if sets else hashes, np.array([len(s) for s in sets], np.int64)
