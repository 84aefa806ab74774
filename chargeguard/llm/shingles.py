"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from chargeguard.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype="uint8")
LOWER[65:91] += 32
#: Texts are hashed together up to this many bytes, each of which takes about 50 bytes of memory meanwhile.
TOGETHER = 500_000


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of a hash (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, "uint64")
    out[:1] = 1
    return np.cumprod(out, dtype="uint64")


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of a byte string, A-Z taken as lower case."""
    space = SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype("int8")))
    start, end = edge[::2], edge[1::2]
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum((LOWER[data].astype("uint64") + np.uint64(1)) * _powers(BASE, len(data)), out=sums[1:])
    return _mix((sums[end] - sums[start]) * _powers(INVERSE, len(data) + 1)[start]), start


def shingle_sets(texts: Sequence[str], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    at = 0
    while at < len(texts):
        block, size = [], 0
        while at < len(texts) and (not block or size < TOGETHER):
            block.append((texts[at] or "").encode("utf-8", "replace"))
            size += len(block[-1]) + 1
            at += 1
        hashes, start = _word_hashes(np.frombuffer(b" ".join(block) + b" ", "uint8"))
        ends = np.cumsum([len(b) + 1 for b in block])
        bounds = np.concatenate([[0], np.searchsorted(start, ends)])
        runs = np.zeros(len(hashes), "uint64")
        for i in range(words):
            runs[: len(hashes) - i] = runs[: len(hashes) - i] * np.uint64(BASE) + hashes[i:]
        runs = _mix(runs)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                short = 0
                for h in hashes[a:b].tolist():
                    short = (short * BASE + h + 1) % 2**64
                yield np.array([short], "uint64")
            else:
                yield np.zeros(0, "uint64")
