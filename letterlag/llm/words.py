"""Words and word shingles of whole texts as hash arrays.

A word is a run of letters and digits, compared in lower case.  Texts are
read as code points in bounded groups, so memory follows the group (or the
longest single text), not the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

GROUP_CHARS = 1_000_000
FACTOR = 0x9E3779B97F4A7C15


def groups(texts: Sequence[str], limit: int = GROUP_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``limit`` characters, one text at least."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(first, k)
            first, size = k, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in one array, and where each text begins (and the last ends)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"), bounds


@lru_cache(maxsize=1)
def word_codes() -> np.ndarray:
    """By code point: its lower-case form if it is a letter or digit, else 0."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalnum() else 0 for i in range(0x110000)),
                       np.uint32, 0x110000)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    factor = np.uint64(FACTOR)
    inverse = np.uint64(pow(FACTOR, -1, 1 << 64))
    up, down = np.full(n, factor), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the bounds of each text's words."""
    points, bounds = code_points(texts)
    if not len(points):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    code = word_codes()[points]
    inside = np.concatenate([[False], code != 0, [False]])
    before, after = inside[:-2].copy(), inside[2:].copy()
    own = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[own] = False
    after[own[1:] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after)
    up, down = _powers(1 << max(20, int(len(points)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(code * up[:len(points)])])
    return mixed((total[ends + 1] - total[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the bounds of each text's runs.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(bounds[:-1] - out[:-1], counts) + np.arange(out[-1])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.repeat(np.where(n < size, n, size), counts)
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        value = value * np.uint64(FACTOR) + np.where(k < short, padded[first + k], np.uint64(0))
    return mixed(value), out
