"""Array operations on whole blocks of text, used inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. Words are known by 64-bit hashes, computed
for all texts of a block at once from prefix sums of a polynomial, so no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
#: Text worked on at once; its arrays take some eighty times as much memory and stay in the processor's cache.
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = U(0xD6E8FEB86659FD93)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as bytes; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts holding about ``limit`` bytes each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate(([U(1)], np.cumprod(np.full(n, b, U)))) for b in (_BASE, inverse))


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join(texts).translate(_LOWER) + b" ", np.uint8)
    space = np.concatenate(([True], _SPACES[data]))
    edge = np.flatnonzero(space[1:] != space[:-1])
    start, end = edge[::2], edge[1::2]
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.concatenate(([U(0)], np.cumsum((data.astype(U) + U(1)) * up[: len(data)])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    count = np.diff(np.searchsorted(start, ends), prepend=0)
    return mix((total[end] - total[start]) * down[start]), count


def shingles(hashes: np.ndarray, count: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and the index of its text.

    A text of fewer words, but at least one, has its whole sequence as one shingle.
    """
    owner = np.repeat(np.arange(len(count)), count)
    room = np.repeat(np.cumsum(count), count) - np.arange(len(hashes))
    padded = np.concatenate((hashes, np.zeros(n, U)))
    value = np.zeros(len(hashes), U)
    for k in range(n):
        value = value * _STEP + padded[k:k + len(hashes)]
    short = np.flatnonzero((count > 0) & (count < n))
    for first, size in zip((np.cumsum(count) - count)[short], count[short]):
        value[first] = U(size)
        for word in hashes[first:first + size]:
            value[first:first + 1] = value[first:first + 1] * _STEP + word
        room[first] = n
    begins = room >= n
    return mix(value[begins]), owner[begins]


def shingle_sets(texts: list[bytes], n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, block by block.

    Yields the index of the block's first text, the sorted distinct hashes of its texts
    one after another, and the number of them in each text.
    """
    for i, j in blocks(texts):
        value, owner = shingles(*words(texts[i:j]), n)
        edge = np.searchsorted(owner, np.arange(j - i + 1))
        new = np.ones(len(value), bool)
        for first, last in zip(edge[:-1], edge[1:]):
            value[first:last].sort()
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        yield i, value[new], np.bincount(owner[new], minlength=j - i)
