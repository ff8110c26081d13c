"""Words and word shingles of texts, as columns and as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased. ``word_bounds`` and ``shingle_hashes`` work on the UTF-8
bytes of one whole text at a time, without a Python step per word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[ \t-\r]+"
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """Array of the words of a text as they are written; null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK, -1), lambda w: w != "")


def once(value: Column) -> Column:
    """A column that is computed once per row.

    The optimiser copies a column's expression into filters above it, and from
    there into functions over arrays, which then repeat it for every element.
    It doesn't do so across ``explode``.
    """
    return F.explode(F.array(value))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX[0]
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, kept and extended as needed."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
            cls.up = np.cumprod(np.full(size, _ODD, dtype=np.uint64))
            cls.down = np.cumprod(np.full(size, inverse, dtype=np.uint64))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in an array of bytes."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = _SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word in order, from running sums over the bytes.

    Bytes are weighted by powers of an odd number; dividing a word's sum by
    the power at its start makes equal words hash alike wherever they stand.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    _Powers.reach(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _Powers.up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def shingle_hashes(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words, or null, has none.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k : k + len(total)]
    return np.unique(mix(total))
