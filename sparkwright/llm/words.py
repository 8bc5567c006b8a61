"""Words and word shingles of Arrow text columns as 64-bit hashes, computed on whole batches with NumPy.

A word is a longest run of bytes other than the six ASCII white-space characters; A-Z are lower-cased.
Because white space is ASCII, UTF-8 bytes can be scanned without decoding them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text scanned at once; only a longer single document makes larger arrays.
SCAN_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_powers: dict[int, np.ndarray] = {}


def give_back() -> None:
    """Return freed memory to the system, as Spark keeps Python workers, and what they hold, for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal only for equal input)."""
    h = h ^ (h >> np.uint64(33))
    h = h * _MIX[0]
    h ^= h >> np.uint64(33)
    h *= _MIX[1]
    h ^= h >> np.uint64(33)
    return h


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SCAN_BYTES + 1), base % (1 << 64), np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= SCAN_BYTES + 1:
            _powers[base] = have
    return have[:n]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


@dataclass
class Words:
    """The words of documents ``first`` .. ``first + len(bounds) - 2`` of a batch.

    ``start`` and ``end`` are byte positions in ``data``; words ``bounds[i]`` to ``bounds[i + 1]`` are those of the i-th document.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def scan(texts: pa.Array) -> Iterator[Words]:
    """Words of a text column, for a few documents at a time; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SCAN_BYTES, "right")) - 1)
        yield _words(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    give_back()


def _words(first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_WHITE[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)  # cut[i]: a document starts at byte i
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(inverse(_BASE), len(data) + 1)[start])
    return Words(first, data, offsets, start, end, hashes, np.searchsorted(start, offsets))


def shingles(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """For each document its row in the batch and the sorted set of its shingle hashes.

    A document of one to four words has one shingle, its whole word sequence; one without words has none.
    """
    n, w = SHINGLE_WORDS, words.hash
    factors = powers(0xD6E8FEB86659FD93, n + 1)
    rolled = np.zeros(max(0, len(w) - n + 1), np.uint64)
    for k in range(n if len(rolled) else 0):
        rolled += w[k : k + len(rolled)] * factors[k + 1]
    rolled = mix(rolled)
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if b - a >= n:
            yield words.first + i, np.unique(rolled[a : b - n + 1])
        elif b > a:
            short = np.sum(w[a:b] * factors[1 : b - a + 1], dtype=np.uint64) + np.uint64(b - a)
            yield words.first + i, mix(np.array([short]))
        else:
            yield words.first + i, np.zeros(0, np.uint64)
