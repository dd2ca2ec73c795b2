"""Words of many texts at once, as flat numpy arrays over Arrow string buffers.

A word is a maximal run of bytes other than ASCII white space, with A-Z lower-cased. Words are represented by
64-bit hashes: a polynomial over the bytes, so all words of a batch are hashed by one cumulative sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 250_000
"""Hashing a chunk takes about 45 times its size in memory, in every worker of an executor at once."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
BYTE_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """``hashes`` of all words of a chunk; text i of the chunk has ``hashes[first[i]:first[i + 1]]``.

    ``start`` and ``end`` are byte positions of the words in ``data``, the chunk's folded bytes.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text(self, i: int, a: int, b: int) -> list[str]:
        """Words ``a`` to ``b`` (exclusive) of text ``i``."""
        lo, hi = self.first[i] + a, min(self.first[i] + b, self.first[i + 1])
        if lo >= hi:
            return []
        whole = self.data[self.start[lo] : self.end[hi - 1]].tobytes()
        return [w.decode("utf-8", "replace") for w in whole.split(b" ") if w]


def chunks(texts: pa.Array, fold: np.ndarray = _FOLD) -> Iterator[tuple[int, Words]]:
    """Yields (index of the first text, words) for slices of about CHUNK_BYTES; whole texts, NULL as empty.

    ``fold`` gives the byte that stands for each byte; those that become 32 or 10 separate words.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield at, _words(fold[data[offsets[at] : offsets[to]]], offsets[at : to + 1] - offsets[at])
        at = to


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = (data != 32) & (data != 10)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])  # before[i]: byte i - 1 belongs to a word
    after = np.concatenate([inside, [False]])
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return Words(hash_slices(BYTE_VALUE[data], start, end), np.searchsorted(start, offsets), start, end, data)


def hash_slices(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices ``values[start:end]`` of an array of 64-bit values; equal slices have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(values) + 1)[start] + (end - start).astype(np.uint64))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; with fewer words, the whole sequence as one."""
    n = len(hashes)
    if not n:
        return hashes
    size = min(size, n)
    out = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : n - size + 1 + k]
    return np.unique(mix(out))
