"""Fingerprints of texts made of the phrases that a Lempel-Ziv compressor would learn from them.

A text is read as a sequence of symbols: words, punctuation marks, or single characters of scripts written without
spaces. It is cut into phrases, each the shortest run of the following symbols that is no phrase yet. Texts that
compress well together share many phrases, so the Jaccard similarity of their phrase sets tells how alike they are,
whatever was moved, added or left out. The sets are compared by their minimum hashes: the KEPT least ones of each set
are its fingerprint, and among the KEPT least of both sets the shared ones estimate the similarity. Sets of up to KEPT
phrases are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.llm.words import BYTE_VALUE, hash_slices

KEPT = 128
CHUNK_BYTES = 2_000_000

_SPACE = 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[9:14] = _SPACE
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_NODE = 1 << 31


def _symbol_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where symbols start in the joined bytes of texts; white space belongs to the symbol before it."""
    word = _WORD[data]
    inside = np.zeros(len(data), bool)  # within a word
    inside[1:] = word[1:] & word[:-1]
    starts = ~inside & (data != _SPACE) | (data >= 0xE0)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def phrase_ends(symbols: list[int]) -> list[int]:
    """Where each phrase ends in a sequence of numbers below 2**31. Only the last one can repeat an earlier phrase."""
    phrases: dict[int, int] = {}  # a phrase's number plus a symbol lead to the number of the phrase they make
    ends = []
    node, free = 0, _NODE
    find = phrases.get
    for at, symbol in enumerate(symbols, 1):
        longer = find(node + symbol)
        if longer is None:
            phrases[node + symbol] = free
            free += _NODE
            node = 0
            ends.append(at)
        else:
            node = longer
    if node:
        ends.append(len(symbols))
    return ends


def _least_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The KEPT least phrase hashes of each text, in order, and where each text's begin."""
    texts = len(offsets) - 1
    data = _FOLD[data]
    starts = _symbol_starts(data, offsets)
    symbols = hash_slices(BYTE_VALUE[data], starts, np.concatenate([starts[1:], [len(data)]])[: len(starts)]) >> np.uint64(33)
    first = np.searchsorted(starts, offsets)
    listed = symbols.tolist()
    cuts = [phrase_ends(listed[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    owner = np.repeat(np.arange(texts), [len(c) for c in cuts])
    ends = np.fromiter(chain.from_iterable(cuts), np.int64, len(owner)) + first[owner]
    begins = np.concatenate([[0], ends[:-1]])[: len(ends)]
    hashes = hash_slices(symbols, begins, ends) >> np.uint64(33)
    found = np.sort(owner.astype(np.uint64) << np.uint64(32) | hashes)
    found = found[np.diff(found, prepend=~found[:1]) != 0]
    owner = (found >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(owner, np.arange(texts + 1))
    kept = np.arange(len(found)) - first[owner] < KEPT
    return found[kept].astype(np.uint32).astype(np.int32), np.concatenate([[0], np.cumsum(np.minimum(np.diff(first), KEPT))])


def add_fingerprints(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Adds ``out``, the fingerprint of ``text``: an ascending array of at most KEPT integers.

    Equal texts have equal fingerprints, in repeated rows too. A NULL text counts as empty, and an empty text has an
    empty fingerprint. An existing column named ``out`` is replaced.
    """
    df = df.drop(out)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType(), False), False)])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()), "")
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            at = 0
            while at < len(texts):
                to = min(len(texts), max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1))
                values, first = _least_hashes(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
                column = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, out])
                at = to

    return df.mapInArrow(fingerprint, schema)


def likeness(a: str, b: str) -> Column:
    """The estimated share of phrases that two fingerprints have in common, from 0 to 1; two empty ones are alike."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(least, F.col(a)), F.col(b)))
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(shared / F.size(least))
