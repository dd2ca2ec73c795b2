"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary.

The distinct words of a block of texts are merged together. An index maps each mergeable pair to all its
positions in the block; pairs are taken in ascending rank, every position of a pair is merged in one array
operation, and the pairs that arise beside the merged symbols are filed under their own ranks. A new pair
always has a later rank than the merge that made its symbol, so one ascending pass is complete.

NULL texts encode as empty. A special token's string inside a text becomes that token.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabcluster.llm.memo import Numbering

BLOCK_CHARS = 24_000_000
"""Texts are encoded in blocks of about this many characters, which bounds a task's memory."""

WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself if visible, else 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """The vocabulary and ranked merges of one tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, letters = spec["model"], _byte_letters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: content.encode() for content, i in self.special.items()}
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = self.left << 32 | self.right
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it is no merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], -1)

    def words(self, text: str) -> list[str]:
        """The pieces of a text that are encoded independently; special tokens are pieces of their own."""
        if self._split is None or not any(s in text for s in self.special):
            return WORD.findall(text)
        out = []
        for part in self._split.split(text):
            out += [part] if part in self.special else WORD.findall(part)
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): word i has the tokens ``ids[first[i]:first[i + 1]]``."""
        raw = [b"\0" if w in self.special else w.encode("utf-8") for w in words]
        ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
        symbol = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        for i, w in enumerate(words):
            if w in self.special:
                symbol[ends[i] - 1] = self.special[w]
        following = np.arange(1, len(symbol) + 1)
        following[ends - 1] = -1
        previous = np.arange(-1, len(symbol) - 1)
        previous[ends[:-1]] = -1
        self._merge(symbol, following, previous)
        alive = symbol >= 0
        counts = np.concatenate([[0], np.cumsum(alive)])
        return symbol[alive], counts[np.concatenate([[0], ends])]

    def _merge(self, symbol: np.ndarray, following: np.ndarray, previous: np.ndarray) -> None:
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file(at: np.ndarray) -> None:
            rank = self.ranks(symbol[at], symbol[following[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for r, a, b in zip(rank[bounds[:-1]].tolist(), bounds, bounds[1:], strict=False):
                if r not in positions:
                    positions[r] = []
                    heapq.heappush(active, r)
                positions[r].append(at[a:b])

        file(np.flatnonzero(following >= 0))
        while active:
            rank = heapq.heappop(active)
            found = positions.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbol[at] == left) & (following[at] >= 0)]
            at = at[symbol[following[at]] == right]
            if left == right and len(at) > 1:
                at = _every_other(np.sort(at), following)
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            symbol[at], symbol[gone] = self.merged[rank], -1
            following[at] = after
            linked = after >= 0
            previous[after[linked]] = at[linked]
            before = previous[at]
            file(np.unique(np.concatenate([at[linked], before[before >= 0]])))


def _every_other(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of overlapping positions of a pair of equal symbols, the first, third, ... of each run."""
    joined = np.concatenate([[False], following[at[:-1]] == at[1:]])
    index = np.arange(len(at))
    run_start = np.maximum.accumulate(np.where(joined, 0, index))
    return at[(index - run_start) % 2 == 0]


@lru_cache(maxsize=2)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[pa.RecordBatch]]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode(df: DataFrame, spec: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Adds the token ids of every whole text. ``spec`` is the tokenizer file's JSON text; ``out`` replaces a
    column of that name."""
    df = df.drop(out)
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for block in _blocks(batches, text):
            numbers = Numbering()
            numbered = []
            for batch in block:
                texts = batch.column(text)
                numbered.append(
                    [
                        np.array([numbers[w] for w in codec.words(texts[i].as_py() or "")], np.int32)
                        for i in range(len(texts))
                    ]
                )
            words = numbers.take_fresh()
            del numbers
            ids, first = codec.encode_words(words) if words else (np.zeros(0, np.int64), np.zeros(1, np.int64))
            del words
            ids, lengths = ids.astype(np.int32), np.diff(first)
            for batch, docs in zip(block, numbered, strict=True):
                for part, rows in _slices(batch, docs, lengths):
                    yield _with_column(part, out, _lists(rows, ids, first, lengths))

    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])
    return df.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, docs: list[np.ndarray], lengths: np.ndarray, tokens: int = 8_000_000):
    """Slices of a batch with about ``tokens`` tokens each, so that an output batch stays small."""
    at = size = 0
    for i, words in enumerate(docs):
        size += len(words)
        if size >= tokens // 4 or i == len(docs) - 1:
            yield batch.slice(at, i + 1 - at), docs[at : i + 1]
            at, size = i + 1, 0


def _lists(docs: list[np.ndarray], ids: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> pa.Array:
    words = np.concatenate(docs) if docs else np.zeros(0, np.int32)
    size = lengths[words]
    ends = np.cumsum(size)
    flat = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[words] - (ends - size), size)]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum([len(d) for d in docs])]).astype(np.int64)]
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat))


def decode(df: DataFrame, spec: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Adds the text of every id list, bytes that form no character as U+FFFD; NULL lists decode as empty."""
    df = df.drop(out)
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _codec(shared.value).token_bytes
        for batch in batches:
            lists = batch.column(ids)
            texts = [
                b"".join(map(tokens.__getitem__, lists[i].values.to_numpy().tolist())).decode("utf-8", "replace")
                if lists[i].is_valid
                else ""
                for i in range(len(lists))
            ]
            yield _with_column(batch, out, pa.array(texts, pa.string()))

    schema = T.StructType([*df.schema.fields, T.StructField(out, T.StringType())])
    return df.mapInArrow(run, schema)


def read_spec(folder: str, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a tokenizer file in ``folder``, read where the job starts."""
    with open(f"{folder}/{name}", encoding="utf-8") as f:
        return f.read()
