"""Finding benchmark items in documents, word for word or reworded, by latent semantic retrieval.

Documents and benchmark items are cut into overlapping passages. Words are weighted by TF-IDF, with document
frequencies over the whole corpus, and projected on the leading singular vectors of the benchmark's passages,
found by a randomised SVD whose products are summed over Spark partitions; their number grows with what the benchmark
holds. Passages of documents close to one of an item by the cosine of their latent vectors are candidates; a candidate is confirmed by the longest common subsequence of its words and the
item's. Where that covers the item only in part, its answer, the rarest words of its last sentence, must also
occur in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.llm import words
from tabcluster.llm.tables import stage

BUCKETS = 1 << 16
"""Words are counted by hash in this many buckets, so tables of words have a fixed size."""

STRIDE = 8
PASSAGE = 3 * STRIDE
RANK = 256
"""The latent space has at least this many dimensions, and doubles them until it keeps ENERGY."""

ENERGY = 0.8
"""Share of the squared length of the benchmark's passages that the latent space keeps."""

COSINE = 0.45
SAME = 0.8
"""Share of an item's words, in order, that makes a passage a copy of it."""

REWORDED = 0.55
"""Share that makes it a rewording, if it also holds the item's answer."""


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def document_weights(df: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of every word bucket over all of ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, chunk in words.chunks(batch.column(text)):
                buckets = _bucket(chunk.hashes)
                for a, b in zip(chunk.first[:-1], chunk.first[1:], strict=True):
                    seen[np.unique(buckets[a:b])] += 1
                    docs += 1
        used = np.flatnonzero(seen)
        columns = [pa.array(np.append(used, -1)), pa.array(np.append(seen[used], docs))]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "n"])

    counts = df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = int(counts.loc[counts["bucket"] == -1, "n"].sum())
    out = np.full(BUCKETS, np.log(1.0 + total) + 1)
    known = counts[counts["bucket"] >= 0]
    out[known["bucket"]] = np.log((1.0 + total) / (1.0 + known["n"])) + 1
    return out.astype(np.float32)


@dataclass
class Items:
    """Benchmark passages as latent vectors, the item of each, and the word hashes of the items and their answers.

    ``column`` gives the row of ``basis`` for each word bucket, -1 for words that no item has.
    """

    weights: np.ndarray
    column: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    ids: list
    texts: list[np.ndarray]
    answers: list[np.ndarray]

    def __post_init__(self):
        self.words = np.unique(np.concatenate([*self.texts, np.zeros(1, np.uint64)]))
        self.numbers = [np.searchsorted(self.words, t) for t in self.texts]

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The place of every word in ``words``; words of no item get the length of ``words``."""
        found = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[found] == hashes, found, len(self.words))


def _item_passages(count: int) -> list[tuple[int, int]]:
    last = max(0, count - PASSAGE)
    return [(a, min(count, a + PASSAGE)) for a in sorted({*range(0, last + 1, STRIDE), last})]


def _latent_basis(passages: DataFrame, weights: np.ndarray, column: np.ndarray, rank: int, passes: int = 4) -> np.ndarray:
    """The ``rank`` leading right singular vectors of the TF-IDF rows of ``passages`` (``buckets``: array of word buckets).

    A random basis is multiplied by the rows and back, summed over partitions, and made orthogonal, ``passes`` times.
    """
    spark, size = passages.sparkSession, int(column.max()) + 1
    basis = np.random.default_rng(3).normal(size=(size, min(rank, size))).astype(np.float32)
    for _ in range(passes):
        shared = spark.sparkContext.broadcast((weights, column, basis))

        def multiply(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            weights, column, basis = shared.value
            total = np.zeros_like(basis)
            for frame in frames:
                for at in range(0, len(frame), 32):
                    block = frame["buckets"].iloc[at : at + 32]
                    used, place = np.unique(column[np.concatenate(list(block))], return_inverse=True)
                    scale = np.concatenate([weights[row] / np.linalg.norm(weights[row]) for row in block])
                    rows = np.zeros((len(block), len(used)), np.float32)
                    np.add.at(rows, (np.repeat(np.arange(len(block)), [len(row) for row in block]), place), scale)
                    total[used] += rows.T @ (rows @ basis[used])
            part = np.array_split(np.arange(len(total)), 32)
            yield pd.DataFrame({"part": range(32), "sums": [total[p].tobytes() for p in part]})

        def add(frame: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(x, np.float32) for x in frame["sums"])
            return pd.DataFrame({"part": frame["part"][:1], "sums": [total.tobytes()]})

        sums = passages.mapInPandas(multiply, "part int, sums binary").groupBy("part").applyInPandas(add, "part int, sums binary")
        rows = sorted(sums.collect())  # one row for each word of the benchmark, in 32 parts
        basis = np.linalg.qr(np.frombuffer(b"".join(r.sums for r in rows), np.float32).reshape(basis.shape))[0]
    return basis


def prepare(benchmark: DataFrame, weights: np.ndarray, key: str = "item_id", text: str = "text") -> Items:
    """Embeds the benchmark's passages; items without words are ignored. The benchmark must fit a broadcast."""
    rows = [r for r in benchmark.select(key, text).distinct().orderBy(key, text).collect() if r[1] and r[0] is not None]
    ids, texts, answers, buckets, owner = [], [], [], [], []
    for item, content in rows:
        chunk = next((c for _, c in words.chunks(pa.array([content]))), None)
        count = len(chunk.hashes)
        if not count:
            continue
        own, bucket = chunk.text(0, 0, count), _bucket(chunk.hashes)
        last = [i for i, w in enumerate(own[:-1]) if w.endswith((".", "?", "!"))]
        tail = range(last[-1] + 1 if last else 0, count)
        answers.append(chunk.hashes[sorted(tail, key=lambda i: -weights[bucket[i]])[:2]])
        for a, b in _item_passages(count):
            buckets.append(bucket[a:b])
            owner.append(len(ids))
        ids.append(item)
        texts.append(chunk.hashes)
    if not ids:
        return Items(weights, np.full(BUCKETS, -1), np.zeros((0, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, int), [], [], [])
    spark = benchmark.sparkSession
    column = np.full(BUCKETS, -1)
    known = np.unique(np.concatenate(buckets))
    column[known] = np.arange(len(known))
    passages = stage(spark.createDataFrame([(b.tolist(),) for b in buckets], "buckets array<long>"), "benchmark-passages")
    lengths = np.array([np.linalg.norm(weights[b]) for b in buckets])
    energy = sum((np.bincount(np.unique(b, return_inverse=True)[1], weights[b]) ** 2).sum() / n**2 for b, n in zip(buckets, lengths, strict=True))
    rank = RANK
    while True:
        basis = _latent_basis(passages, weights, column, rank)
        vectors = np.stack([weights[b] @ basis[column[b]] for b in buckets])
        kept = ((vectors / lengths[:, None]) ** 2).sum()
        if kept >= ENERGY * energy or rank >= len(known):
            break
        rank *= 2
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Items(weights, column, basis, vectors.astype(np.float32), np.array(owner), ids, texts, answers)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two arrays of word hashes.

    The bits of ``open_`` stand for the words of ``a``. Each word of ``b`` clears one bit more for every common
    subsequence that it lengthens, so a whole row of the usual table takes three operations on one long number.
    """
    b = b[np.isin(b, a)]  # other words are in no common subsequence
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    open_ = every
    for word in b.tolist():
        hit = open_ & places[word]
        open_ = ((open_ + hit) | (open_ - hit)) & every
    return len(a) - open_.bit_count()


def _candidates(chunk: words.Words, items: Items) -> dict[tuple[int, int], tuple[float, int, int]]:
    """(text, item) -> (best cosine, first and last word of the passages near the item)."""
    counts = np.diff(chunk.first)
    bucket = _bucket(chunk.hashes)
    weight = items.weights[bucket]
    # Sums over steps of STRIDE words; a passage is three steps of one text.
    steps = -(-counts // STRIDE)
    text_of = np.repeat(np.arange(len(counts)), steps)
    step = np.arange(len(text_of)) - np.repeat(np.cumsum(steps) - steps, steps)
    start = chunk.first[:-1][text_of] + step * STRIDE
    keys, cosines, firsts = [], [], []
    if not len(start):
        return {}
    column = items.column[bucket]
    power = _passage_sums(weight**2, start, text_of)
    # A passage cannot be near an item if few of its words, by weight, occur in any.
    shared = _passage_sums(np.where(column >= 0, weight**2, 0), start, text_of)
    near = np.flatnonzero(shared >= COSINE**2 * power)
    for at in range(0, len(near), 2048):
        rows = near[at : at + 2048]
        latent = _latent(rows, start, text_of, chunk.first, column, weight, items.basis)
        cosine = latent @ items.vectors.T / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        passage, item = np.nonzero(cosine >= COSINE)
        keys.append(text_of[rows[passage]] * len(items.ids) + items.owner[item])
        cosines.append(cosine[passage, item])
        firsts.append(step[rows[passage]] * STRIDE)
    if not keys:
        return {}
    key, value, first = map(np.concatenate, (keys, cosines, firsts))
    order = np.argsort(key, kind="stable")
    pairs, at = np.unique(key[order], return_index=True)
    if not len(pairs):
        return {}
    best = np.maximum.reduceat(value[order], at)
    low, high = np.minimum.reduceat(first[order], at), np.maximum.reduceat(first[order], at)
    texts, owners = np.divmod(pairs, len(items.ids))
    found = zip(best.tolist(), low.tolist(), high.tolist(), strict=True)
    return dict(zip(zip(texts.tolist(), owners.tolist(), strict=True), found, strict=True))


def _latent(
    rows: np.ndarray,
    start: np.ndarray,
    text_of: np.ndarray,
    first: np.ndarray,
    column: np.ndarray,
    weight: np.ndarray,
    basis: np.ndarray,
) -> np.ndarray:
    """Latent vectors of the passages that begin at steps ``rows``; a step that several of them share is added up once."""
    parts = rows[:, None] + np.arange(PASSAGE // STRIDE)
    own = parts < len(start)
    parts = np.minimum(parts, len(start) - 1)
    own &= text_of[parts] == text_of[rows][:, None]
    steps, at = np.unique(parts[own], return_inverse=True)
    place = start[steps][:, None] + np.arange(STRIDE)
    inside = place < first[text_of[steps] + 1][:, None]
    place = np.minimum(place, len(column) - 1)
    used = np.where(inside & (column[place] >= 0), weight[place], 0).astype(np.float32)
    sums = np.zeros((len(steps) + 1, basis.shape[1]), np.float32)  # the last row stands for steps beyond the text
    for j in range(STRIDE):
        sums[:-1] += basis[column[place[:, j]]] * used[:, j : j + 1]
    index = np.full(parts.shape, len(steps))
    index[own] = at
    return sum(sums[index[:, i]] for i in range(index.shape[1]))


def _passage_sums(values: np.ndarray, start: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Sums over each passage: its step of STRIDE words and the next two of the same text."""
    steps = np.add.reduceat(values, start)
    total = steps.copy()
    for later in (1, 2):
        total[:-later] += np.where(text_of[later:] == text_of[:-later], steps[later:], 0)
    return total


def _confirmed(chunk: words.Words, numbers: np.ndarray, i: int, item: int, low: int, high: int, items: Items) -> tuple[float, bool]:
    """The best share of the item's words found in order near the candidate passages, and whether its answer is there.

    ``numbers`` are those of the chunk's words in ``items``.
    """
    wanted, own = items.texts[item], chunk.hashes[chunk.first[i] : chunk.first[i + 1]]
    numbers = numbers[chunk.first[i] : chunk.first[i + 1]]
    reach = len(wanted) + PASSAGE
    best, there = (0.0, False), np.zeros(len(items.words) + 1, bool)

    def shared(window: slice) -> float:
        """Share of the item's words that the window has in any order; no common subsequence covers more."""
        there[numbers[window]] = True
        both = np.count_nonzero(there[items.numbers[item]])
        there[numbers[window]] = False
        return both / len(wanted)

    if shared(slice(max(0, low - reach), high + 2 * reach + PASSAGE)) < REWORDED:
        return best
    for at in range(low - reach, high + 1, reach):
        window = slice(max(0, at), max(0, at + 2 * reach + PASSAGE))
        if shared(window) < max(REWORDED, best[0]):
            continue
        near = own[window]
        share = common_words(wanted, near) / len(wanted)
        best = max(best, (share, bool(np.isin(items.answers[item], near).all())))
    return best


def find(df: DataFrame, items: Items, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``text_key``, ``item``, ``cosine``, ``share``, ``answer``) for every document and benchmark item in it.

    ``item`` is the item's key as text, ``share`` the part of its words found in order, ``text_key`` a hash of the
    text.
    """
    shared = df.sparkSession.sparkContext.broadcast(items)
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            rows, found = [], []
            for first, chunk in words.chunks(batch.column("text")) if items.ids else ():
                numbers = items.numbered(chunk.hashes)
                for (i, item), (cosine, low, high) in _candidates(chunk, items).items():
                    share, answer = _confirmed(chunk, numbers, i, item, low, high, items)
                    if share >= SAME or (share >= REWORDED and answer):
                        rows.append(first + i)
                        found.append((str(items.ids[item]), cosine, share, answer))
            taken = batch.select(["key", "text_key"]).take(pa.array(rows, pa.int64()))
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            columns = [pa.array([f[j] for f in found], t) for j, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*taken.columns, *columns], ["key", "text_key", "item", "cosine", "share", "answer"])

    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    out = rows.mapInArrow(run, f"key {kind}, text_key long, item string, cosine double, share double, answer boolean")
    return out.withColumnRenamed("key", key)
