"""Quality scores by nearest-neighbour voting in a latent semantic space.

The terms of a text describe how it is written, not what it says: the shapes of its words (``Aa,``, ``A!``),
pairs of neighbouring shapes, and words that repeat the one before or an earlier one. Term counts are weighted by
TF-IDF and projected on the leading singular vectors of a labelled sample. The sample's vectors are broadcast;
every document is compared with all of them by blocked matrix products, and its nearest neighbours vote with
weights that grow with their cosine similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.llm.memo import Numbering

FIT_DOCUMENTS = 4000
"""At most this many labelled documents form the reference set, which bounds the broadcast."""

TERMS = 1024
RANK = 48
NEIGHBOURS = 15
SHARPNESS = 8
"""A neighbour's vote weighs its cosine similarity to this power."""

LONGEST_WORD = 64
"""Longer runs without white space, as in scripts that set none between words, count as several words."""

KNOWN_WORDS = 400_000
_BLOCK = 1024


def _shape(word: str) -> int:
    """A stable number for a word's shape: letter case, digits and signs, with repeated characters as one."""
    plain = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    squeezed = re.sub(r"(.)\1+", r"\1", plain)
    number = 7
    for c in squeezed:
        number = (number * 1_000_003 + ord(c)) % 2_147_483_647
    return number


def _words(text: str) -> list[str]:
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]


def term_counts(texts: list[str], numbers: Numbering, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed terms, one row for each text, and the shape table grown by the words first seen here."""
    docs = [np.fromiter(map(numbers.__getitem__, _words(t)), np.int64) for t in texts]
    shapes = np.concatenate([shapes, np.array([_shape(w) for w in numbers.take_fresh()], np.int64)])
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, words in zip(out, docs, strict=True):
        if not len(words):
            continue
        shape = shapes[words]
        single = shape % (TERMS // 2 - 2)
        double = (shape[:-1] * 31 + shape[1:]) % (TERMS // 2) + TERMS // 2
        row += np.bincount(np.concatenate([single, double]), minlength=TERMS)
        row[TERMS // 2 - 2] = np.count_nonzero(words[1:] == words[:-1])
        row[TERMS // 2 - 1] = len(words) - len(np.unique(words))
    return out, shapes


@dataclass
class QualityModel:
    """TF-IDF weights, latent basis, and the labelled reference vectors with their labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit latent vectors of rows of term counts; a row without terms stays zero."""
        latent = (np.log1p(counts) * self.idf) @ self.basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Each row's share of label 1 among its nearest labelled vectors, weighted by similarity."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(counts), prior)
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(counts) if k else 0, _BLOCK):
            cosine = self.embed(counts[at : at + _BLOCK]) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1).astype(np.float64), 0) ** SHARPNESS
            total = weight.sum(axis=1)
            vote = (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
            out[at : at + _BLOCK] = np.where(total > 1e-12, vote, prior)
        return np.clip(out, 0.0, 1.0)


def _counts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    numbers, shapes = Numbering(), np.zeros(0, np.int64)
    for batch in batches:
        if len(numbers) > KNOWN_WORDS:
            numbers, shapes = Numbering(), shapes[:0]
        texts = batch.column(text)
        counts, shapes = term_counts([texts[i].as_py() or "" for i in range(len(texts))], numbers, shapes)
        yield batch, counts


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id") -> QualityModel:
    """Builds the reference set from labelled documents.

    ``labels`` holds (``key``, ``label``) with labels 0 and 1; rows with a NULL are ignored. At most
    FIT_DOCUMENTS keys are used, those with the smallest hash. Without any, every text scores 0.5.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(key)
        .agg(F.avg(label).alias("__label"))
        .orderBy(F.xxhash64(key), key)
        .limit(FIT_DOCUMENTS)
    )
    # At most FIT_DOCUMENTS narrow rows, so the broadcast is bounded.
    rows = documents.select(key, text).join(F.broadcast(chosen), key).select(F.col(text).alias("text"), "__label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts in _counts(batches, "text"):
            packed = pa.array([row.tobytes() for row in counts.astype(np.float16)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("__label"), packed], ["label", "counts"])

    found = rows.mapInArrow(count, "label double, counts binary").limit(2 * FIT_DOCUMENTS).toPandas()
    if found.empty:
        return QualityModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    counts = np.vstack([np.frombuffer(c, np.float16) for c in found["counts"]]).astype(np.float32)
    counts = np.minimum(counts, np.float32(65504))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = np.log1p(counts) * idf
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
    values, basis = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(idf, basis[:, ::-1][:, :RANK].astype(np.float32), np.zeros((0, RANK)), found["label"].to_numpy())
    model.vectors = model.embed(counts).astype(np.float32)
    return model


def score(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Adds the quality score, 0 to 1, of every whole text; NULL texts score as empty ones."""
    df = df.drop(out)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts in _counts(batches, text):
            scores = pa.array(shared.value.score(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())]))
