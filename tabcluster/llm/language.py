"""Language identification from piece probabilities, summed over all segmentations of each word.

Every language has a unigram distribution over one fixed set of pieces: the letter pieces of a published
multilingual vocabulary and all single bytes. A word's probability in a language is the sum over all ways to cut
it into pieces, computed by a forward pass; a text's is the product over its words. The distributions are
learned by expectation-maximisation: each pass counts expected piece uses with a forward and a backward pass.

A text that is NULL or has no letter gets the language ``und`` and score 0.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabcluster.llm.memo import Numbering
from tabcluster.llm.tables import stage

UNKNOWN = "und"
FIT_DOCUMENTS = 1000
"""About this many different labelled texts of each language, or all if it has fewer, teach the distributions."""

KNOWN_WORDS = 400_000
"""A task forgets its scored words when it holds this many, which bounds its memory."""

_LETTERS = re.compile(r"[^\W\d_]+")
_CELLS = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_SHARES = 1 << 40


def _keys(sums: np.ndarray, length: int) -> np.ndarray:
    """Keys of pieces of ``length`` bytes: the length, then 56 bits of the polynomial hash in ``sums``."""
    return sums >> np.uint64(8) | np.uint64(length << 56)


def _key(piece: bytes) -> int:
    total = 0
    for byte in piece:
        total = (total + byte + 1) * _BASE % (1 << 64)
    return total >> 8 | len(piece) << 56


def read_pieces(folder: str, name: str = "byte_bpe_multi_50k.tiktoken") -> np.ndarray:
    """Sorted keys of the vocabulary's letter pieces (lower-cased, without a leading space) and of all bytes."""
    found = {bytes([b]) for b in range(256)}
    with open(f"{folder}/{name}", "rb") as f:
        for line in f:
            token = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower()
            if token.isalpha():
                found.add(token.encode())
    return np.array(sorted(map(_key, found)), np.uint64)


@dataclass
class LanguageModel:
    """Piece ``keys[i]`` has the probability ``weights[i, j]`` in ``languages[j]``."""

    keys: np.ndarray
    weights: np.ndarray
    languages: list[str]

    @property
    def longest(self) -> int:
        """Bytes of the longest piece."""
        return int(self.keys[-1] >> np.uint64(56))

    def _grids(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of similar length together: (their indices, piece of each length ending at each position)."""
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        first = np.searchsorted(self.keys, [n << 56 for n in range(self.longest + 2)])  # keys by length
        cells = _CELLS // self.longest
        at = 0
        while at < len(order):
            to = at + 1
            while to < len(order) and (to + 1 - at) * lengths[order[to]] <= cells:
                to = min(len(order), at + 2 * (to - at))
            while to > at + 1 and (to - at) * lengths[order[to - 1]] > cells:
                to -= max(1, (to - at) // 8)
            rows = order[at:to]
            longest = int(lengths[rows].max())
            joined = b"".join(words[i].rjust(longest, b"\0") for i in rows)
            grid = np.frombuffer(joined, np.uint8).reshape(len(rows), -1).astype(np.uint64) + np.uint64(1)
            most = min(self.longest, longest)
            pieces = np.full((most, longest, len(rows)), -1, np.int32)
            sums = np.zeros((len(rows), longest), np.uint64)
            start = longest - lengths[rows]
            for n in range(1, most + 1):
                sums[:, n - 1 :] += grid[:, : longest - n + 1] * np.uint64(pow(_BASE, n, 1 << 64))
                own = self.keys[first[n] : first[n + 1]]
                if not len(own):
                    continue
                full = _keys(sums, n)
                found = np.minimum(np.searchsorted(own, full), len(own) - 1)
                inside = np.arange(longest)[None, :] - n + 1 >= start[:, None]
                pieces[n - 1] = np.where((own[found] == full) & inside, found + first[n], -1).T
            yield rows, pieces
            at = to

    def _forward(self, pieces: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward sums and the log of their scale, for each position of right-aligned words."""
        most, longest, rows = pieces.shape
        sums = np.zeros((longest + 1, rows, weights.shape[1]))
        scale = np.zeros((longest + 1, rows))
        began = np.zeros(rows, bool)
        for i in range(longest):
            starts = (pieces[0, i] >= 0) & ~began
            sums[i, starts] = 1.0
            began |= starts
            total = np.zeros((rows, weights.shape[1]))
            for n in range(1, min(most, i + 1) + 1):
                hit = np.flatnonzero(pieces[n - 1, i] >= 0)
                if len(hit):
                    gap = np.exp(scale[i + 1 - n, hit] - scale[i, hit])[:, None]
                    total[hit] += sums[i + 1 - n, hit] * weights[pieces[n - 1, i, hit]] * gap
            top = total.max(axis=1)
            top[top <= 0] = 1.0
            sums[i + 1] = total / top[:, None]
            scale[i + 1] = scale[i] + np.log(top)
        return sums, scale

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability in each language."""
        weights = np.vstack([self.weights, np.zeros(len(self.languages))])  # row -1: no such piece
        out = np.zeros((len(words), len(self.languages)))
        for rows, pieces in self._grids(words):
            sums, scale = self._forward(pieces, weights)
            out[rows] = np.log(np.maximum(sums[-1], 1e-300)) + scale[-1][:, None]
        return out

    def expected_uses(self, words: list[bytes], language: int, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of every piece in ``words``, which occur ``counts`` times each."""
        weights = np.append(self.weights[:, language], 0.0)[:, None]
        uses = np.zeros(len(self.keys) + 1)
        for rows, pieces in self._grids(words):
            sums, scale = self._forward(pieces, weights)
            most, longest, _ = pieces.shape
            back = np.zeros((longest + 1, len(rows)))  # backward sums times the whole scale of what follows
            back[longest] = 1.0 / np.maximum(sums[-1, :, 0], 1e-300)
            for i in range(longest - 1, -1, -1):
                for n in range(1, min(most, i + 1) + 1):
                    hit = np.flatnonzero(pieces[n - 1, i] >= 0)
                    piece = pieces[n - 1, i, hit]
                    step = weights[piece, 0] * np.exp(scale[i + 1 - n, hit] - scale[i + 1, hit])
                    share = step * back[i + 1, hit]
                    back[i + 1 - n, hit] += share
                    np.add.at(uses, piece, share * sums[i + 1 - n, hit, 0] * counts[rows[hit]])
        return uses[:-1]


def fit(labelled: DataFrame, pieces: np.ndarray, text: str = "text", lang: str = "lang", passes: int = 3) -> LanguageModel:
    """Learns the piece distributions from labelled texts; rows without a text or label are ignored.

    Repeated texts count once. Of a language with more than FIT_DOCUMENTS different texts, those with the smallest
    hashes are used. Without any labelled text the model knows no language and every text is ``und``.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    known = known.select(F.xxhash64(text).alias("hash"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("texts"))
    chosen = (
        known.join(F.broadcast(sizes), "lang")  # one row for each language
        .where(F.pmod("hash", F.lit(_SHARES)) <= F.lit(float(FIT_DOCUMENTS * _SHARES)) / F.col("texts"))
        .groupBy("lang", "hash")
        .agg(F.lower(F.first("text")).alias("text"))
    )
    words = stage(
        chosen.select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n")),
        "language-words",
    )
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    model = LanguageModel(pieces, np.full((len(pieces), len(languages)), 1.0 / len(pieces)), languages)
    spark = labelled.sparkSession
    for _ in range(passes if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def count(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            model = shared.value
            total = np.zeros(model.weights.shape)
            for frame in frames:
                for j, name in enumerate(model.languages):
                    own = frame[frame["lang"] == name]
                    if len(own):
                        texts = [w.encode() for w in own["word"]]
                        total[:, j] += model.expected_uses(texts, j, own["n"].to_numpy(np.float64))
            piece, j = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "language": j, "uses": total[piece, j]})

        uses = (
            words.mapInPandas(count, "piece long, language long, uses double")
            .groupBy("piece", "language")
            .agg(F.sum("uses").alias("uses"))
            .toPandas()  # at most one row for each piece and language
        )
        total = np.full(model.weights.shape, 0.05)
        total[uses["piece"], uses["language"]] += uses["uses"]
        model = LanguageModel(pieces, total / total.sum(axis=0), languages)
    return model


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the posterior probability of that language with equal priors.

    Existing columns of these names are replaced.
    """
    df = df.drop("lang_pred", "score")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers, scores = Numbering(), np.zeros((0, len(model.languages) + 1))
        for batch in batches:
            texts = batch.column(text)
            if len(numbers) > KNOWN_WORDS:
                numbers, scores = Numbering(), scores[:0]
            docs = [
                np.fromiter(map(numbers.__getitem__, _LETTERS.findall((texts[i].as_py() or "").lower())), np.int64)
                for i in range(len(texts))
            ]
            fresh = numbers.take_fresh()
            letters = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in fresh]
            # The last column counts words that have a letter.
            new = np.zeros((len(fresh), scores.shape[1]))
            real = np.flatnonzero([bool(w) for w in letters])
            if len(real) and model.languages:
                new[real, :-1] = model.word_scores([letters[i].encode() for i in real])
            new[real, -1] = 1
            scores = np.vstack([scores, new])
            totals = np.array([scores[d].sum(axis=0) for d in docs]).reshape(len(docs), -1)
            yield _answers(batch, totals, model.languages)

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))


def _answers(batch: pa.RecordBatch, totals: np.ndarray, languages: list[str]) -> pa.RecordBatch:
    known = (totals[:, -1] > 0) & bool(languages)
    names, score = np.full(len(totals), UNKNOWN, object), np.zeros(len(totals))
    if known.any():
        logs = totals[known, :-1]
        best = logs.argmax(axis=1)
        names[known] = np.array(languages, object)[best]
        score[known] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    columns = [*batch.columns, pa.array(names.tolist(), pa.string()), pa.array(score)]
    return pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])
