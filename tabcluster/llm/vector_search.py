"""Nearest neighbours by inner product: an inverted index whose lists are scanned a few dimensions at a time.

Vectors are lengthened by one coordinate that makes all norms equal, so the largest inner product is the smallest
distance, and rotated at random, so every coordinate tells about equally much. Lists come from k-means on a
bounded sample; every vector is indexed. Within a list a query reads the vectors in blocks of columns, and drops
a vector as soon as its partial distance is, by a hypothesis test, too large for the nearest found so far.

Equal vectors are searched once and stand for all their ids. Lists and their queries are split into blocks of
bounded size, so no task holds a whole hot list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.llm.tables import stage

FIT_VECTORS = 20_000
"""At most this many vectors are used to place the lists."""

PROBED = 0.97
"""As many lists are read as hold this share of the nearest neighbours, measured on the sample."""

COLUMNS = 16
DOUBT = 2.1
"""A vector is dropped when its scaled partial distance exceeds the limit by 1 + DOUBT / sqrt(columns read)."""

BLOCK_ROWS = 4096
QUERY_ROWS = 512


@dataclass
class VectorIndex:
    """``radius``: the common norm; ``turn``: the rotation; ``centers``: one row for each list; ``probes`` of them are read."""

    radius: float
    turn: np.ndarray
    centers: np.ndarray
    probes: int

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with the added coordinate, which is zero for queries."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.turn

    def lists(self, placed: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each placed vector, by distance to their centers."""
        far = (self.centers**2).sum(axis=1) - 2 * placed @ self.centers.T
        return np.argpartition(far, count - 1, axis=1)[:, :count] if count < len(self.centers) else np.tile(np.arange(len(self.centers)), (len(placed), 1))


def usable(vector: str) -> Column:
    """True for vectors with only finite components, not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame, column: str = "vector", seed: int = 5) -> VectorIndex | None:
    """Places the lists on a sample of different usable vectors; None when there is none."""
    count, radius = vectors.agg(F.count(F.lit(1)), F.max(F.aggregate(column, F.lit(0.0), lambda s, x: s + x * x))).first()
    if not count:
        return None
    sample = np.array([r[0] for r in vectors.select(column).orderBy(F.xxhash64(column)).limit(FIT_VECTORS).collect()], np.float64)
    random = np.random.default_rng(seed)
    turn = np.linalg.qr(random.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = VectorIndex(float(np.sqrt(radius)), turn, np.zeros((0, len(turn))), 0)
    placed = index.place(sample)
    lists = int(min(max(1, np.sqrt(count) / 2), max(1, len(sample) // 20), 1024))
    centers = placed[random.choice(len(placed), lists, replace=False)]
    for _ in range(8):
        index.centers = centers
        own = index.lists(placed, 1)[:, 0]
        sums, sizes = np.zeros_like(centers), np.bincount(own, minlength=lists)
        np.add.at(sums, own, placed)
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
    index.centers = centers
    index.probes = _enough_probes(index, sample, placed)
    return index


def _enough_probes(index: VectorIndex, sample: np.ndarray, placed: np.ndarray, near: int = 20) -> int:
    """How many lists must be read to meet PROBED of the nearest neighbours, counted within the sample."""
    asks = sample[:: max(1, len(sample) // 500)]
    found = np.argsort(-(asks @ sample.T), axis=1)[:, : near + 1]
    own = index.lists(placed, 1)[:, 0]
    far = (index.centers**2).sum(axis=1) - 2 * index.place(asks, query=True) @ index.centers.T
    order = far.argsort(axis=1).argsort(axis=1)
    return int(np.quantile(np.take_along_axis(order, own[found], axis=1), PROBED)) + 1


def scan(query: np.ndarray, placed: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``placed`` that may be among the ``k`` nearest to ``query``, by partial distances."""
    head = min(len(placed), 4 * k)
    near = ((placed[:head] - query) ** 2).sum(axis=1)
    if head == len(placed):
        return np.arange(head)
    limit = np.partition(near, k - 1)[k - 1]
    alive, partial = np.arange(head, len(placed)), np.zeros(len(placed) - head)
    width = len(query)
    for at in range(0, width, COLUMNS):
        to = min(at + COLUMNS, width)
        partial = partial + ((placed[alive, at:to] - query[at:to]) ** 2).sum(axis=1)
        slack = 1 + 1e-9 if to == width else (1 + DOUBT / np.sqrt(to)) ** 2 * to / width
        keep = partial <= limit * slack + 1e-9
        alive, partial = alive[keep], partial[keep]
        if not len(alive):
            break
    return np.concatenate([np.arange(head), alive])


def search(df: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``queries`` holds, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, in double precision on the original vectors; ties go
    to smaller keys. Vectors that are NULL, zero or hold a NULL or non-finite component take no part; all others
    must have one length.
    """
    doubles = F.transform(vector, lambda x: x.cast("double"))
    rows = df.where(usable(vector) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).alias("id"), queries.alias("asks"), doubles.alias("vector")).withColumn("same", F.xxhash64("vector"))
    rows = stage(rows.dropDuplicates(["id", "same"]), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    first = Window.partitionBy("same").orderBy("id")
    copies = stage(rows.select("same", "id").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1), "vector-ids")
    different = stage(rows.groupBy("same").agg(F.min("id").alias("id"), F.max("asks").alias("asks"), F.first("vector").alias("vector")), "different-vectors")
    index = fit(different)
    kind = df.schema[key].dataType.simpleString()
    if index is None:
        return df.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    shared = df.sparkSession.sparkContext.broadcast(index)

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            vectors = np.stack(frame["vector"])
            own = shared.value.lists(shared.value.place(vectors), 1)[:, 0]
            yield frame.assign(list=own, asks=False)
            asks = frame[frame["asks"]]
            if len(asks):
                index = shared.value
                near = index.lists(index.place(np.stack(asks["vector"]), query=True), index.probes)
                yield asks.loc[asks.index.repeat(near.shape[1])].assign(list=near.ravel(), asks=True)

    placed = stage(different.mapInPandas(listed, f"same long, id {kind}, asks boolean, vector array<double>, list int"), "vector-lists")
    sizes = placed.groupBy("list").agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count_if("asks") / QUERY_ROWS).cast("int").alias("parts"),
    )
    # One row for each list, of which there are at most 1024.
    sized = placed.join(F.broadcast(sizes.where("blocks > 0 and parts > 0")), "list")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = sized.where("not asks").withColumn("block", F.pmod("same", "blocks").cast("int")).withColumn("part", every("parts"))
    asked = sized.where("asks").withColumn("part", F.pmod("same", "parts").cast("int")).withColumn("block", every("blocks"))

    def nearest(vectors: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(asks):
            vectors = vectors.sort_values("id", ignore_index=True)
            plain = np.stack(vectors["vector"])
            placed = shared.value.place(plain)
            questions = np.stack(asks["asked_vector"])
            for same, question, turned in zip(asks["asked_same"], questions, shared.value.place(questions, query=True), strict=True):
                found = np.sort(scan(turned, placed, k + 1))
                score = plain[found] @ question
                best = np.argsort(-score, kind="stable")[: k + 1]
                out.append(pd.DataFrame({"query": same, "same": vectors["same"].to_numpy()[found[best]], "first": vectors["id"].to_numpy()[found[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "same": [], "first": [], "score": []})

    columns = ["list", "block", "part"]
    found = (
        held.select(*columns, "same", "id", "vector")
        .groupBy(*columns)
        .cogroup(asked.toDF(*[f"asked_{c}" for c in asked.columns]).groupBy(*[f"asked_{c}" for c in columns]))
        .applyInPandas(nearest, f"query long, same long, first {kind}, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).select("query", "same", "score")
    by_id = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.join(copies.select("same", "id"), "same").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    asking = rows.where("asks").select(F.col("id").alias("query_id"), F.col("same").alias("query"))
    per_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asking.join(found.select("query", "id", "score"), "query")
        .where("id != query_id")
        .withColumn("rank", F.row_number().over(per_query))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
