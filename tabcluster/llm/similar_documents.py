"""Documents with nearly the same words: an exact join on the Jaccard similarity of their word shingles.

A document's set holds its distinct 5-word shingles. Two sets of similarity 0.75 or more differ in few shingles,
so under any common order they must meet within a prefix of each. Shingles that at least ``common`` sets hold
come last in that order, and are indexed in pairs instead of alone: their range of hashes is cut into classes of
a few shingles each, and a prefix is extended until, whatever the other set lacks, a rare shingle or two common
ones of a class remain shared. Candidates from this index are verified on the whole sets.

Sets that share a key are first compared with one leader each. Only if a key still joins several components
are sets of different components compared pairwise, so that large groups of near copies cost as many
comparisons as they have members, and no link between components is missed.

Sets are known by 64-bit hashes, as are shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.llm import words
from tabcluster.llm.components import components
from tabcluster.llm.tables import Scratch, if_small, stage

PERCENT = 75
COMMON = 32
"""A shingle is common if at least this many different sets hold it (more where the filter would fill up)."""

FILTER_BITS = 1 << 25
"""Size of the filter that tells common shingles: fixed, so its broadcast is bounded. A rare shingle taken for a
common one only changes how it is indexed."""

_SPREAD = 64
"""Members of a common key choose leaders in so many groups, and these a leader of their own."""


def set_key(members: np.ndarray) -> int:
    """The 64-bit name of a shingle set; 0 for the empty set."""
    if not len(members):
        return 0
    total = words.mix(np.array([members.sum(dtype=np.uint64) + np.uint64(len(members))], np.uint64))
    return int(total.astype(np.int64)[0]) or 1


def _sets(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """(batch, row, shingle set) for every row."""
    for batch in batches:
        for first, chunk in words.chunks(batch.column(column)):
            for i in range(len(chunk.first) - 1):
                yield batch, first + i, words.shingles(chunk.hashes[chunk.first[i] : chunk.first[i + 1]])


def count_packed(parts: Iterator[pa.RecordBatch], common: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles whose counts (``times``) sum to ``common`` or more over all rows, and these sums."""
    lists = [(b.column("shingles").flatten().to_numpy(), b.column("times").flatten().to_numpy()) for b in parts]
    shingles, times = (np.concatenate([each[i] for each in lists]) for i in (0, 1))
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    first = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(shingles)])
    n = np.add.reduceat(times[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    return shingles[first][n >= common], n[n >= common]


def _common_filter(df: DataFrame, text: str, common: int) -> np.ndarray:
    """A bit array with the bits of all shingles that ``common`` or more different sets hold.

    Shingles travel as packed arrays of 32-bit numbers with their counts, one pair of arrays for each of the ranges they
    are counted in. A range is counted by sorting its numbers, which takes a tenth of the memory of a hash table.
    """
    spark = df.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1) * 4

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            flat = np.concatenate(held) if held else np.zeros(0, np.uint64)
            named = np.sort((flat % np.uint64(ranges) << np.uint64(32)) | (flat >> np.uint64(32)))
            first = np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]])[: len(named)])
            times = np.diff(np.append(first, len(named))).astype(np.int32)
            named = named[first]
            bounds = pa.array(np.searchsorted(named, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (named.astype(np.uint32).view(np.int32), times)]
            return pa.RecordBatch.from_arrays([pa.array(np.arange(ranges, dtype=np.int32)), *lists], ["part", "shingles", "times"])

        for _, _, members in _sets(batches, text):
            key = set_key(members)
            if key in seen or not key:
                continue
            seen.add(key)
            held.append(members)
            size += len(members)
            if size > 500_000:
                yield packed()
                held, size = [], 0
        yield packed()

    def count(part: pa.Table) -> pa.Table:
        shingles, n = count_packed(part.to_batches(), common)
        return pa.table({"shingle": shingles, "n": n})

    packs = df.select(text).mapInArrow(pack, "part int, shingles array<int>, times array<int>")
    counted = packs.groupBy("part").applyInArrow(count, "shingle int, n long")
    scratch = Scratch(spark)
    counted = scratch.stage(counted, "common-shingles")
    while counted.where(F.col("n") >= common).count() > FILTER_BITS // 8:
        common *= 2
    # Bit functions number positions from 1; a shingle's bit is given by the low bits of its packed number.
    bit = F.col("shingle").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("long") + 1
    rows = (
        counted.where(F.col("n") >= common)
        .select(bit.alias("bit"))
        .groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
        .collect()  # FILTER_BITS in all, whatever the input
    )
    scratch.clear()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        at = (row.bucket - 1) * len(row.bits)
        out[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def index_keys(members: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rare shingles, keys of pairs of common ones) under which a set is indexed.

    ``missing`` shingles at most can be absent from a set similar enough, so a prefix that counts ``missing + 1``
    keeps one: a rare shingle counts one, a class of c common shingles c - 1. Classes depend on the size of the
    sets, in powers of two; a set whose partners may reach the next power is indexed for both.
    """
    n = len(members)
    missing = n - -(-PERCENT * n // 100)
    low = (members >> np.uint64(32)) & np.uint64(FILTER_BITS - 1)
    common = (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
    rare = members[~common][: missing + 1]
    left = missing + 1 - len(rare)
    if left <= 0:
        return rare, rare[:0]
    shared = members[common]
    scale = n.bit_length() - 1
    keys = []
    for s in (scale, scale + 1) if 100 * n >= PERCENT << (scale + 1) else (scale,):
        classes = max(0, s - 2)  # the number of bits that tell the class
        kind = shared >> np.uint64(64 - classes) if classes else np.zeros(len(shared), np.uint64)
        fresh = np.concatenate([[True], kind[1:] != kind[:-1]])[: len(kind)]
        counted = np.cumsum(~fresh)
        end = int(np.searchsorted(counted, left)) + 1
        members_, kind = shared[:end], kind[:end]
        for gap in range(1, len(members_)):
            same = kind[gap:] == kind[:-gap]
            if not same.any():
                break
            keys.append(words.mix(words.mix(members_[:-gap][same] + np.uint64(s)) + members_[gap:][same]))
    return rare, np.concatenate(keys) if keys else rare[:0]


def _index(df: DataFrame, text: str, bits: np.ndarray) -> DataFrame:
    """(``key``, ``node``, ``common``): every different set once for each task that holds it."""
    shared = df.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        rows: list[tuple] = []
        size = 0

        def packed() -> pa.RecordBatch:
            def lists(k: int) -> pa.Array:
                bounds = np.concatenate([[0], np.cumsum([len(r[k]) for r in rows])]).astype(np.int32)
                values = np.concatenate([r[k] for r in rows] or [np.zeros(0, np.uint64)]).view(np.int64)
                return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))

            columns = [pa.array([r[0] for r in rows], pa.int64()), lists(1), lists(2)]
            return pa.RecordBatch.from_arrays(columns, ["node", "rare", "common"])

        for _, _, members in _sets(batches, text):
            node = set_key(members)
            if not node or node in seen:
                continue
            seen.add(node)
            rare, common = index_keys(members, shared.value)
            rows.append((node, rare, common))
            size += len(rare) + len(common)
            if size > 500_000:
                yield packed()
                rows, size = [], 0
        yield packed()

    found = df.select(text).mapInArrow(run, "node long, rare array<long>, common array<long>")
    keys = F.array(
        F.struct(F.lit(False).alias("common"), F.col("rare").alias("keys")),
        F.struct(F.lit(True).alias("common"), F.col("common").alias("keys")),
    )
    return found.select("node", F.explode(keys).alias("k")).select(
        "node", "k.common", F.explode("k.keys").alias("key")
    )


def _parity(members: np.ndarray, slots: int) -> bytes:
    """For each of ``slots`` slots, whether an odd number of the set's shingles fall in it."""
    odd = np.bincount((members & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _close(x: str, y: str, column: str = "bits") -> F.Column:
    """False for pairs that cannot be similar: slots of unlike parity number at most the shingles not shared."""
    if column == "bits":
        unlike = sum((F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(8)), F.lit(0))
    else:
        each = F.zip_with(f"{x}.{column}", f"{y}.{column}", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        unlike = F.aggregate(each, F.lit(0), lambda n, b: n + b)
    return (100 + PERCENT) * unlike <= (100 - PERCENT) * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def _sketched(texts: DataFrame) -> DataFrame:
    """(``node``, ``size``, ``bits``, ``wide``) of every text: parities in 512 slots, and in 4096 for large sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [m for _, _, m in _sets(iter([batch]), "text")]
            sizes = pa.array([len(m) for m in sets], pa.int64())
            columns = [batch.column("node"), sizes]
            for slots in (512, 4096):
                bits = np.frombuffer(b"".join(_parity(m, slots) for m in sets), np.int64)
                bounds = np.arange(len(sets) + 1, dtype=np.int32) * (slots // 64)
                columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(bits)))
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "bits", "wide"])

    return texts.mapInArrow(run, "node long, size long, bits array<long>, wide array<long>")


def _texts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """(``node``, ``text``) of the rows whose text ``sources`` names for a set."""
    return rows.withColumn("text_key", F.xxhash64("text")).join(if_small(sources), "text_key").select("node", "text")


def _verified(pairs: DataFrame, sketches: DataFrame, rows: DataFrame, sources: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (``a``, ``b``) of sets whose similarity, measured on their whole texts, is high enough.

    Texts are fetched only for pairs that their wide sketches leave open.
    """
    brief = sketches.select("node", "size", "wide")
    pairs = pairs.join(brief.alias("p"), F.col("a") == F.col("p.node")).join(brief.alias("q"), F.col("b") == F.col("q.node"))
    pairs = scratch.stage(pairs.where(_close("p", "q", "wide")).select("a", "b"), "near-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = _texts(rows, scratch.stage(sources.join(involved, "node", "left_semi"), "near-sets"))
    texts = scratch.stage(texts.groupBy("node").agg(F.first("text").alias("text")), "near-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            last, left = None, None
            for a, x, y in zip(batch.column("a").to_pylist(), *(_texts_sets(batch.column(c)) for c in ("x", "y")), strict=True):
                left = x() if a != last else left
                last, right = a, y()
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = texts.select(F.col("node").alias("a"), F.col("text").alias("x"))
    y = texts.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _texts_sets(texts: pa.Array) -> Iterator:
    for i in range(len(texts)):
        yield lambda one=texts.slice(i, 1): next(words.shingles(c.hashes) for _, c in words.chunks(one))


def link(df: DataFrame, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """Groups documents that are linked by chains of similar pairs.

    Returns, for each row of ``df``, its ``key``, ``text_key`` (a hash of the text), ``n_shingles``, ``group_key``
    and ``component_id``, the smallest key of its group. Documents without words share the group key 0, but are not
    linked: each is a component of its own.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    bits = _common_filter(rows, "text", common)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_key(m), len(m)) for _, _, m in _sets(iter([batch]), "text")]
            columns = [batch.column("key"), batch.column("text_key"), pa.array([s[0] for s in sets], pa.int64()), pa.array([s[1] for s in sets], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "text_key", "node", "n_shingles"])

    kind = df.schema[key].dataType.simpleString()
    named = stage(
        rows.withColumn("text_key", F.xxhash64("text")).mapInArrow(name, f"key {kind}, text_key long, node long, n_shingles long"),
        "document-sets",
    )
    scratch = Scratch(df.sparkSession)
    groups = components(_links(rows, named, bits, scratch))
    scratch.clear()
    grouped = named.join(if_small(groups), "node", "left").withColumn("group", F.coalesce("component", "node"))
    several = stage(
        grouped.where("node != 0").groupBy("group").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "document-groups",
    )
    return grouped.join(if_small(several), "group", "left").select(
        F.col("key").alias(key), "text_key", "n_shingles", F.col("group").alias("group_key"), F.coalesce("first", "key").alias("component_id")
    )


def _links(rows: DataFrame, named: DataFrame, bits: np.ndarray, scratch: Scratch) -> DataFrame:
    """Pairs (``a``, ``b``) of similar sets that connect each group of similar sets."""
    # Rows of a common key are dealt over slots, so that no task gets a whole hot key.
    slot = F.when(F.col("common"), F.pmod("node", F.lit(_SPREAD))).otherwise(0).cast("int")
    together = Window.partitionBy("key", "slot")
    hits = scratch.stage(
        _index(rows, "text", bits)
        .withColumn("slot", slot)
        .withColumn("low", F.min("node").over(together))
        .withColumn("high", F.max("node").over(together))
        .withColumn("company", F.count(F.lit(1)).over(together))
        .where("common or low != high")
        .select("key", "node", "company")
        .distinct(),
        "shared-keys",
    )
    central = scratch.stage(hits.groupBy("node").agg(F.sum("company").alias("company")), "shared-sets")
    keys = central.select("node").join(named, "node").groupBy("node").agg(F.min("text_key").alias("text_key"))
    sources = scratch.stage(keys, "similar-sets")
    sketches = scratch.stage(_sketched(_texts(rows, sources)).dropDuplicates(["node"]), "set-sketches")

    # The set that shares the most keys leads each of its keys; every set is compared with its most frequent leader.
    leaders = (
        hits.select("key", "node").join(if_small(central), "node").groupBy("key").agg(F.max(F.struct("company", "node")).alias("top"))
    )
    votes = (
        hits.select("key", "node")
        .join(leaders.select("key", F.col("top.node").alias("leader")), "key")
        .where("node != leader")
        .groupBy("node", "leader")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = votes.groupBy("node").agg(F.max(F.struct("n", "leader")).alias("best"))
    brief = sketches.select("node", "size", "bits")
    x, y = if_small(brief).alias("x"), if_small(brief).alias("y")
    first = (
        best.select(F.col("best.leader").alias("a"), F.col("node").alias("b"))
        .join(x, F.col("a") == F.col("x.node"))
        .join(y, F.col("b") == F.col("y.node"))
        .where(_close("x", "y"))
        .select("a", "b")
    )
    links = scratch.stage(_verified(scratch.stage(first, "leader-pairs"), sketches, rows, sources, scratch), "similar-pairs")

    labelled = hits.select("key", "node").join(if_small(components(links)), "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("component", "node")).drop("component")
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    rest = scratch.stage(labelled.join(open_keys.select("key"), "key", "left_semi").join(if_small(brief), "node"), "open-keys")
    across = (
        rest.alias("x")
        .join(rest.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.label") < F.col("y.label")) & _close("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    return links.unionByName(scratch.stage(_verified(scratch.stage(across, "open-pairs"), sketches, rows, sources, scratch), "similar-pairs"))
