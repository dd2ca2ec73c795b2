"""Removing lines that nearly repeat an earlier line anywhere in the corpus.

A line's character shingles are the SHINGLE characters from each of its positions. For the search, every SHINGLE bytes of
a line are hashed and dealt into PARTS by their hash, and BANDS times ROWS minimum hashes are taken over each part; lines
that agree in all hashes of a band meet in a bucket, as 98.7 % of pairs at the similarity asked for do. Lines that meet
are compared by all their minimum hashes first: of similar lines three in four agree, and where less than half do, the
pair is dropped, which loses fewer than one similar pair in a million. Each line is compared with one leader of each of its
buckets, on the exact Jaccard similarity of the shingle sets; where a bucket then still holds several groups, lines of
different groups are compared with each other, unless one is much closer to the leader than the other, or sketches of their
shingle sets show that too few shingles are shared; neither rules out a similar pair. Of each connected group only the first
line stays, by document key and position. Blank lines are kept. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.llm.components import components
from tabcluster.llm.tables import Scratch, if_small, stage

SHINGLE = 5
PARTS = 4
BANDS = 4
ROWS = 5

NAMES = 2_000_000
"""Names of lines or buckets alone, 8 bytes each, are broadcast up to this counted number."""

SIMILARITY = 0.75

HASH_BITS = 12

SLOTS = 1024
"""A sketch tells for so many slots whether an odd number of a line's shingles fall in them. Twice as many made the join that
compares sketches eight times slower."""

_ODD = [f"odd{i}" for i in range(SLOTS // 64)]
_BUCKETS = [f"b{i}" for i in range(PARTS * BANDS)]
_BRIEFS = [f"brief{i}" for i in range(-(-len(_BUCKETS) // 3))]
_SEEDS = [(i + 1) * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for i in range(BANDS * ROWS)]


def _normal(line: str) -> Column:
    return F.btrim(F.lower(line), F.lit(" \t\x0b\f\r"))


def _shingles(line: str) -> Column:
    """Hashes of the different character shingles of a line without the white space around it; a shorter line is one."""
    wide = F.encode(_normal(line), "UTF-32")  # four bytes a character
    starts = lambda b: F.sequence(F.lit(1), F.greatest(F.octet_length(b) - (4 * SHINGLE - 1), F.lit(1)), F.lit(4))
    # The inner function refers to one computed value, not to the expression that trims the line.
    cut = F.transform(F.array(wide), lambda b: F.transform(starts(b), lambda i: F.xxhash64(F.substring(b, i, F.lit(4 * SHINGLE)))))
    return F.array_distinct(cut[0])


def _signatures(lines: DataFrame) -> DataFrame:
    """(``line``, ``b0``, ``b1``, ...): for each different line, the bucket of every band of minimum hashes.

    Hashes combined with a seed are in another order for every seed, so each minimum is of another random shingle. A bucket
    is named by HASH_BITS of each of its hashes and the number of the band; parts without a shingle have none. Equal lines
    become one before their shingles are made, which then stay in the same partition.
    """
    texts = lines.groupBy(F.xxhash64("line").alias("line")).agg(F.first("line").alias("text"))
    texts = texts.select("line", _normal("text").cast("binary").alias("bytes"))
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("bytes") - (SHINGLE - 1), F.lit(1)))
    hashed = texts.select("line", "bytes", F.explode(starts).alias("at")).select("line", F.expr(f"xxhash64(substring(bytes, at, {SHINGLE}))").alias("hash"))
    part = F.pmod("hash", F.lit(PARTS)).alias("part")
    least = hashed.groupBy("line", part).agg(*[F.min(F.col("hash").bitwiseXOR(F.lit(seed))).alias(f"m{i}") for i, seed in enumerate(_SEEDS)])

    def band(b: int) -> Column:
        packed = F.col("part") * BANDS + b
        for i in range(b * ROWS, (b + 1) * ROWS):
            some = F.shiftright(f"m{i}", 8).bitwiseAND(F.lit((1 << HASH_BITS) - 1))  # the lowest bits tell the part
            packed = F.shiftleft(packed, HASH_BITS).bitwiseOR(some)
        return packed.alias(f"band{b}")

    banded = least.select("line", "part", *map(band, range(BANDS)))
    each = [F.max(F.when(F.col("part") == p, F.col(f"band{b}"))) for p in range(PARTS) for b in range(BANDS)]
    return banded.groupBy("line").agg(*[bucket.alias(name) for name, bucket in zip(_BUCKETS, each, strict=True)])


def _briefs() -> list[Column]:
    """All minimum hashes of a line, by four bits each, in a few columns of 64 bits; those of empty parts are 0."""
    low = F.lit(sum(15 << (HASH_BITS * i) for i in range(ROWS)))
    some = [F.coalesce(F.col(c).bitwiseAND(low), F.lit(0)) for c in _BUCKETS]
    packed = [[F.shiftleft(c, 4 * i) for i, c in enumerate(some[at : at + 3])] for at in range(0, len(some), 3)]
    return [reduce(Column.bitwiseOR, three).alias(name) for name, three in zip(_BRIEFS, packed, strict=True)]


def _may_be_similar(p: str, q: str) -> Column:
    """Whether at least half of the minimum hashes of ``p`` and ``q`` agree."""

    def unlike(name: str) -> Column:
        bits = F.col(f"{p}.{name}").bitwiseXOR(F.col(f"{q}.{name}"))
        for by in (2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, by))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111_1111_1111_1111)))

    return reduce(Column.__add__, map(unlike, _BRIEFS)) <= PARTS * BANDS * ROWS // 2


def _meetings(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """(``bucket``, ``line``, ``leader``) of the buckets that hold several lines; the leader is one of them."""
    buckets = signatures.select("line", F.explode(F.array(*_BUCKETS)).alias("bucket")).where("bucket is not null")
    crowded = buckets.groupBy("bucket").agg(F.min("line").alias("leader"), F.max("line").alias("last")).where("leader != last")
    crowded = scratch.stage(crowded.select("bucket", "leader"), "crowded-buckets")
    return scratch.stage(buckets.join(if_small(crowded, NAMES), "bucket"), "bucket-lines")


def _lines(df: DataFrame) -> DataFrame:
    """(``doc``, ``place``, ``line``) of every line that is not blank; ``place`` orders lines over the corpus."""
    each = df.select("doc", "key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    place = F.struct(F.col("key").isNull().alias("none"), "key", "doc", "at")
    return each.where(F.col("line").rlike(r"\S")).select("doc", place.alias("place"), "line")


def _texts(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """(``key``, ``text``) of the lines whose ``key`` is ``wanted``, each once."""
    texts = _lines(source).select(F.xxhash64("line").alias("key"), F.col("line").alias("text")).join(if_small(wanted, NAMES), "key")
    return texts.groupBy("key").agg(F.first("text").alias("text"))


def _sketches(texts: DataFrame) -> DataFrame:
    """(``line``, ``size``, ``odd0``, ``odd1``, ...): the number of a line's shingles, and the slots with an odd number of them."""
    hashed = texts.select(F.col("key").alias("line"), F.explode(_shingles("text")).alias("hash"))
    word = F.pmod(F.shiftright("hash", 6), F.lit(len(_ODD))).alias("word")
    odd = hashed.groupBy("line", word).agg(F.expr("bit_xor(shiftleft(1L, cast(hash & 63 as int)))").alias("odd"), F.count(F.lit(1)).alias("n"))
    each = [F.coalesce(F.max(F.when(F.col("word") == i, F.col("odd"))), F.lit(0)).alias(name) for i, name in enumerate(_ODD)]
    return odd.groupBy("line").agg(F.sum("n").alias("size"), *each)


def _may_share_enough(x: str, y: str) -> Column:
    """False only for lines that are not similar: slots of unlike parity number at most the shingles not shared."""
    unlike = reduce(Column.__add__, [F.bit_count(F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}"))) for name in _ODD])
    return (1 + SIMILARITY) * unlike <= (1 - SIMILARITY) * (F.col(f"{x}.size") + F.col(f"{y}.size")) + 1e-6


def _compared(pairs: DataFrame, source: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (``a``, ``b``) of lines with ``alike``, the Jaccard similarity of their shingle sets."""
    pairs = scratch.stage(pairs, "line-pairs")
    involved = scratch.stage(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "paired-lines")
    texts = scratch.stage(_texts(source, involved), "line-texts")
    for side, out in (("a", "x"), ("b", "y")):
        pairs = pairs.join(texts.select(F.col("key").alias(side), F.col("text").alias(f"{out}_text")), side)
    sets = pairs.select("a", "b", *[_shingles(f"{out}_text").alias(out) for out in ("x", "y")])
    sizes = sets.select("a", "b", (F.size("x") + F.size("y")).alias("both"), F.size(F.array_intersect("x", "y")).alias("shared"))
    # Staged before any filter, which would be moved to the texts and make every set several times.
    return scratch.stage(sizes.select("a", "b", (F.col("shared") / (F.col("both") - F.col("shared"))).alias("alike")), "compared-lines")


def _may_be_linked(x: str, y: str) -> Column:
    """False only for lines too unlike by what is known of the leader of their bucket.

    The Jaccard distance obeys the triangle inequality, so similar lines are about as far from any third line.
    """
    apart = F.abs(F.col(f"{x}.alike") - F.col(f"{y}.alike"))
    return F.coalesce(apart <= 1 - SIMILARITY + 1e-9, F.lit(True))


def _across(hits: DataFrame, compared: DataFrame, briefs: DataFrame, source: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (``a``, ``b``) of lines that share a bucket, are not linked yet and may be similar."""
    links = compared.where(F.col("alike") >= SIMILARITY)
    labelled = hits.join(if_small(components(links)), F.col("line") == F.col("node"), "left")
    labelled = labelled.select("bucket", "line", "leader", F.coalesce("component", "line").alias("label"))
    mixed = labelled.groupBy("bucket", "leader").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(line))").alias("members")
    )
    # Of buckets with the same lines, one is enough.
    mixed = mixed.where("low != high").groupBy("leader", "n", "members").agg(F.min("bucket").alias("bucket")).select("bucket")
    known = compared.select(F.col("a").alias("line"), F.col("b").alias("leader"), "alike")
    rest = labelled.join(mixed, "bucket", "left_semi").join(known, ["line", "leader"], "left").join(briefs, "line")
    rest = rest.withColumn("alike", F.when(F.col("line") == F.col("leader"), 1.0).otherwise(F.col("alike")))
    rest = scratch.stage(rest, "mixed-buckets")
    mixing = scratch.stage(rest.select(F.col("line").alias("key")).distinct(), "mixed-lines")
    rest = rest.join(scratch.stage(_sketches(_texts(source, mixing)), "line-sketches"), "line")
    met = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.label") < F.col("y.label"))
    met = met & _may_be_linked("x", "y") & _may_be_similar("x", "y") & _may_share_enough("x", "y")
    return rest.alias("x").join(rest.alias("y"), met).select(F.col("x.line").alias("a"), F.col("y.line").alias("b")).distinct()


def _groups(source: DataFrame) -> DataFrame:
    """(``node``, ``component``) of the lines that resemble others."""
    scratch = Scratch(source.sparkSession)
    signatures = scratch.stage(_signatures(_lines(source)), "line-signatures")
    hits = _meetings(signatures, scratch)
    involved = scratch.stage(hits.select("line").distinct(), "bucket-members")
    briefs = if_small(scratch.stage(signatures.join(if_small(involved, NAMES), "line").select("line", *_briefs()), "line-briefs"))
    first = hits.where("line != leader").select(F.col("line").alias("a"), F.col("leader").alias("b")).distinct()
    first = first.join(briefs.alias("p"), F.col("a") == F.col("p.line")).join(briefs.alias("q"), F.col("b") == F.col("q.line"))
    compared = _compared(first.where(_may_be_similar("p", "q")).select("a", "b"), source, scratch)
    rest = _compared(_across(hits, compared, briefs, source, scratch), source, scratch)
    groups = components(compared.unionByName(rest).where(F.col("alike") >= SIMILARITY))
    scratch.clear()
    return groups


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with repeated lines taken out of ``text``, and the counts ``n_lines`` and ``n_removed``.

    NULL texts stay NULL. Rows that agree in key and text count as one document and keep the same lines. Existing
    columns named like the counts are replaced.
    """
    df = df.drop("n_lines", "n_removed")
    doc = F.xxhash64(F.col(key), F.col(text))
    source = df.select(doc.alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"))
    scanned = stage(_lines(source).select("doc", "place", F.xxhash64("line").alias("line")), "lines")
    groups = _groups(source)
    grouped = (
        scanned.join(if_small(groups), F.col("line") == F.col("node"), "left")
        .select("doc", "place", F.coalesce("component", "line").alias("group"))
    )
    first = grouped.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    removed = (
        grouped.join(if_small(stage(first.drop("last"), "first-lines")), "group")
        .where("place != first")
        .groupBy("doc")
        .agg(F.collect_set("place.at").alias("__removed"))
    )
    removed = if_small(stage(removed, "removed-lines"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("__removed", i))
    return (
        df.withColumn("__doc", doc)
        .join(removed.withColumnRenamed("doc", "__doc"), "__doc", "left")
        .withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)))
        .withColumn("n_removed", F.when(F.col("__removed").isNull(), 0).otherwise(F.size("__removed")))
        .withColumn(text, F.when(F.col("__removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .drop("__doc", "__removed")
    )
