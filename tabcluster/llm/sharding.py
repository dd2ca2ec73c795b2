"""Dealing documents into shards of equal size with a k-d tree over what their texts look like.

Texts whose copies fill a shard get one for themselves. Each node of the tree of the others is cut at the byte-weighted median of its widest dimension, until every leaf holds one
shard's share of the bytes. Equal texts have equal coordinates and so stay in one shard. Medians come from
histograms of all documents, refined where the median falls; only bin totals reach Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabcluster.llm.tables import stage

BINS = 2048
TOLERANCE = 1e-4
"""A cut is refined until the bin it falls in holds at most this share of its node's bytes, or a single value."""

ROWS_PER_CELL = 50_000
_LEVELS = 1 << 20  # steps of a dimension; lower bits of a coordinate tell texts of one step apart
_TIES = 1 << 40


def _coordinates(text: Column) -> list[Column]:
    """Length, share of non-ASCII bytes and mean line length, each scaled to 0 to 1 over what texts can have."""
    size = F.octet_length(text) + 1
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    return [F.log2(size) / 31, 1 - (F.length(text) + 1) / size, F.log2(size / lines + 1) / 32]


@dataclass
class _Node:
    """A range of shards and the condition that puts a row in it."""

    first: int
    shards: int
    rows: Column


def _cuts(items: DataFrame, nodes: list[_Node], dimensions: list[str]) -> list[tuple[str, int]]:
    """For each node, its widest dimension and the largest coordinate of its lower part."""
    number = F.lit(None).cast("int")
    for i, node in enumerate(nodes):
        number = F.when(node.rows, i).otherwise(number)
    placed = items.withColumn("node", number).where("node is not null")
    spread = [f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]
    totals = {r.node: r for r in placed.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect()}
    cut, search, spans = {}, {}, {}
    for i, node in enumerate(nodes):
        if i not in totals:
            cut[i] = (dimensions[0], 0)
            continue
        row = totals[i]
        widest = max(dimensions, key=lambda d: row[f"high_{d}"] - row[f"low_{d}"])
        share = row.bytes * (node.shards // 2) / node.shards
        search[i] = (widest, row[f"low_{widest}"], row[f"high_{widest}"], share, row.bytes)
        spans[i] = (row[f"low_{widest}"], row[f"high_{widest}"])
    while search:
        here = F.lit(None).cast("long")
        for i, (d, low, high, _, _) in search.items():
            width = (high - low) // BINS + 1
            inside = (F.col("node") == i) & F.col(d).between(low, high)
            here = F.when(inside, F.floor((F.col(d) - low) / F.lit(width)).cast("long")).otherwise(here)
        bins = placed.select("node", "size", here.alias("bin")).where("bin is not null").groupBy("node", "bin").agg(F.sum("size").alias("bytes"))
        found: dict[int, list[tuple[int, int]]] = {}
        for r in bins.collect():  # at most BINS rows for each node
            found.setdefault(r.node, []).append((r.bin, r.bytes))
        for i, (d, low, high, share, total) in list(search.items()):
            width = (high - low) // BINS + 1
            before = 0
            for b, size in sorted(found[i]):
                if before + size >= share:
                    break
                before += size
            start, end = low + b * width, min(high, low + (b + 1) * width - 1)
            if width == 1 or size <= TOLERANCE * total:
                # The bin goes to the side that leaves the lower part nearer its share.
                # Neither part stays empty if the node has two values.
                fits = before + size - share <= share - before or start == spans[i][0]
                cut[i] = (d, end if fits and end < spans[i][1] else start - 1)
                del search[i]
            else:
                search[i] = (d, start, end, share - before, total)
    return [cut[i] for i in range(len(nodes))]


def _crowded(items: DataFrame, shards: int, dimensions: list[str]) -> list[Column]:
    """Conditions for the texts whose copies hold at least an equal share of what larger ones leave."""
    texts = items.groupBy(*dimensions).agg(F.sum("size").alias("bytes"))
    left, out = items.agg(F.sum("size")).first()[0] or 0, []
    for row in texts.orderBy(F.desc("bytes"), *dimensions).limit(shards - 1).collect():
        if row.bytes * (shards - len(out)) < left:
            break
        same = F.lit(True)
        for d in dimensions:
            same &= F.col(d) == row[d]
        out.append(same)
        left -= row.bytes
    return out


def assign(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``size``, ``text_crc32``, ``shard``, ``slot``) for every row of ``df``.

    ``size`` is the text's UTF-8 length plus 1 (NULL counts as empty), ``slot`` numbers the rows of a shard from 0.
    Shards are as equal in bytes as whole groups of equal texts allow.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    tie = F.pmod(F.xxhash64(value), F.lit(_TIES))
    places = [(F.floor(c * (_LEVELS - 1)).cast("long") * _TIES + tie).alias(f"d{i}") for i, c in enumerate(_coordinates(value))]
    dimensions = [f"d{i}" for i in range(len(places))]
    items = stage(
        df.select(
            F.col(key).alias("key"),
            (F.octet_length(value) + 1).cast("long").alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
            *places,
        ),
        "shard-items",
    )
    crowded = _crowded(items, shards, dimensions)
    leaves, others = [_Node(i, 1, same) for i, same in enumerate(crowded)], F.lit(True)
    for same in crowded:
        others &= ~same
    open_nodes = [_Node(len(crowded), shards - len(crowded), others)]
    while open_nodes:
        leaves += [n for n in open_nodes if n.shards == 1]
        open_nodes = [n for n in open_nodes if n.shards > 1]
        lower = []
        for node, (d, last) in zip(open_nodes, _cuts(items, open_nodes, dimensions) if open_nodes else [], strict=True):
            half = node.shards // 2
            lower.append(_Node(node.first, half, node.rows & (F.col(d) <= last)))
            lower.append(_Node(node.first + half, node.shards - half, node.rows & (F.col(d) > last)))
        open_nodes = lower
    shard = F.lit(None).cast("int")
    for leaf in leaves:
        shard = F.when(leaf.rows, leaf.first).otherwise(shard)
    cells = items.count() // ROWS_PER_CELL + 1
    placed = items.select("key", "size", "text_crc32", "row", shard.alias("shard"), F.pmod(F.xxhash64("row"), F.lit(cells)).alias("cell"))
    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "cell").orderBy("row")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "cell"])
        .select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))
    )
