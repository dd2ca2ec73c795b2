"""The trie of conversations that start alike, and what sharing their common turns would save.

Every distinct sequence of first turns is a node; the conversations that start with it are its members. Sums over
subtrees come from an Euler tour: each node has an arc that enters it and one that leaves it, and each arc knows the
next. Pointer jumping ranks the arcs: every round doubles the reach of all pointers, so rounds grow with the
logarithm of the arcs. What lies between the two arcs of a node is its subtree, so differences of running sums along
the tour give each subtree's leaves and savings. Neither a long conversation, nor a node with many children or members
is gathered in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.llm.tables import stage
from tabcluster.operators.keys import number_rows
from tabcluster.operators.running import plus, running, xor
from tabcluster.sources.storage import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes``, one row for each, and ``ends`` (``conversation``, ``prefix``): the node each conversation ends at."""

    nodes: DataFrame
    ends: DataFrame


def _numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    return number_rows(df, order, new_work_dir(df.sparkSession, name), start=0, out="n")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` and two keys of 64 bits for the turns up to it (``k0``, ``k1``) and before it (``p0``, ``p1``).

    A key joins hashes of every turn and its place, so it can be built from parts of a long conversation.
    """
    turns = _numbered(turns, ["conversation", "turn", "said"], "turns").withColumn("one", F.lit(1))
    turns = running(turns, "n", {"depth": (F.sum, "one", plus)}, ["conversation"])
    turns = turns.withColumns({f"s{i}": F.xxhash64(F.lit(i), "said", "again", "depth") for i in range(2)})
    turns = running(turns, "n", {f"k{i}": (F.bit_xor, f"s{i}", xor) for i in range(2)}, ["conversation"])
    return turns.withColumns({f"p{i}": F.col(f"k{i}").bitwiseXOR(F.col(f"s{i}")) for i in range(2)})


def rank(arcs: DataFrame, count: int) -> DataFrame:
    """(``arc``, ``rank``) of a linked list of ``count`` arcs (``arc``, ``next``), from 0 on; the last one's ``next`` is NULL."""
    state = stage(arcs.withColumn("steps", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long")), "tour")
    for _ in range((count - 1).bit_length()):
        onward = state.select(F.col("arc").alias("next"), F.col("next").alias("onward"), F.col("steps").alias("more"))
        moved = state.where("next is not null").join(onward, "next")
        moved = moved.select("arc", F.col("onward").alias("next"), (F.col("steps") + F.col("more")).alias("steps"))
        state = stage(state.where("next is null").unionByName(moved), "tour")
    return state.select("arc", (F.lit(count - 1) - F.col("steps")).alias("rank"))


def _prefix() -> Column:
    return F.concat(*[F.lpad(F.hex(f"k{i}"), 16, "0") for i in range(2)])


def build(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
) -> Trie:
    """The trie of all conversations, ordered by ``turn``, NULL first; turns alike in it are ordered by their content.

    A NULL role or text counts as empty, and NULL is a conversation like any other. ``conversations`` names those to
    count, for some may have no turns; by default they are those of ``turns``. Nodes have the columns ``prefix`` (their
    key), ``conversation`` (the smallest member), ``depth``, ``parent`` (the parent's ``conversation``), ``n_members``,
    ``n_children``, and over the subtree ``n_leaves`` and ``saved_words``: the words of every node's last turn, once for
    each member but the first. The root has depth 0. Without conversations there is no node.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    key = F.struct(F.col(conversation).alias("id"))
    rows = turns.select(
        key.alias("conversation"),
        F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("said"),
        F.xxhash64(F.lit("again"), *said).alias("again"),
        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"),
    )
    rows = stage(_prefixes(rows).select("conversation", "depth", "words", "k0", "k1", "p0", "p1"), "prefixes")
    every = (turns if conversations is None else conversations).select(key.alias("conversation")).distinct()
    root = every.agg(F.min("conversation").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 0")
    nodes = rows.groupBy("k0", "k1").agg(
        F.min("conversation").alias("first"),
        F.count(F.lit(1)).alias("members"),
        *[F.min(c).alias(c) for c in ("p0", "p1", "depth", "words")],
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = root.select(zero.alias("k0"), zero.alias("k1"), "first", "members", none.alias("p0"), none.alias("p1"), zero.alias("depth"), zero.alias("words"))
    # In this order the root is number 0 and the children of a node follow each other.
    nodes = _numbered(nodes.unionByName(root), ["p0", "p1", "k0", "k1"], "nodes")
    children = nodes.where("p0 is not null").groupBy(F.col("p0").alias("k0"), F.col("p1").alias("k1"))
    children = children.agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count(F.lit(1)).alias("children"))
    nodes = stage(nodes.drop("p0", "p1").join(children, ["k0", "k1"], "left").fillna(0, ["children"]), "nodes")
    parents = nodes.where("children > 0")
    nodes = (
        nodes.join(parents.select(F.col("high").alias("n"), F.col("n").alias("up")), "n", "left")
        .join(parents.select(F.col("low").alias("n"), F.struct(F.col("low"), F.col("first")).alias("parent")), "n", "left")
    )
    nodes = stage(running(nodes, "n", {"parent": (F.max, "parent", F.greatest)}), "nodes")

    enter, leave = 2 * F.col("n"), 2 * F.col("n") + 1
    after = F.when(F.col("n") > 0, F.coalesce(2 * F.col("up") + 1, leave + 1))
    arcs = F.array(
        F.struct(enter.alias("arc"), F.coalesce(2 * F.col("low"), leave).alias("next")), F.struct(leave.alias("arc"), after.alias("next"))
    )
    ranked = rank(nodes.select(F.inline(arcs)), 2 * nodes.count())
    own = {"leaf": (F.col("children") == 0).cast("long"), "saved": (F.col("members") - 1) * F.col("words")}
    tour = ranked.withColumn("n", F.floor(F.col("arc") / 2)).join(nodes.select("n", *[v.alias(c) for c, v in own.items()]), "n")
    entered = {c: F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(0) for c in own}
    sums = running(tour.withColumns(entered), "rank", {f"to_{c}": (F.sum, c, plus) for c in own})
    # The sum at the entering arc holds the node itself already.
    sums = sums.groupBy("n").agg(*[(F.max(f"to_{c}") - F.min(f"to_{c}") + F.max(c)).alias(f"all_{c}") for c in own])
    nodes = nodes.join(sums, "n").select(
        _prefix().alias("prefix"),
        F.col("first.id").alias("conversation"),
        "depth",
        F.col("parent.first.id").alias("parent"),
        F.col("members").alias("n_members"),
        F.col("children").alias("n_children"),
        F.col("all_leaf").alias("n_leaves"),
        F.col("all_saved").alias("saved_words"),
    )
    last = rows.groupBy("conversation").agg(F.max(F.struct("depth", "k0", "k1")).alias("last"))
    ends = every.join(last, "conversation", "left").select("conversation.id", *[F.coalesce(f"last.k{i}", zero).alias(f"k{i}") for i in range(2)])
    return Trie(nodes, ends.select(F.col("id").alias("conversation"), _prefix().alias("prefix")))
