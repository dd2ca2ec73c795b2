"""Running aggregates over rows in a global order, without gathering the rows of a group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192


def running(df: DataFrame, at: str, values: dict[str, tuple[Callable, str, Callable]], groups: Sequence[str] = ()) -> DataFrame:
    """Adds aggregates over all rows up to and including each one, in the order of ``at``, or over those of its group.

    ``at`` numbers the rows, a group's rows one after the other. ``values`` maps each new column to an aggregate
    function, the column it is taken of and how two of its results combine. Every BLOCK numbers have windows of their
    own; the results of earlier blocks are carried forward, which takes one row a block. Groups must not be NULL.
    """
    df = df.withColumn("__block", F.floor(F.col(at) / BLOCK))
    inside = Window.partitionBy("__block", *groups).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("__block", *groups).agg(*[how(of).alias(f"__all_{out}") for out, (how, of, _) in values.items()])
    carry = totals.select("__block", *groups, *[how(f"__all_{out}").over(earlier).alias(f"__carry_{out}") for out, (how, _, _) in values.items()])
    added = df.withColumns({f"__own_{out}": how(of).over(inside) for out, (how, of, _) in values.items()})
    both = {out: join(F.col(f"__carry_{out}"), F.col(f"__own_{out}")) for out, (_, _, join) in values.items()}
    temporary = [f"__{kind}_{out}" for out in values for kind in ("own", "carry")]
    return added.join(carry, ["__block", *groups], "left").withColumns(both).drop("__block", *temporary)


def plus(carried: Column, own: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + F.coalesce(own, F.lit(0))


def xor(carried: Column, own: Column) -> Column:
    return F.coalesce(carried, F.lit(0)).bitwiseXOR(own)
