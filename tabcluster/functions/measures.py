"""Sign and validity tests on measure columns.

A negative measure means "invalid". The tests follow IEEE comparison: ``-Infinity < 0`` is true, while
``NaN < 0`` and ``-0.0 < 0`` are false, so NaN and negative zero are never treated as negative.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_negative(c: str) -> Column:
    """The cell, or NULL where it is below zero. Keeps the column's type."""
    return F.when(F.col(c) < 0, F.lit(None)).otherwise(F.col(c))


def is_missing(c: str) -> Column:
    """True where the cell is NULL or NaN."""
    return F.col(c).isNull() | F.isnan(F.col(c))


def needs_repair(c: str) -> Column:
    """True where cleaning changes the cell: NULL, NaN or below zero (negative zero is not)."""
    return is_missing(c) | (F.col(c) < 0)


def any_needs_repair(cols: Iterable[str]) -> Column:
    """True where at least one of ``cols`` needs repair."""
    return reduce(lambda a, b: a | b, [needs_repair(c) for c in cols])


def is_complete(cols: Iterable[str]) -> Column:
    """True where every cell is present, not NaN, finite and at least zero (negative zero counts as zero)."""
    tests = [
        F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) >= 0) & (F.col(c) < F.lit(float("inf")))
        for c in cols
    ]
    return reduce(lambda a, b: a & b, tests)


def valid_or_null(c: str) -> Column:
    """The cell where it is a valid measure (not NULL, NaN or negative), else NULL; used for means."""
    return F.when(~F.isnan(F.col(c)) & (F.col(c) >= 0), F.col(c))
