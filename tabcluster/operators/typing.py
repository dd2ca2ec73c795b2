"""Typing raw CSV cells: trimming, strict parsing, malformed flags, quarantine reasons and type inference.

All of it is column expressions over the raw rows, so typing is a single projection per row, and type
inference is a single aggregate pass over every cell (never a sample).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    SPECIAL_PATTERN,
    parse_id,
    parse_measure,
    trim_blank,
)
from tabcluster.schemas import FEATURES, ID


def trim_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trims ASCII spaces and tabs from each of ``cols``; cells left empty become NULL."""
    return df.withColumns({c: trim_blank(c) for c in cols})


def type_cells(df: DataFrame, id_col: str = ID, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Adds the typed id and measures, ``malformed``, and the first bad column with its untrimmed cell.

    Present cells that fail the grammar become NULL and mark the row malformed; missing cells are NULL and
    never malformed. ``bad_column`` follows the order id, then the features. Each cell is trimmed once and
    parsed once, in two projections, and the flags compare the two results.
    """
    order = [id_col, *cols]
    trimmed = df.withColumns({f"__trim_{c}": trim_blank(c) for c in order})
    typed = trimmed.withColumns(
        {
            f"__typed_{id_col}": parse_id(F.col(f"__trim_{id_col}")),
            **{f"__typed_{c}": parse_measure(F.col(f"__trim_{c}")) for c in cols},
        }
    )
    bad = {c: F.col(f"__trim_{c}").isNotNull() & F.col(f"__typed_{c}").isNull() for c in order}
    first_bad = F.lit(None).cast("string")
    first_value = F.lit(None).cast("string")
    for c in reversed(order):
        first_bad = F.when(bad[c], F.lit(c)).otherwise(first_bad)
        first_value = F.when(bad[c], F.col(c)).otherwise(first_value)
    flagged = typed.withColumns({"bad_column": first_bad, "bad_value": first_value})
    return flagged.withColumn("malformed", F.col("bad_column").isNotNull()).drop(*[f"__trim_{c}" for c in order])


def typed_view(df: DataFrame, keep: Sequence[str], id_col: str = ID, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Projects the output of :func:`type_cells` to ``keep``, the typed id and measures and ``malformed``."""
    return df.select(
        *keep,
        F.col(f"__typed_{id_col}").alias(id_col),
        *[F.col(f"__typed_{c}").alias(c) for c in cols],
        "malformed",
    )


def column_type_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: integer, decimal and other cells (as stored, untrimmed) and the type they infer.

    'int' when every non-NULL cell is an integer within 32 bits, 'bigint' within 64 bits, 'double' when every
    cell is an integer or a decimal, otherwise 'string'; a column without non-NULL cells is 'string'.
    """
    aggs = []
    for c in cols:
        x = F.col(c)
        is_int = x.rlike(INTEGER_PATTERN)
        is_dec = ~is_int & (x.rlike(DECIMAL_PATTERN) | x.rlike(SPECIAL_PATTERN))
        aggs += [
            F.count(F.when(is_int, 1)).alias(f"{c}__integer_cells"),
            F.count(F.when(is_dec, 1)).alias(f"{c}__decimal_cells"),
            F.count(F.when(x.isNotNull() & ~is_int & ~is_dec, 1)).alias(f"{c}__other_cells"),
            F.count(F.when(is_int & x.try_cast("int").isNull(), 1)).alias(f"{c}__wide_int"),
            F.count(F.when(is_int & x.try_cast("bigint").isNull(), 1)).alias(f"{c}__huge_int"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for c in cols:
        i, d, o = (F.col(f"{c}__{k}") for k in ("integer_cells", "decimal_cells", "other_cells"))
        wide_int, huge_int = F.col(f"{c}__wide_int"), F.col(f"{c}__huge_int")
        inferred = (
            F.when(i + d + o == 0, F.lit("string"))
            .when(o > 0, F.lit("string"))
            .when((d == 0) & (wide_int == 0), F.lit("int"))
            .when((d == 0) & (huge_int == 0), F.lit("bigint"))
            .otherwise(F.lit("double"))
        )
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                i.alias("integer_cells"),
                d.alias("decimal_cells"),
                o.alias("other_cells"),
                inferred.alias("inferred_type"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))
