"""Strict parsing of CSV cell text into ids and measures.

Spark's own casts are lenient (they accept ``1.5d``, hex-like spellings on some paths and trim any control
character), so a cell is first matched against an explicit grammar and only then cast. The grammar:

* id: an optional sign and ASCII digits that fit in 64 bits; leading zeros are allowed.
* measure: an optional sign and ASCII digits with an optional fraction and exponent, or ``NaN``, ``Inf``
  or ``Infinity`` in any letter case with an optional sign.

Trimming removes only ASCII spaces and tabs; a cell that is then empty is missing, never malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell patterns (Java regular expressions).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)\z"
MEASURE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"


def trim_blank(c: Column | str) -> Column:
    """Removes leading and trailing ASCII spaces and tabs; an empty result becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.btrim(col, F.lit(" \t"))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def parse_id(text: Column) -> Column:
    """The id as BIGINT, or NULL when the text is not a 64-bit integer. ``text`` must already be trimmed."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def parse_measure(text: Column) -> Column:
    """The measure as DOUBLE, or NULL when the text is not a number. ``text`` must already be trimmed.

    Spark's cast reads the special spellings in any case (``inf``, ``-Infinity``, ``NaN``) except a signed
    NaN, which is mapped here.
    """
    signed_nan = F.lower(text).isin("+nan", "-nan")
    return F.when(text.rlike(MEASURE_PATTERN), F.when(signed_nan, F.lit(float("nan"))).otherwise(text.try_cast("double")))
