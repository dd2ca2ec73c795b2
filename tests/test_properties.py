"""Properties of cleaning on generated columns, against a plain-Python statement of the rule."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabcluster.operators.clean import MissingFillValue, build_mart

CELL = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), float("-inf"), -0.0, 0.0, -1.0]),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
)
COLS = ["a", "b"]


def _expected(values):
    valid = [v for v in values if v is not None and not math.isnan(v) and not v < 0]
    if not valid:
        return None
    mean = math.fsum(valid) / len(valid) if all(math.isfinite(v) for v in valid) else float("inf")
    return [mean if v is None or math.isnan(v) or v < 0 else v for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CELL, CELL), min_size=1, max_size=12))
def test_cleaning_matches_the_rule(spark, pairs):
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    want = {c: _expected([r[k + 1] for r in rows]) for k, c in enumerate(COLS)}
    if any(w is None for w in want.values()):
        try:
            build_mart(df, COLS).collect()
        except MissingFillValue:
            return
        raise AssertionError("a column without valid values must fail")
    got = sorted(build_mart(df, COLS).collect(), key=lambda r: r.id)
    assert [r.id for r in got] == [r[0] for r in rows]
    for k, c in enumerate(COLS):
        for r, w, raw in zip(got, want[c], rows):
            v = r[c]
            assert not math.isnan(v) and not v < 0
            if raw[k + 1] is not None and not math.isnan(raw[k + 1]) and not raw[k + 1] < 0:
                assert v == raw[k + 1] and math.copysign(1, v) == math.copysign(1, raw[k + 1])
            else:
                assert v == w or math.isclose(v, w, rel_tol=1e-12)
    again = sorted(build_mart(build_mart(df, COLS), COLS).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in again] == [tuple(r) for r in got]


_ALPHABET = "0123456789+-.eE nNaAiIfFtTy\t"
_NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")
_INTEGER = re.compile(r"[+-]?[0-9]+")


def _python_measure(cell):
    text = None if cell is None else cell.strip(" \t")
    if not text:
        return None, False
    if not _NUMBER.fullmatch(text):
        return None, True
    return float(text), False


def _python_id(cell):
    text = None if cell is None else cell.strip(" \t")
    if not text:
        return None, False
    if not _INTEGER.fullmatch(text) or not -(2**63) <= int(text) < 2**63:
        return None, True
    return int(text), False


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=_ALPHABET, max_size=12)), min_size=1, max_size=40))
def test_cell_grammar_matches_a_plain_statement(spark, cells):
    from tabcluster.operators.typing import type_cells, typed_view
    from tabcluster.schemas import RAW_CELLS

    rows = [("f", i, cell, cell, None, None, None, None) for i, cell in enumerate(cells)]
    typed = typed_view(type_cells(spark.createDataFrame(rows, RAW_CELLS)), ["line_no"]).collect()
    for r in sorted(typed, key=lambda r: r.line_no):
        cell = cells[r.line_no]
        want_value, value_bad = _python_measure(cell)
        want_id, id_bad = _python_id(cell)
        assert r.id == want_id, cell
        if want_value is not None and math.isnan(want_value):
            assert math.isnan(r.energy_100g), cell
        else:
            assert r.energy_100g == want_value, cell
        assert r.malformed == (value_bad or id_bad), cell
