"""Cleaning semantics on small rows built here, including the awkward values."""

import math

import pytest
from pyspark.sql import functions as F

from tabcluster.operators.clean import (
    MissingFillValue,
    build_mart,
    clean_by_group,
    clean_measures,
    impute_apply,
    impute_fit,
    negative_to_null,
)
from tabcluster.schemas import FEATURES

INF = float("inf")
NAN = float("nan")


def _one(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_sign_test_follows_ieee(spark):
    out = negative_to_null(_one(spark, [-INF, -0.0, 0.0, NAN, -1.0, 2.5, None]), ["x"]).collect()
    got = [r.x for r in out]
    assert got[0] is None and got[4] is None and got[6] is None
    assert math.copysign(1, got[1]) == -1 and got[2] == 0.0 and math.isnan(got[3]) and got[5] == 2.5


def test_nan_and_null_are_left_out_of_the_mean_and_filled(spark):
    clean, means = clean_measures(_one(spark, [1.0, 2.0, NAN, None]), ["x"])
    assert means == {"x": 1.5}
    assert [r.x for r in clean.collect()] == [1.0, 2.0, 1.5, 1.5]


def test_integer_column_keeps_its_type_and_truncates(spark):
    clean, _ = clean_measures(_one(spark, [1, 2, None], "int"), ["x"])
    assert dict(clean.dtypes)["x"] == "int"
    assert [r.x for r in clean.collect()] == [1, 2, 1]


def test_infinity_is_valid_and_makes_the_fill_infinite(spark):
    clean, _ = clean_measures(_one(spark, [1.0, INF, None]), ["x"])
    assert [r.x for r in clean.collect()] == [1.0, INF, INF]


@pytest.mark.parametrize("values", [[None, None], [-1.0, NAN], []])
def test_no_valid_value_fails(spark, values):
    with pytest.raises(MissingFillValue):
        clean_measures(_one(spark, values), ["x"])


def test_four_row_sample_mart(spark):
    rows = [
        (1, 250.0, 10.0, 30.0, 5.0, 8.0),
        (2, 300.0, 12.0, 40.0, 8.0, 12.0),
        (3, 180.0, 5.0, 20.0, 3.0, 4.0),
        (4, -1.0, 0.0, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "id int, " + ", ".join(f"{c} double" for c in FEATURES))
    out = {r.id: r for r in build_mart(df).collect()}
    assert out[4].energy_100g == pytest.approx(730 / 3, rel=0, abs=1e-12)
    assert [out[4][c] for c in FEATURES[1:]] == [0.0, 0.0, 0.0, 0.0]
    assert out[1].energy_100g == 250.0


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    rows = [(i, float(i % 7) - 2.0, NAN if i % 5 == 0 else float(i), None if i % 3 == 0 else 1.0, 0.0, -0.0) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in FEATURES))
    once = build_mart(df)
    twice = build_mart(once)
    assert once.count() == 40
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    for c in FEATURES:
        assert once.where(F.col(c).isNull() | F.isnan(c) | (F.col(c) < 0)).count() == 0


def test_mart_needs_an_id(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1.0)], ", ".join(f"{c} double" for c in FEATURES))
    with pytest.raises(ValueError):
        build_mart(df)


def test_fill_matches_mllib_imputer(spark):
    from pyspark.ml.feature import Imputer

    rows = [(float(i) if i % 4 else None, NAN if i % 9 == 0 else float(i * 2)) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "a double, b double")
    mine = impute_apply(df, impute_fit(df, ["a", "b"])).collect()
    theirs = Imputer(inputCols=["a", "b"], outputCols=["a", "b"], strategy="mean").fit(df).transform(df).collect()
    for m, t in zip(mine, theirs):
        assert m.a == pytest.approx(t.a) and m.b == pytest.approx(t.b)


def test_group_cleaning_uses_each_groups_mean(spark):
    rows = [("b1", 1, 2.0), ("b1", 2, None), ("b2", 1, 10.0), ("b2", 2, -1.0), ("b2", 3, 20.0)]
    df = spark.createDataFrame(rows, "batch_id string, line_no long, x double")
    out = {(r.batch_id, r.line_no): r.x for r in clean_by_group(df, ["batch_id"], ["x"]).collect()}
    assert out == {("b1", 1): 2.0, ("b1", 2): 2.0, ("b2", 1): 10.0, ("b2", 2): 15.0, ("b2", 3): 20.0}


def test_group_without_valid_value_fails(spark):
    df = spark.createDataFrame([("b1", 1.0), ("b2", None)], "batch_id string, x double")
    with pytest.raises(Exception, match="no valid value"):
        clean_by_group(df, ["batch_id"], ["x"]).collect()
