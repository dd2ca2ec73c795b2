"""Raw cell typing, CSV landing and overwrite guards, on small rows built here."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabcluster.operators.typing import column_type_counts, type_cells, typed_view
from tabcluster.plans.landing import ingest
from tabcluster.schemas import FEATURES, RAW_CELLS
from tabcluster.sources.csv_io import wants_header, write_csv


def _raw(spark, rows):
    full = [(f"f{i}.csv", i + 2, *r, *([None] * (6 - len(r)))) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RAW_CELLS)


CASES = [
    # Cells made up for the test, junk included.
    # (id cell, energy cell, expected id, expected energy, malformed, first bad column)
    ("007", "250.5", 7, 250.5, False, None),
    (" 12 ", "\t1e3 ", 12, 1000.0, False, None),
    ("+5", "-Infinity", 5, float("-inf"), False, None),
    ("-3", "nan", -3, "nan", False, None),
    ("9", "INF", 9, float("inf"), False, None),
    ("n/a", "1", None, 1.0, True, "id"),
    ("12e3", "1", None, 1.0, True, "id"),
    ("-", "1", None, 1.0, True, "id"),
    ("99999999999999999999", "1", None, 1.0, True, "id"),
    ("1", "12,5", 1, None, True, "energy_100g"),
    ("1", "250 kcal", 1, None, True, "energy_100g"),
    ("1", "0x1F", 1, None, True, "energy_100g"),
    ("1", "１２", 1, None, True, "energy_100g"),
    ("1", "1.5d", 1, None, True, "energy_100g"),
    ("1", "  ", 1, None, False, None),
    (None, None, None, None, False, None),
]


@pytest.mark.parametrize("id_cell,energy,want_id,want_energy,malformed,bad_column", CASES)
def test_cell_grammar(spark, id_cell, energy, want_id, want_energy, malformed, bad_column):
    typed = type_cells(_raw(spark, [(id_cell, energy)]))
    row = typed.first()
    view = typed_view(typed, ["line_no"]).first()
    assert view.id == want_id
    if want_energy == "nan":
        assert math.isnan(view.energy_100g)
    else:
        assert view.energy_100g == want_energy
    assert view.malformed == malformed
    assert row.bad_column == bad_column
    if bad_column:
        assert row.bad_value == (id_cell if bad_column == "id" else energy)


def test_short_rows_are_not_bad(spark):
    typed = typed_view(type_cells(_raw(spark, [("5", "1.0")])), ["line_no"]).first()
    assert typed.malformed is False and typed.sugars_100g is None


def test_type_inference_counts(spark):
    # Cells made up for the test, junk included.
    rows = [("1", "1", "abc", None, " 2", "1"), ("3000000000", "2.5", "1", None, "2", "NaN")]
    out = {r.column_name: r for r in column_type_counts(_raw(spark, rows), ["id", *FEATURES]).collect()}
    assert out["id"].inferred_type == "bigint"
    assert out["energy_100g"].inferred_type == "double"
    assert out["fat_100g"].inferred_type == "string" and out["fat_100g"].other_cells == 1
    assert out["carbohydrates_100g"].inferred_type == "string"
    assert out["proteins_100g"].inferred_type == "string"
    assert (out["sugars_100g"].integer_cells, out["sugars_100g"].decimal_cells) == (1, 1)


def test_ingest_trims_and_keeps_text(spark):
    # Padded, quoted and non-ASCII cells made up for the test.
    rows = [("007", " 250.5\t", "12,5", "", "１２", "a \"quoted\" cell"), ("  ", "1", None, "x", "y", "z")]
    src = _raw(spark, rows)
    dest = os.path.join(tempfile.mkdtemp(prefix="tabcluster-test-"), "landed")
    back = sorted(ingest(spark, src, dest).collect(), key=lambda r: r.line_no)
    assert [back[0][c] for c in ["id", *FEATURES]] == ["007", "250.5", "12,5", None, "１２", 'a "quoted" cell']
    assert back[1].id is None and back[1].fat_100g is None
    assert dict(ingest(spark, src, dest).dtypes)["line_no"] == "bigint"


def test_overlapping_destination_is_refused_before_deleting(spark):
    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    src_dir = os.path.join(folder, "src")
    spark.range(3).write.parquet(src_dir)
    df = spark.read.parquet(src_dir)
    with pytest.raises(ValueError, match="overlaps"):
        write_csv(df, src_dir, inputs=[src_dir])
    with pytest.raises(ValueError, match="overlaps"):
        write_csv(df, folder, inputs=[src_dir])
    assert spark.read.parquet(src_dir).count() == 3


def test_header_follows_the_destination_scheme():
    assert wants_header("hdfs://nn:9000/out") is False
    assert wants_header("/data/out") is True
    assert wants_header("hdfs://nn:9000/out", header=True) is True


def test_bad_value_is_kept_untrimmed(spark):
    typed = type_cells(_raw(spark, [("1", " 7.5g ")])).first()
    assert (typed.bad_column, typed.bad_value) == ("energy_100g", " 7.5g ")
    assert typed_view(type_cells(_raw(spark, [("1", " 7.5g ")])), ["line_no"]).where(F.col("energy_100g").isNull()).count() == 1


def test_chain_from_a_csv_file(spark):
    from tabcluster.plans.landing import clean_and_score_csv
    from tabcluster.sources.models import ClusterModel

    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    src = os.path.join(folder, "source_data.csv")
    with open(src, "w") as f:
        f.write("id,energy_100g,fat_100g,carbohydrates_100g,proteins_100g,sugars_100g\n")
        f.write("1,250.0,10.0,30.0,5.0,8.0\n2,300.0,12.0,40.0,8.0,12.0\n3,180.0,5.0,20.0,3.0,4.0\n4,-1.0,0.0,0.0,0.0,0.0\n")
        f.write("5,abc,1,1,1,1\n")  # an unparseable row, made up for the test
    model = ClusterModel(centers=((130, 5, 7.5, 10, 6.5), (280, 11, 17.5, 10, 6.5), (430, 17, 27.5, 10, 6.5)))
    out = clean_and_score_csv(spark, src, model, os.path.join(folder, "run"), "2025-01-01 00:00:00")
    assert sorted((r.id, r.prediction) for r in out.collect()) == [(1, 1), (2, 1), (3, 0), (4, 1)]
    quarantine = spark.read.parquet(os.path.join(folder, "run", "typed")).where("malformed = 'true'").collect()
    assert [(r.bad_column, r.bad_value) for r in quarantine] == [("energy_100g", "abc")]
    assert quarantine[0].source_file.endswith("source_data.csv")


def test_headerless_export_round_trips(spark):
    from tabcluster.plans.scoring import publish_predictions

    preds = spark.createDataFrame([(1, 0, "2025-01-01 00:00:00"), (None, 2, "2025-01-01 00:00:00")], "id long, prediction int, run_ts string")
    dest = os.path.join(tempfile.mkdtemp(prefix="tabcluster-test-"), "preds")
    back = publish_predictions(spark, preds, dest, [], header=False)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, preds.collect()), key=repr)
    first_lines = [open(os.path.join(dest, f)).readline() for f in os.listdir(dest) if f.endswith(".csv")]
    assert all(not line.startswith("id,") for line in first_lines)
    with_header = publish_predictions(spark, preds, dest, [])
    assert with_header.count() == 2
