"""CSV reading rules on small files written here: ragged rows, type inference and swapped headers."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from tabcluster.sources.csv_io import read_csv_raw, read_csv_typed


def _files(contents):
    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    return folder


def test_short_rows_are_padded_and_surplus_cells_dropped(spark):
    # Ragged rows made up for the test.
    folder = _files({"a.csv": "id,x,y\n1,2\n3,4,5,6\n"})
    rows = sorted(read_csv_raw(spark, folder, multi_line=True).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in rows] == [("1", "2", None), ("3", "4", "5")]


def test_inference_over_the_whole_file(spark):
    # Cells made up for the test, a junk cell and an empty column included.
    folder = _files({"a.csv": "a,b,c,d\n007,NaN,abc,\n008,Inf,1,\n"})
    df = read_csv_typed(spark, folder)
    assert dict(df.dtypes) == {"a": "int", "b": "double", "c": "string", "d": "string"}
    assert sorted(r.a for r in df.collect()) == [7, 8]


def test_swapped_headers_are_refused_on_request(spark):
    folder = _files({"a.csv": "a,b\n1,2\n", "b.csv": "b,a\n3,4\n"})
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    by_position = sorted(tuple(r) for r in read_csv_typed(spark, folder, schema).collect())
    assert by_position == [(1, 2), (3, 4)]
    with pytest.raises(Exception):
        read_csv_typed(spark, folder, schema, check_header=True).collect()
