"""Keys: copies, violations, latest rows, new ids and the keyed append, against brute force."""

import datetime as dt
import os
import random
import tempfile

import pytest

from tabcluster.operators.keys import drop_copies, key_violations, latest_by_key, number_rows
from tabcluster.plans.landing import SOURCE_TABLE, append_batches
from tabcluster.schemas import FEATURES
from tabcluster.sources.partitions import append, create_table, new_name

T0 = dt.datetime(2024, 1, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id long, batch_id string, line_no long, loaded_at timestamp, x double")


def test_numbering_is_consecutive_and_split_independent(spark):
    rng = random.Random(1)
    rows = [(None, f"b{rng.randint(0, 9)}", rng.randint(1, 50), T0 + dt.timedelta(minutes=rng.randint(0, 100)), 0.0) for _ in range(300)]
    want = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    for parts in (1, 7):
        df = _rows(spark, rows).repartition(parts)
        out = number_rows(df, ["loaded_at", "batch_id", "line_no"], os.path.join(tempfile.mkdtemp(prefix="tabcluster-test-"), "ids"), start=101, out="n").collect()
        got = sorted(out, key=lambda r: r.n)
        assert [r.n for r in got] == list(range(101, 401))
        assert [(r.loaded_at, r.batch_id, r.line_no) for r in got] == [(r[3], r[1], r[2]) for r in want]


def test_violations_and_copies(spark):
    rows = [
        (1, "b1", 1, T0, 0.0),
        (1, "b1", 1, T0, 0.0),  # an exact copy of the line above
        (2, "b1", 2, T0, 0.0),
        (2, "b2", 1, T0, 1.0),
        (3, "b2", 2, T0, 0.0),
        (None, "b2", 3, T0, 0.0),
        (None, "b3", 1, T0, float("nan")),
    ]
    df = _rows(spark, rows)
    got = {r.id: (r.row_count, r.distinct_rows) for r in key_violations(df, "id", ["batch_id", "line_no"]).collect()}
    assert got == {1: (2, 1), 2: (2, 2), None: (2, 2)}
    assert drop_copies(df, ["batch_id", "line_no"]).count() == 6


def test_latest_by_key_breaks_ties_in_order(spark):
    rows = [
        (1, "b1", 5, T0, 1.0),
        (1, "b2", 1, T0, 2.0),
        (1, "b2", 3, T0, 3.0),
        (2, "b9", 1, T0, 4.0),
        (2, "b1", 1, T0 + dt.timedelta(seconds=1), 5.0),
        (None, "b1", 9, T0, 6.0),
    ]
    got = {r.id: r.x for r in latest_by_key(_rows(spark, rows), "id", ["loaded_at", "batch_id", "line_no"]).collect()}
    assert got == {1: 3.0, 2: 5.0}


def _sequential(rows, existing):
    first = {}
    for r in rows:
        first[r[1]] = min(first.get(r[1], r[2]), r[2])
    taken, accepted = set(existing), []
    for b in sorted(first, key=lambda b: (first[b], b)):
        ids = [r[0] for r in rows if r[1] == b]
        if any(i is None for i in ids) or len(set(ids)) != len(ids) or taken & set(ids):
            continue
        accepted.append(b)
        taken |= set(ids)
    return accepted


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_keyed_append_matches_sequential_rule(spark, seed):
    rng = random.Random(seed)
    rows = []
    for b in range(30):
        when = T0 + dt.timedelta(hours=rng.randint(0, 40))
        for _ in range(rng.randint(1, 4)):
            ident = None if rng.random() < 0.04 else rng.randint(1, 60)
            rows.append((ident, f"b{b:02d}", when) + tuple(float(rng.randint(-2, 9)) for _ in FEATURES))
    df = spark.createDataFrame(rows, "id long, batch_id string, loaded_at timestamp, " + ", ".join(f"{c} double" for c in FEATURES))
    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    table = create_table(spark, new_name("keyed"), SOURCE_TABLE)
    append(spark.createDataFrame([(5, 1.0, 1.0, 1.0, 1.0, 1.0)], SOURCE_TABLE), table)
    rejected = {r.batch_id for r in append_batches(df, table, os.path.join(folder, "rounds")).collect()}
    accepted = _sequential([(r[0], r[1], r[2]) for r in rows], {5})
    got = sorted(r.id for r in spark.table(table).collect())
    assert got == sorted([5] + [r[0] for r in rows if r[1] in accepted])
    assert rejected == {r[1] for r in rows} - set(accepted)


def test_numbering_spreads_a_hot_group_of_copies(spark):
    rows = [(None, "hot", 1, T0, 0.0)] * 400 + [(None, "b", i, T0, 0.0) for i in range(20)]
    out = number_rows(_rows(spark, rows).repartition(4), ["loaded_at", "batch_id", "line_no"], os.path.join(tempfile.mkdtemp(prefix="tabcluster-test-"), "ids"), 1, "n")
    assert sorted(r.n for r in out.collect()) == list(range(1, 421))
    staged = spark.read.parquet(out.inputFiles()[0].rsplit("/", 1)[0])
    hot_parts = staged.where("batch_id = 'hot'").select("__part").distinct().count()
    assert hot_parts > 1
