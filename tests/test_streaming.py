"""Streams resume from their checkpoints without losing or repeating rows, whatever the arrival order."""

import datetime as dt
import os
import random
import tempfile

from tabcluster.schemas import FEATURES, PRODUCT_ROWS
from tabcluster.plans.landing import create_source_table
from tabcluster.sources.partitions import BUCKET, new_name
from tabcluster.sources.models import ClusterModel
from tabcluster.streaming import batches, jobs
from tabcluster.streaming.sinks import read_latest, read_rows

MODEL = ClusterModel(centers=((10.0,) * 5, (100.0,) * 5, (300.0,) * 5))


def _products(n, seed=0):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(n):
        vals = [rng.choice([None, float("nan"), -1.0, rng.uniform(0, 400)]) if rng.random() < 0.2 else rng.uniform(0, 400) for _ in FEATURES]
        loaded = t0 + dt.timedelta(minutes=i)
        rows.append((rng.randint(1, 40) if rng.random() > 0.05 else None, "c", "p", "b", "cat", *vals, f"b{i // 10}", i % 10 + 2, loaded - dt.timedelta(hours=1), loaded))
    rows += rows[:5]  # repeated landed lines, made up for the test
    return rows


def _key(row):
    """A row as a comparable tuple: NaN never equals itself, so it is replaced by a marker."""
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def _drop(spark, rows, folder, parts):
    chunk = (len(rows) + parts - 1) // parts
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        spark.createDataFrame(rows[p * chunk : (p + 1) * chunk], PRODUCT_ROWS).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _landing(spark, rows, parts=3):
    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    staged = _drop(spark, rows, os.path.join(folder, "staged"), parts)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    return folder, staged, incoming


def _arrive(staged_part, incoming, name):
    for f in os.listdir(staged_part):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged_part, f), os.path.join(incoming, f"{name}-{f}"))


def test_scoring_stream_resumes_without_loss_or_repeats(spark):
    rows = _products(120)
    folder, staged, incoming = _landing(spark, rows)
    sink, quarantine, ck = (os.path.join(folder, n) for n in ("sink", "quarantine", "ck"))
    for i, part in enumerate(staged):
        _arrive(part, incoming, f"f{i}")
        stream = jobs.read_stream(spark, incoming, PRODUCT_ROWS, max_files_per_trigger=1)
        jobs.run_score_arrivals(stream, MODEL, sink, quarantine, ck)
    got = read_rows(spark, sink, jobs.SCORED_ARRIVALS)
    batch = spark.createDataFrame(rows, PRODUCT_ROWS)
    from tabcluster.operators.cluster import assign_clusters, complete_rows

    want = assign_clusters(complete_rows(batch), MODEL).select(*jobs.SCORED_ARRIVALS.names)
    assert sorted(map(_key, got.collect()), key=repr) == sorted(map(_key, want.collect()), key=repr)
    assert read_rows(spark, quarantine, PRODUCT_ROWS).count() + got.count() == len(rows)


def test_running_state_is_order_independent(spark):
    rows = _products(90, seed=3)
    shuffled = rows[:]
    random.Random(9).shuffle(shuffled)
    finals = []
    for order in (rows, shuffled):
        folder, staged, incoming = _landing(spark, order)
        table = create_source_table(spark, new_name("upserted"))
        for i, part in enumerate(staged):
            _arrive(part, incoming, f"f{i}")
            stream = jobs.read_stream(spark, incoming, PRODUCT_ROWS)
            jobs.run_cluster_counts(stream, MODEL, os.path.join(folder, "counts"), os.path.join(folder, "ck1"))
            stream = jobs.read_stream(spark, incoming, PRODUCT_ROWS)
            jobs.run_upsert_latest(stream, table, os.path.join(folder, "ck2"))
            stream = jobs.read_stream(spark, incoming, PRODUCT_ROWS)
            jobs.run_running_means(stream, os.path.join(folder, "means"), os.path.join(folder, "ck3"))
        counts = sorted(map(tuple, read_latest(spark, os.path.join(folder, "counts"), jobs.CLUSTER_COUNTS, ["prediction"]).collect()))
        upserted = sorted(map(_key, spark.table(table).drop(BUCKET).collect()), key=repr)
        means = {r.feature: (r.valid_cells, round(r.mean, 9)) for r in read_latest(spark, os.path.join(folder, "means"), jobs.RUNNING_MEANS, ["feature"]).collect()}
        finals.append((counts, upserted, means))
    assert finals[0] == finals[1]
    assert sum(r[1] for r in finals[0][0]) == sum(
        1 for r in rows if all(v is not None and v == v and 0 <= v < float("inf") for v in r[5:10])
    )


def _stage_frames(spark, frames, folder):
    """Writes each DataFrame as its own staged file set; returns their folders."""
    paths = []
    for i, df in enumerate(frames):
        path = os.path.join(folder, f"staged{i}")
        df.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_raw_typing_stream_splits_good_and_bad_across_restarts(spark):
    from tabcluster.operators.typing import type_cells, typed_view
    from tabcluster.schemas import RAW_CELLS

    # Raw cells made up for the test, including junk and padded numbers.
    cells = [("f.csv", i + 2, str(i), f" {i}.5\t", "n/a" if i % 4 == 0 else "1", "2", None, "NaN") for i in range(40)]
    frames = [spark.createDataFrame(cells[:20], RAW_CELLS), spark.createDataFrame(cells[20:], RAW_CELLS)]
    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    staged = _stage_frames(spark, frames, folder)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    for i, part in enumerate(staged):
        _arrive(part, incoming, f"f{i}")
        jobs.run_type_raw_cells(jobs.read_stream(spark, incoming, RAW_CELLS), os.path.join(folder, "good"), os.path.join(folder, "bad"), os.path.join(folder, "ck"))
    good = read_rows(spark, os.path.join(folder, "good"), jobs.TYPED_CELLS)
    bad = read_rows(spark, os.path.join(folder, "bad"), jobs.QUARANTINE)
    batch = typed_view(type_cells(spark.createDataFrame(cells, RAW_CELLS)), ["source_file", "line_no"])
    want = batch.where("NOT malformed").drop("malformed")
    assert sorted(map(_key, good.collect()), key=repr) == sorted(map(_key, want.collect()), key=repr)
    assert bad.count() == 10 and good.count() == 30


def test_dedupe_stream_equals_batch_dedupe(spark):
    rows = _products(60, seed=4)
    folder, staged, incoming = _landing(spark, rows)
    for i, part in enumerate(staged):
        _arrive(part, incoming, f"f{i}")
        jobs.run_dedupe_rows(jobs.read_stream(spark, incoming, PRODUCT_ROWS), os.path.join(folder, "rows"), os.path.join(folder, "ck"))
    got = read_rows(spark, os.path.join(folder, "rows"), PRODUCT_ROWS)
    want = spark.createDataFrame(rows, PRODUCT_ROWS).dropDuplicates(["batch_id", "line_no"])
    assert sorted(map(_key, got.collect()), key=repr) == sorted(map(_key, want.collect()), key=repr)


def test_dedupe_keeps_rows_of_files_that_arrive_days_late(spark):
    t0 = dt.datetime(2024, 6, 1)
    frames = [
        spark.createDataFrame([(i, "c", "p", "b", "k", *([10.0] * 5), f"b{i}", 2, t0 + dt.timedelta(days=d), t0 + dt.timedelta(days=d))], PRODUCT_ROWS)
        for i, d in enumerate((9, 0, 5))
    ]
    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    for i, part in enumerate(_stage_frames(spark, frames, folder)):
        _arrive(part, incoming, f"f{i}")
        jobs.run_dedupe_rows(jobs.read_stream(spark, incoming, PRODUCT_ROWS), os.path.join(folder, "rows"), os.path.join(folder, "ck"))
    assert read_rows(spark, os.path.join(folder, "rows"), PRODUCT_ROWS).count() == 3


def test_manifest_status_is_order_independent(spark):
    from tabcluster.schemas import LOAD_MANIFEST

    t0 = dt.datetime(2024, 1, 1)
    rows = [
        ("b1", "f1", t0, 10, "failed"),
        ("b1", "f1", t0 + dt.timedelta(hours=1), 10, "scored"),
        ("b2", "f2", t0, None, "landed"),
        ("b2", "f2", t0 + dt.timedelta(hours=2), 7, "failed"),
        ("b3", "f3", t0, 5, "marted"),
    ]
    finals = []
    for order in (rows, rows[::-1]):
        folder = tempfile.mkdtemp(prefix="tabcluster-test-")
        frames = [spark.createDataFrame(order[:2], LOAD_MANIFEST), spark.createDataFrame(order[2:], LOAD_MANIFEST)]
        staged = _stage_frames(spark, frames, folder)
        incoming = os.path.join(folder, "incoming")
        os.makedirs(incoming)
        for i, part in enumerate(staged):
            _arrive(part, incoming, f"f{i}")
            jobs.run_latest_batch_status(jobs.read_stream(spark, incoming, LOAD_MANIFEST), os.path.join(folder, "s"), os.path.join(folder, "ck"))
        finals.append(sorted(map(tuple, read_latest(spark, os.path.join(folder, "s"), jobs.BATCH_STATUS, ["batch_id"]).collect())))
    assert finals[0] == finals[1]
    assert [(r[0], r[1], r[4]) for r in finals[0]] == [("b1", "scored", 2), ("b2", "failed", 2), ("b3", "marted", 1)]


def test_windowed_counts_drop_rows_behind_the_watermark(spark):
    t0 = dt.datetime(2024, 6, 1, 10, 0)

    def row(i, observed):
        return (i, "c", "p", "b", "k", *([10.0] * 5), "b", i, observed, observed)

    first = [row(i, t0 + dt.timedelta(minutes=10 * i)) for i in range(6)]
    late = [row(100, t0 - dt.timedelta(days=5))]  # observed long before the watermark, made up for the test
    advance = [row(200, t0 + dt.timedelta(days=3))]
    folder = tempfile.mkdtemp(prefix="tabcluster-test-")
    staged = _stage_frames(spark, [spark.createDataFrame(f, PRODUCT_ROWS) for f in (first, late, advance)], folder)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    for i, part in enumerate(staged):
        _arrive(part, incoming, f"f{i}")
        jobs.run_cluster_counts_by_window(jobs.read_stream(spark, incoming, PRODUCT_ROWS), MODEL, os.path.join(folder, "w"), os.path.join(folder, "ck"))
    out = read_latest(spark, os.path.join(folder, "w"), jobs.WINDOW_COUNTS, ["window_start", "window_end", "prediction"]).collect()
    # The last window is still open; it is reported too.
    assert {r.window_start: r.rows for r in out} == {t0: 6, t0 + dt.timedelta(days=3): 1}


def test_a_trigger_keeps_the_query_running(spark):
    rows = _products(30, seed=8)
    folder, staged, incoming = _landing(spark, rows, parts=1)
    _arrive(staged[0], incoming, "f0")
    query = jobs.run_score_arrivals(
        jobs.read_stream(spark, incoming, PRODUCT_ROWS), MODEL, os.path.join(folder, "s"), os.path.join(folder, "q"),
        os.path.join(folder, "ck"), trigger={"processingTime": "1 second"},
    )
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_rows(spark, os.path.join(folder, "s"), jobs.SCORED_ARRIVALS).count()
    assert got + read_rows(spark, os.path.join(folder, "q"), PRODUCT_ROWS).count() == len(rows)


def test_batches_split_over_arrivals_are_cleaned_as_one(spark):
    t0 = dt.datetime(2024, 6, 1)

    def row(batch, line, energy, fat=1.0):
        return (line, "c", "p", "b", "k", energy, fat, 1.0, 1.0, 1.0, batch, line, t0, t0)

    rows = [row("a", 1, 5.0), row("a", 2, None), row("a", 3, -1.0), row("b", 1, None), row("b", 2, float("nan")), row("a", 4, 90.0), row("a", 2, None)]
    rows += [row("c", 1, None, 2.0), row("c", 2, 70.0, None)]
    finals = []
    for parts in ([rows], [rows[:2], rows[2:5], rows[5:]], [rows[::-1][:4], rows[::-1][4:]]):
        folder = tempfile.mkdtemp(prefix="tabcluster-test-")
        incoming, sink = os.path.join(folder, "incoming"), os.path.join(folder, "out")
        os.makedirs(incoming)
        for i, part in enumerate(_stage_frames(spark, [spark.createDataFrame(p, PRODUCT_ROWS) for p in parts], folder)):
            _arrive(part, incoming, f"f{i}")
            batches.run_clean_and_score_batches(jobs.read_stream(spark, incoming, PRODUCT_ROWS), MODEL, sink, os.path.join(folder, "ck"))
        found = sorted((r.batch_id, r.line_no, r.prediction) for r in batches.predictions(spark, sink).collect())
        finals.append((found, [tuple(r) for r in batches.held_back(spark, sink).collect()]))
    assert finals[0] == finals[1] == finals[2]
    assert len(finals[0][0]) == 7 and finals[0][1] == [("b", "energy_100g")]
