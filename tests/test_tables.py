"""Published tables: switched partitions, the prediction log, latest records and product histories."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tabcluster.plans.history import ORDER, merge_history, versions
from tabcluster.plans.landing import create_source_table, merge_latest
from tabcluster.plans.logs import append_run, create_log, replace_run
from tabcluster.schemas import FEATURES, PRODUCT_ROWS
from tabcluster.sources.models import ClusterModel
from tabcluster.sources.partitions import new_name

T0 = dt.datetime(2024, 5, 1)
MODEL = ClusterModel(centers=((0.0,) * 5, (9.0,) * 5))


def test_log_append_and_replace_touch_one_run(spark):
    log = create_log(spark, new_name("log"))
    preds = spark.createDataFrame([(1, 0), (None, 1), (1, 0)], "id long, prediction int")
    append_run(preds, log, "r1", "2025-01-01 00:00:00")
    append_run(preds, log, "it's / r2", "2025-01-01 00:00:00")
    append_run(preds, log, "it's / r2", "2025-01-01 00:00:00")
    assert spark.table(log).where(F.col("run_id") != "r1").count() == 6
    for _ in range(2):
        replace_run(preds.limit(1), log, "it's / r2", "2025-01-02 00:00:00")
        replace_run(preds, log, "new", "2025-01-02 00:00:00")
    found = spark.table(log).groupBy("run_id", "run_ts").count().collect()
    assert {tuple(r) for r in found} == {
        ("r1", "2025-01-01 00:00:00", 3), ("it's / r2", "2025-01-02 00:00:00", 1), ("new", "2025-01-02 00:00:00", 3)
    }
    with pytest.raises(ValueError):
        append_run(preds, log, "x" * 65, "2025-01-01 00:00:00")


def test_a_failed_replacement_leaves_the_run(spark):
    log = create_log(spark, new_name("log"))
    preds = spark.createDataFrame([(1, 0)], "id long, prediction int")
    append_run(preds, log, "r1", "2025-01-01 00:00:00")
    with pytest.raises(Exception, match="broken"):
        replace_run(preds.withColumn("prediction", F.raise_error(F.lit("broken")).cast("int")), log, "r1", "2025-01-02 00:00:00")
    assert [r.run_ts for r in spark.table(log).collect()] == ["2025-01-01 00:00:00"]


def _product(ident, loaded, batch, line, energy):
    return (ident, "c", "n", "b", "k", energy, *([1.0] * (len(FEATURES) - 1)), batch, line, loaded, loaded)


def test_merge_is_idempotent_and_order_free(spark):
    rows = [
        _product(1, T0, "b1", 2, 1.0),
        _product(1, T0, "b2", 2, 2.0),
        _product(2, T0 + dt.timedelta(hours=1), "b1", 3, 3.0),
        _product(2, T0, "b3", 9, 4.0),
        _product(None, T0, "b1", 4, 5.0),
    ]
    results = []
    for order in (rows, rows[::-1]):
        table = create_source_table(spark, new_name("latest"))
        for part in (order[:2], order[2:], order):
            merge_latest(spark.createDataFrame(part, PRODUCT_ROWS), table)
        results.append(sorted((r.id, r.energy_100g) for r in spark.table(table).collect()))
    assert results[0] == results[1] == [(1, 2.0), (2, 3.0)]


def test_history_does_not_depend_on_the_order_of_loading(spark):
    deal = random.Random(4)
    rows = [
        _product(deal.choice([1, 1, 1, 2, 3]), T0 + dt.timedelta(hours=deal.randrange(12)), f"b{i % 4}", i, deal.choice([1.0, 2.0, None, float("nan")]))
        for i in range(40)
    ]
    whole, parts = new_name("history"), new_name("history")
    merge_history(spark.createDataFrame(rows, PRODUCT_ROWS), whole, MODEL)
    shuffled = deal.sample(rows, len(rows))
    for part in (shuffled[:15], shuffled[15:], shuffled[:15]):
        merge_history(spark.createDataFrame(part, PRODUCT_ROWS), parts, MODEL)
    found = [sorted(map(repr, spark.table(f"{name}_versions").collect())) for name in (whole, parts)]
    assert found[0] == found[1] and len(found[0]) > 10


@pytest.fixture
def many_ranges(spark):
    """Even a few rows are cut into 8 ranges, and joins move whole tables unless told otherwise."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_versions_that_span_ranges_are_found_without_moving_rows_for_joins(spark, many_ranges):
    deal = random.Random(9)
    energies = [[1.0, 2.0, None], [3.0], [1.0, 1.0, 1.0, 1.0, 1.0, 5.0]]
    rows = [_product(i % 3, T0 + dt.timedelta(hours=deal.randrange(60)), f"b{i % 4}", i, deal.choice(energies[i % 3])) for i in range(150)]
    rows += [_product(3 + i, T0, "b9", i, 1.0) for i in range(5)]
    expected = []
    for ident in range(8):
        own = sorted(((r[-1], r[-4], r[-3], r[5]) for r in rows if r[0] == ident), key=lambda r: r[:3])
        starts = [r for i, r in enumerate(own) if i == 0 or r[3] != own[i - 1][3]]
        expected += [(ident, i + 1, r[0], starts[i + 1][0] if i + 1 < len(starts) else None, r[3]) for i, r in enumerate(starts)]
    found = versions(spark.createDataFrame(rows, PRODUCT_ROWS).select("id", *FEATURES, *ORDER), MODEL)
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
    found = [(r.id, r.version, r.valid_from, r.valid_to, r.energy_100g) for r in found.collect()]
    assert sorted(found, key=lambda r: r[:2]) == expected
