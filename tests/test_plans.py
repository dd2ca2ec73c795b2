"""Physical plan checks: scans are pruned and filtered, scoring stays in generated JVM code."""

import os

from tabcluster.plans import landing, mart, reports, scoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_and_no_shuffle_of_rows(spark, data_root):
    plan = _plan(scoring.score_mart(mart.build_nutrient_mart(spark, os.path.join(data_root, "sf0.001")), scoring.named_model(spark, os.path.join(data_root, "sf0.001"), "km-base-v1")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(reports.cluster_counts_by_brand(spark, os.path.join(data_root, "sf0.001")))
    assert "product_name" not in plan and "observed_at" not in plan
    assert "brand" in plan


def test_key_violations_aggregate_partially_before_the_exchange(spark, data_root):
    plan = _plan(landing.find_key_violations(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan or "partial_sum" in plan


def test_month_is_utc_in_any_session_zone(spark):

    from tabcluster.plans.reports import utc_month

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp'2024-03-31 23:30:00 UTC' AS t UNION ALL SELECT timestamp'2024-11-01 02:30:00 UTC' AS t")
        assert sorted(r.m for r in df.select(utc_month("t").alias("m")).collect()) == ["2024-03", "2024-11"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_batch_cleaning_joins_means_instead_of_windowing_rows(spark, data_root):
    plan = _plan(mart.per_batch_mart(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in plan
    assert "Join" in plan


def test_latest_row_and_copies_combine_before_the_exchange(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    from tabcluster.operators.keys import drop_copies, latest_by_key
    from tabcluster.sources.tables import read_table

    rows = read_table(spark, data_dir, "nutrient_rows")
    latest = _plan(latest_by_key(rows, "id", ["loaded_at", "batch_id", "line_no"]))
    assert "partial_max" in latest
    copies = _plan(drop_copies(rows, ["batch_id", "line_no"]))
    assert "partial_first" in copies
