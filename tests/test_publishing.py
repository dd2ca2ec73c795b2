import pytest
from pyspark.sql import functions as F

from tabcluster.functions.distance import nearest
from tabcluster.operators.stats import histogram
from tabcluster.plans.scoring import publish_predictions, rerun_scoring
from tabcluster.sources.storage import new_work_dir


def _predictions(spark, first, n=1):
    return spark.range(first, first + n).select("id", F.lit(1).alias("prediction"))


def test_a_failed_job_leaves_the_earlier_predictions(spark):
    folder = new_work_dir(spark, "predictions")
    good = _predictions(spark, 0, 3).withColumn("run_ts", F.lit("2025-01-01 00:00:00"))
    publish_predictions(spark, good, folder, [])
    with pytest.raises(Exception, match="broken"):
        publish_predictions(spark, good.withColumn("prediction", F.raise_error(F.lit("broken")).cast("int")), folder, [])
    assert spark.read.option("header", "true").csv(folder).count() == 3


def test_predictions_cannot_replace_the_mart_they_read(spark):
    folder = new_work_dir(spark, "rerun")
    with pytest.raises(ValueError, match="overlaps"):
        rerun_scoring(spark, spark.range(1), None, f"{folder}/mart", folder, "2025-01-01 00:00:00", [])


@pytest.mark.parametrize("centers", [2, 600])
@pytest.mark.parametrize("value", [None, float("nan")])
def test_a_missing_feature_fails_with_models_of_any_size(spark, centers, value):
    row = spark.createDataFrame([(value,)], "x double")
    with pytest.raises(Exception, match="NULL or NaN"):
        row.select(nearest(["x"], [[float(i)] for i in range(centers)])[0]).collect()


def test_huge_values_have_a_bin_of_their_size(spark):
    rows = histogram(spark.createDataFrame([(1e300,), (7.5,)], "x double"), {"x": 5.0}).collect()
    assert sorted(r.bin_start for r in rows) == [5.0, pytest.approx(1e300)]
