"""How far each feature's distribution moves from one landing month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcluster.functions.measures import valid_or_null
from tabcluster.operators.keys import number_rows
from tabcluster.operators.running import plus, running
from tabcluster.plans.reports import utc_month
from tabcluster.schemas import FEATURES
from tabcluster.sources.storage import new_work_dir
from tabcluster.sources.tables import read_table


def largest_gaps(counts: DataFrame, work_dir: str) -> DataFrame:
    """(``month``, ``feature``, ``valid_cells``, ``previous_month``, ``drift``) of the values counted in ``counts``.

    ``counts`` has a row for each ``month``, ``feature`` and different ``value``, with its number ``n``; NULL values are not
    valid. Every count is dealt to its own month and to the next, as the month before. The largest difference between
    the two shares of values up to each one then follows from running sums in the order of values, carried from block to
    block, so no task holds a whole month.
    """
    months = counts.groupBy("feature", "month").agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("valid_cells"))
    order = Window.partitionBy("feature").orderBy("month")  # one row a month
    months = months.select(
        "*",
        F.lag("month").over(order).alias("previous_month"),
        F.lag("valid_cells").over(order).alias("previous_cells"),
        F.lead("month").over(order).alias("next_month"),
    )
    known = counts.where("value is not null").join(months.select("feature", "month", "next_month"), ["feature", "month"])
    none = F.lit(0).cast("long")
    dealt = F.array(
        F.struct(F.col("month").alias("to"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next_month").alias("to"), none.alias("now"), F.col("n").alias("before")),
    )
    steps = known.select("feature", "value", F.inline(dealt)).where("to is not null").groupBy("feature", "to", "value")
    steps = number_rows(steps.agg(F.sum("now").alias("now"), F.sum("before").alias("before")), ["feature", "to", "value"], work_dir, 0, "at")
    sums = running(steps, "at", {"up_to_now": (F.sum, "now", plus), "up_to_before": (F.sum, "before", plus)}, ["feature", "to"])
    shares = sums.withColumnRenamed("to", "month").join(months.where("valid_cells > 0 and previous_cells > 0"), ["feature", "month"])
    gap = F.abs(F.col("up_to_now") / F.col("valid_cells") - F.col("up_to_before") / F.col("previous_cells"))
    drift = shares.groupBy("feature", "month").agg(F.max(gap).alias("drift"))
    return months.join(drift, ["feature", "month"], "left").select("month", "feature", "valid_cells", "previous_month", "drift")


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest difference between each feature's distributions in a landing month and in the month before it."""
    rows = read_table(spark, data_dir, "nutrient_rows", ["loaded_at", *FEATURES])
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), valid_or_null(c).alias("value")) for c in FEATURES])
    counts = rows.select(utc_month("loaded_at").alias("month"), F.inline(cells)).groupBy("month", "feature", "value")
    work = new_work_dir(spark, "drift")
    counts.agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/counts")
    return largest_gaps(spark.read.parquet(f"{work}/counts"), f"{work}/steps")


_CELLS = " UNION ALL ".join(
    f"SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS month, '{c}' AS feature, "
    f"CASE WHEN {c} >= 0 AND NOT isnan({c}) THEN {c} + 0.0 END AS v FROM nutrient_rows"
    for c in FEATURES
)

FEATURE_DRIFT_BY_MONTH_SQL = (
    f"WITH cells AS ({_CELLS}), months AS (SELECT month, feature, count(v) AS valid_cells, "
    "lag(month) OVER o AS previous_month, lag(count(v)) OVER o AS previous_cells FROM cells GROUP BY month, feature "
    "WINDOW o AS (PARTITION BY feature ORDER BY month)), "
    "both_months AS (SELECT m.month, m.feature, valid_cells, previous_cells, v, (c.month = m.month)::INT AS now "
    "FROM months m JOIN cells c ON c.feature = m.feature AND c.month IN (m.month, m.previous_month) WHERE v IS NOT NULL), "
    "gaps AS (SELECT month, feature, abs(sum(now) OVER o / valid_cells - sum(1 - now) OVER o / previous_cells) AS gap "
    "FROM both_months WHERE valid_cells > 0 AND previous_cells > 0 WINDOW o AS (PARTITION BY month, feature ORDER BY v)) "
    "SELECT m.month, m.feature, any_value(valid_cells) AS valid_cells, any_value(previous_month) AS previous_month, max(gap) AS drift "
    "FROM months m LEFT JOIN gaps g ON g.month = m.month AND g.feature = m.feature GROUP BY m.month, m.feature"
)
