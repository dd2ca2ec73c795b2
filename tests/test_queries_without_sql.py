"""Jobs whose result SQL cannot state exactly, checked against brute force or their laws on real tables."""

import math
import os

import numpy as np
import pytest

from tabcluster.plans import landing, reports, scoring
from tabcluster.plans.duckdb_sql import clean_cte, score_cte
from tabcluster.schemas import FEATURES
from tests.compare import duckdb_frame


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def _mart(data_dir):
    return duckdb_frame(f"WITH {clean_cte()} SELECT * FROM mart", data_dir)


def _rank_ok(values, v, q, n, err):
    """True when some rank of ``v`` among ``values`` lies within ``err * n`` of ``ceil(q * n)``."""
    tol = 1e-9 * max(abs(v), 1.0)
    lo = sum(1 for x in values if x < v - tol) + 1
    hi = sum(1 for x in values if x <= v + tol)
    target = math.ceil(q * n)
    return lo - err * n <= target <= hi + err * n


def test_quantiles_are_within_the_rank_error(spark, small):
    mart = _mart(small)
    n = len(mart)
    rows = reports.approx_feature_quantiles(spark, small).collect()
    assert len(rows) == 35
    for r in rows:
        assert _rank_ok(sorted(float(x) for x in mart[r.feature]), r.value, r.q, n, 0.01), r
    for f in FEATURES:
        values = [r.value for r in sorted((r for r in rows if r.feature == f), key=lambda r: r.q)]
        assert values == sorted(values)


def test_cluster_medians_are_within_the_rank_error(spark, small):
    scored = duckdb_frame(f"WITH {clean_cte()}, {score_cte('km-base-v1')} SELECT * FROM scored", small)
    for r in reports.approx_median_by_cluster(spark, small).collect():
        group = scored[scored.prediction == r.prediction]
        assert r.rows == len(group)
        for col, v in (("energy_100g", r.median_energy), ("sugars_100g", r.median_sugars)):
            assert _rank_ok(sorted(float(x) for x in group[col]), v, 0.5, len(group), 0.01), (r, col)


def test_distinct_codes_are_within_five_percent(spark, small):
    exact = duckdb_frame("SELECT brand, count(DISTINCT code) AS c FROM nutrient_rows GROUP BY brand", small)
    got = {r.brand: r.codes for r in reports.approx_distinct_codes_by_brand(spark, small).collect()}
    assert len(got) == len(exact)
    for brand, count in zip(exact.brand, exact.c):
        assert abs(got[brand] - count) <= max(0.05 * count, 2), (brand, count, got[brand])


def test_top_outliers_have_the_largest_distances(spark, small):
    want = duckdb_frame(
        f"WITH {clean_cte()}, {score_cte('km-base-v1')}, cs AS (SELECT list(center ORDER BY cluster) AS cs "
        "FROM model_centers WHERE model_id = 'km-base-v1') SELECT sqrt("
        + " + ".join(f"({c} - cs[prediction + 1][{i}]) * ({c} - cs[prediction + 1][{i}])" for i, c in enumerate(FEATURES, 1))
        + ") AS d FROM scored, cs ORDER BY d DESC LIMIT 100",
        small,
    )
    got = sorted((r.distance for r in scoring.top_outlier_rows(spark, small).collect()), reverse=True)
    assert len(got) == 100
    assert np.allclose(got, list(want.d), rtol=1e-12)


def test_keyed_append_matches_the_sequential_rule(spark, small):
    rows = duckdb_frame("SELECT id, batch_id, loaded_at FROM nutrient_rows", small)
    first = rows.groupby("batch_id").loaded_at.min().reset_index().sort_values(["loaded_at", "batch_id"])
    taken, accepted = set(), []
    for b in first.batch_id:
        ids = rows[rows.batch_id == b].id
        if ids.isna().any() or ids.duplicated().any() or any(i in taken for i in ids):
            continue
        accepted.append(b)
        taken.update(ids)
    want = sorted(int(i) for i in rows[rows.batch_id.isin(accepted)].id)
    got = sorted(r.id for r in landing.append_source_table(spark, small).collect())
    assert got == want
