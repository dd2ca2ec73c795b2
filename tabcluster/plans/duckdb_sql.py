"""SQL fragments (DuckDB dialect) that state the cleaning and scoring rules, for the per-job statements.

``clean_cte`` yields ``mart``: every nutrient row, negatives nulled and NULL/NaN filled with the mean of the
valid values over all rows. ``score_cte`` adds ``prediction`` against one model's centers, summing squared
differences in feature order and taking the lowest index on ties.
"""

from tabcluster.schemas import FEATURES


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} < 0 THEN NULL ELSE {c} END AS {c}"


def _mean(c: str) -> str:
    return f"avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS m_{c}"


def _filled(c: str) -> str:
    return f"CASE WHEN n.{c} IS NULL OR isnan(n.{c}) THEN m.m_{c} ELSE n.{c} END AS {c}"


def clean_cte(source: str = "nutrient_rows") -> str:
    nulled = ", ".join(_nulled(c) for c in FEATURES)
    means = ", ".join(_mean(c) for c in FEATURES)
    filled = ", ".join(_filled(c) for c in FEATURES)
    return (
        f"nulled AS (SELECT * REPLACE ({nulled}) FROM {source}), "
        f"means AS (SELECT {means} FROM nulled), "
        f"mart AS (SELECT n.* REPLACE ({filled}) FROM nulled n, means m)"
    )


def _distance(scaled: bool) -> str:
    terms = []
    for i, c in enumerate(FEATURES, start=1):
        x = f"({c} / s[{i}])" if scaled else c
        terms.append(f"({x} - c[{i}]) * ({x} - c[{i}])")
    return " + ".join(terms)


def score_cte(model_id: str, source: str = "mart", name: str = "scored", scaled: bool = False) -> str:
    """``name``: ``source`` plus ``prediction`` for ``model_id``."""
    scale = f"(SELECT scale FROM cluster_models WHERE model_id = '{model_id}')" if scaled else "NULL"
    return (
        f"{name}_cs AS (SELECT list(center ORDER BY cluster) AS cs, {scale} AS s "
        f"FROM model_centers WHERE model_id = '{model_id}'), "
        f"{name}_d AS (SELECT t.*, list_transform(cs, lambda c: {_distance(scaled)}) AS d FROM {source} t, {name}_cs), "
        f"{name} AS (SELECT * EXCLUDE (d), CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS prediction FROM {name}_d)"
    )


def nearest_expr(prefix: str = "", cs: str = "cs") -> str:
    """Zero-based nearest-center index of columns ``{prefix}{feature}`` against the center list ``cs``."""
    dist = " + ".join(
        f"({prefix}{c} - c[{i}]) * ({prefix}{c} - c[{i}])" for i, c in enumerate(FEATURES, start=1)
    )
    d = f"list_transform({cs}, lambda c: {dist})"
    return f"CAST(list_position({d}, list_min({d})) - 1 AS INTEGER)"


def centers_cte(model_id: str, name: str = "cs") -> str:
    """``name``: one row holding ``cs``, the centers of ``model_id`` in cluster order."""
    return f"{name} AS (SELECT list(center ORDER BY cluster) AS cs FROM model_centers WHERE model_id = '{model_id}')"
