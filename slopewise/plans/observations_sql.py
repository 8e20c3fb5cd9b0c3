"""DuckDB reference queries for the jobs in `slopewise.plans.observations`."""

from itertools import combinations, combinations_with_replacement

from slopewise.plans.shared_sql import correlation, all_finite

_MEASURE_COLUMNS = ["x1", "x2", "x3", "y"]

_CLEANED_OBSERVATIONS = f"""(
    SELECT obs_id, study_id, {", ".join(f"if(isfinite({x}), {x}, NULL) AS {x}" for x in _MEASURE_COLUMNS)}
    FROM observations)"""
_UNPIVOTED_VALUES = f"(SELECT study_id, unnest({_MEASURE_COLUMNS}) AS column_name, unnest([x1, x2, x3, y]) AS x FROM {_CLEANED_OBSERVATIONS})"
_SUMMARY_AGGREGATES = """count(x) AS n, count(*) - count(x) AS missing, sum(x) AS total, avg(x) AS mean, max(x) AS maximum,
              sqrt(sum(x * x)) AS norm, stddev_samp(x) AS sd"""

COLUMN_SUMMARY = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {_SUMMARY_AGGREGATES} FROM (SELECT {name} AS x FROM {_CLEANED_OBSERVATIONS})"
    for name in _MEASURE_COLUMNS
)

STUDY_SUMMARY = f"SELECT study_id, column_name, {_SUMMARY_AGGREGATES} FROM {_UNPIVOTED_VALUES} GROUP BY study_id, column_name"

DOT_PRODUCTS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, sum(raw) AS dot, sum(centered) AS centered_dot
        FROM (SELECT {a} * {b} AS raw, ({a} - avg({a}) OVER ()) * ({b} - avg({b}) OVER ()) AS centered
              FROM observations WHERE {all_finite(*_MEASURE_COLUMNS)})"""
    for a, b in combinations_with_replacement(_MEASURE_COLUMNS, 2)
)

CORRELATION_ANGLES = " UNION ALL ".join(
    f"""SELECT study_id, '{a}' AS column_a, '{b}' AS column_b, count(a) AS n, {correlation("a", "b")} AS correlation,
               degrees(acos(correlation)) AS angle_degrees
        FROM (SELECT study_id, if({all_finite(a, b)}, {a}, NULL) AS a, if({all_finite(a, b)}, {b}, NULL) AS b FROM observations)
        GROUP BY study_id"""
    for a, b in combinations(_MEASURE_COLUMNS, 2)
)

_Z_SCORES = {
    x: f"if(min({x}) OVER peers < max({x}) OVER peers, ({x} - avg({x}) OVER peers) / stddev_samp({x}) OVER peers, NULL)"
    for x in _MEASURE_COLUMNS
}

RESCALED_COLUMN = f"""
    SELECT obs_id, x1 - avg(x1) OVER peers AS centered, {_Z_SCORES["x1"]} AS standardized,
           x1 / nullif(sqrt(sum(x1 * x1) OVER peers), 0) AS unit_scaled
    FROM {_CLEANED_OBSERVATIONS} WINDOW peers AS ()"""

STANDARDIZED_BY_STUDY = f"""
    SELECT obs_id, study_id,
           {_Z_SCORES["x1"]} AS z1, {_Z_SCORES["x2"]} AS z2, {_Z_SCORES["x3"]} AS z3, {_Z_SCORES["y"]} AS zy
    FROM {_CLEANED_OBSERVATIONS} WINDOW peers AS (PARTITION BY study_id)"""

COLUMN_ARITHMETIC = """
    SELECT obs_id, x1 + x2 AS added, x1 - x2 AS subtracted, x1 * 2.5 AS times_k, x1 / 2.5 AS over_k,
           x1 - 2.5 AS minus_k, x1 + 2.5 AS plus_k, 2.5 * x2 AS k_times, 2.5 - x2 AS k_minus
    FROM observations"""

ZIPPED_SERIES = """
    WITH placed AS (
        SELECT study_id, y, observed_at < TIMESTAMP '2025-03-01' AS is_early,
               row_number() OVER (PARTITION BY study_id, is_early ORDER BY observed_at, obs_id) AS place
        FROM observations WHERE observed_at IS NOT NULL AND isfinite(y))
    SELECT study_id, place, early.y AS early_y, late.y AS late_y, late.y - early.y AS difference
    FROM placed AS early JOIN placed AS late USING (study_id, place)
    WHERE early.is_early AND NOT late.is_early"""
