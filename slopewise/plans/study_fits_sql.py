"""DuckDB reference queries for the `slopewise.plans.study_fits` jobs that can be expressed in SQL."""

from slopewise.plans.shared_sql import descent_steps, exact_fit, all_finite, varies

_PREDICTORS = ["x1", "x2", "x3"]
_STUDIES = "(SELECT DISTINCT study_id FROM observations)"

LINE_ROWS = f"(SELECT * FROM observations WHERE {all_finite('x1', 'y')})"
PLANE_ROWS = f"(SELECT * FROM observations WHERE {all_finite('x1', 'x2', 'y')})"
COMPLETE_ROWS = f"(SELECT * FROM observations WHERE {all_finite(*_PREDICTORS, 'y')})"

STUDY_LINES = f"""
    SELECT study_id, coalesce(n, 0) AS n, intercept, b1 AS slope, mse
    FROM {_STUDIES} LEFT JOIN {exact_fit(LINE_ROWS, "study_id", "y", ["x1"])} USING (study_id)"""

STUDY_PLANES = f"""
    SELECT study_id, coalesce(n, 0) AS n, intercept, b1, b2, mse
    FROM {_STUDIES} LEFT JOIN {exact_fit(PLANE_ROWS, "study_id", "y", ["x1", "x2"])} USING (study_id)"""

THREE_PREDICTOR_MODELS = f"""
    SELECT study_id, coalesce(n, 0) AS n, intercept, b1, b2, b3, mse
    FROM {_STUDIES} LEFT JOIN {exact_fit(COMPLETE_ROWS, "study_id", "y", _PREDICTORS)} USING (study_id)"""

_NESTED_FITS = " UNION ALL ".join(
    f"""SELECT study_id, {size} AS predictors, n, mse
        FROM {exact_fit(COMPLETE_ROWS, "study_id", "y", _PREDICTORS[:size])}"""
    for size in range(4)
)

NESTED_ERRORS = f"""
    SELECT nested.*, 1 - mse / spread AS r_squared
    FROM ({_NESTED_FITS}) AS nested
    JOIN (SELECT study_id, if({varies("y")}, var_pop(y), NULL) AS spread FROM {COMPLETE_ROWS} GROUP BY study_id)
    USING (study_id)"""

_CENTERED = ", ".join(
    f"if(min({x}) OVER peers < max({x}) OVER peers, {x} - avg({x}) OVER peers, 0) AS {x}"
    for x in ("x1", "x2", "y")
)
_BOTH_CENTERINGS = f"""(
    SELECT 'overall' AS centering, {_CENTERED} FROM {PLANE_ROWS} WINDOW peers AS ()
    UNION ALL
    SELECT * FROM (SELECT 'study', {_CENTERED} FROM {PLANE_ROWS} WINDOW peers AS (PARTITION BY study_id)))"""

OVERALL_AND_WITHIN_MODELS = f"""
    SELECT centering, coalesce(n, 0) AS n, b1, b2, mse
    FROM (SELECT unnest(['overall', 'study']) AS centering)
    LEFT JOIN {exact_fit(_BOTH_CENTERINGS, "centering", "y", ["x1", "x2"])} USING (centering)"""

# Use an infinite standard deviation for a constant predictor so that its scaled value and raw slope are both 0.
_STUDY_SCALING = f"""(
    SELECT study_id, {", ".join(f"avg({x}) AS mean_{x}" for x in _PREDICTORS)},
           {", ".join(f"if({varies(x)}, stddev_samp({x}), 'infinity'::DOUBLE) AS sd_{x}" for x in _PREDICTORS)}
    FROM {COMPLETE_ROWS} GROUP BY study_id)"""
_STANDARDIZED = f"""(
    SELECT study_id, y, {", ".join(f"({x} - mean_{x}) / sd_{x} AS {x}" for x in _PREDICTORS)}
    FROM {COMPLETE_ROWS} JOIN {_STUDY_SCALING} USING (study_id))"""

DESCENT_MODELS = f"""
    SELECT study_id, intercept - b1 * mean_x1 - b2 * mean_x2 - b3 * mean_x3 AS intercept, b1, b2, b3, steps_run, mse
    FROM (SELECT *, w1 / sd_x1 AS b1, w2 / sd_x2 AS b2, w3 / sd_x3 AS b3, t AS steps_run
          FROM {descent_steps(_STANDARDIZED, "study_id", "y", _PREDICTORS, "1", 600)}
          JOIN {_STUDY_SCALING} USING (study_id)
          WHERE outcome IS NOT NULL)"""

_THREE_SCALINGS = f"""(
    SELECT unnest(['raw', 'unit', 'standardized']) AS scaling, unnest([x1, unit, z]) AS u, y
    FROM (SELECT x1, y, x1 / sqrt(sum(x1 * x1) OVER ()) AS unit, (x1 - avg(x1) OVER ()) / stddev_samp(x1) OVER () AS z
          FROM {LINE_ROWS} QUALIFY min(x1) OVER () < max(x1) OVER ()))"""

SCALING_OUTCOMES = f"""
    SELECT scaling, outcome, t AS steps_run, if(outcome = 'diverged', NULL, w1) AS slope,
           if(outcome = 'diverged', NULL, intercept) AS intercept, if(outcome = 'diverged', NULL, mse) AS mse
    FROM {descent_steps(_THREE_SCALINGS, "scaling", "y", ["u"], "2", 600, bound="1e9")}
    WHERE outcome IS NOT NULL"""
