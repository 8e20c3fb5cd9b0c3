"""DuckDB SQL equivalents of the jobs in `slopewise.plans.point_descents` that can be expressed in SQL.

Only valid for runs that do not overflow.
"""

from slopewise.plans.points_sql import POINTS
from slopewise.plans.shared_sql import descent_steps, varies

_FEATURE_INDICES = range(1, 9)
_FEATURES = [f"features[{i}]" for i in _FEATURE_INDICES]
_WEIGHTS = ", ".join(f"w{i}" for i in _FEATURE_INDICES)
_SINGLE_RUN_POINTS = f"(SELECT 1 AS run, line_id, label, features FROM {POINTS})"

MODEL_WITH_INTERCEPT = f"""
    SELECT n, {_WEIGHTS}, intercept, t AS steps_run, mse
    FROM {descent_steps(_SINGLE_RUN_POINTS, "run", "label", _FEATURES, "0.1", 100)}
    WHERE outcome IS NOT NULL"""

PREDICTIONS = f"""
    SELECT line_id, label, intercept + list_dot_product([{_WEIGHTS}], features) AS prediction
    FROM {_SINGLE_RUN_POINTS} JOIN (SELECT 1 AS run, * FROM ({MODEL_WITH_INTERCEPT})) USING (run)"""

MODEL_WITHOUT_INTERCEPT = f"""
    SELECT n, {_WEIGHTS}, t AS steps_run, mse, mse AS loaded_mse
    FROM {descent_steps(_SINGLE_RUN_POINTS, "run", "label", _FEATURES, "1e-8", 100, with_intercept=False)}
    WHERE outcome IS NOT NULL"""

LOSS_CURVE = f"""
    SELECT t AS step_no, {_WEIGHTS}, intercept, mse
    FROM {descent_steps(_SINGLE_RUN_POINTS, "run", "label", _FEATURES, "0.1", 600, tolerance=0)}"""

_RUN_PER_STEP_SIZE = f"(SELECT unnest([1e-10, 1e-8, 1e-2, 1e-1, 1e0, 2e0]) AS step_size, label, features FROM {POINTS})"

STEP_SIZE_OUTCOMES = f"""
    SELECT step_size, outcome, t AS steps_run, if(outcome = 'diverged', NULL, mse) AS mse
    FROM {descent_steps(_RUN_PER_STEP_SIZE, "step_size", "label", _FEATURES, "step_size", 600, bound="1e9")}
    WHERE outcome IS NOT NULL"""

# Use an infinite standard deviation for constant features so that their scaled values and raw weights are both 0.
_SCALING_STATS = f"""(
    SELECT 1 AS run, [{", ".join(f"avg({x})" for x in _FEATURES)}] AS means,
           [{", ".join(f"if({varies(x)}, stddev_samp({x}), 'infinity'::DOUBLE)" for x in _FEATURES)}] AS sds
    FROM {POINTS})"""
_STANDARDIZED = f"""(
    SELECT run, label, {", ".join(f"(features[{i}] - means[{i}]) / sds[{i}] AS z{i}" for i in _FEATURE_INDICES)}
    FROM {_SINGLE_RUN_POINTS} JOIN {_SCALING_STATS} USING (run))"""

RESCALED_COEFFICIENTS = f"""
    SELECT unnest([{", ".join(f"'f{i}'" for i in _FEATURE_INDICES)}, 'intercept']) AS term,
           unnest([{_WEIGHTS}, intercept]) AS scaled_value,
           unnest([{", ".join(f"w{i} / sds[{i}]" for i in _FEATURE_INDICES)},
                   intercept {" ".join(f"- w{i} / sds[{i}] * means[{i}]" for i in _FEATURE_INDICES)}]) AS raw_value
    FROM {descent_steps(_STANDARDIZED, "run", "label", [f"z{i}" for i in _FEATURE_INDICES], "1", 200, tolerance=0)}
    JOIN {_SCALING_STATS} USING (run)
    WHERE outcome IS NOT NULL"""
