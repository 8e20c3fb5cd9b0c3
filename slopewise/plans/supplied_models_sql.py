"""DuckDB reference queries for the `slopewise.plans.supplied_models` jobs."""

from slopewise.plans.shared_sql import all_finite
from slopewise.plans.study_fits_sql import COMPLETE_ROWS, THREE_PREDICTOR_MODELS

_IS_USABLE = f"""(
    {all_finite("intercept", "c1", "c2", "c3", "m1", "m2", "m3", "s1", "s2", "s3")} AND s1 != 0 AND s2 != 0 AND s3 != 0)"""

PREDICTION = (
    "(intercept + c1 * (x1 - m1) / s1 + c2 * (x2 - m2) / s2 + c3 * (x3 - m3) / s3)"
)

CURRENT_MODELS = f"""
    SELECT study_id, model_id, saved_at, intercept, c1, c2, c3, m1, m2, m3, s1, s2, s3
    FROM supplied_models WHERE {_IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY saved_at DESC, model_id DESC) = 1"""

RAW_UNIT_MODELS = f"""
    SELECT model_id, if({_IS_USABLE}, intercept - c1 * m1 / s1 - c2 * m2 / s2 - c3 * m3 / s3, NULL) AS raw_intercept,
           {", ".join(f"if({_IS_USABLE}, c{i} / s{i}, NULL) AS raw_c{i}" for i in (1, 2, 3))}
    FROM supplied_models"""

PREDICTIONS = f"""
    SELECT obs_id, model_id, if({all_finite("x1", "x2", "x3")}, {PREDICTION}, NULL) AS prediction
    FROM observations LEFT JOIN ({CURRENT_MODELS}) USING (study_id)"""

MODEL_ERRORS = f"""
    SELECT model_id, study_id, count(y) AS n, avg(error * error) AS mse, avg(error) AS bias
    FROM (SELECT *, if({_IS_USABLE}, {PREDICTION} - y, NULL) AS error
          FROM supplied_models LEFT JOIN {COMPLETE_ROWS} USING (study_id))
    GROUP BY model_id, study_id"""

REFIT_GAINS = f"""
    SELECT study_id, model_id, scored.n, scored.mse, refit.mse AS refit_mse,
           if(scored.mse <= refit.mse, 0, 1 - refit.mse / scored.mse) AS gain
    FROM ({MODEL_ERRORS}) AS scored JOIN ({THREE_PREDICTOR_MODELS}) AS refit USING (study_id)
    WHERE scored.n > 0 AND model_id IN (SELECT model_id FROM ({CURRENT_MODELS}))"""
