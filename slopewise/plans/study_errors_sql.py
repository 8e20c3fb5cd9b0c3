"""DuckDB reference queries for the `slopewise.plans.study_errors` jobs that can be expressed in SQL."""

from slopewise.plans.shared_sql import exact_fit, all_finite
from slopewise.plans.study_fits_sql import (
    LINE_ROWS,
    PLANE_ROWS,
    STUDY_LINES,
    STUDY_PLANES,
)

PLANE_RESIDUALS = f"""
    SELECT obs_id, study_id, if({all_finite("x1", "x2")}, intercept + b1 * x1 + b2 * x2, NULL) AS prediction,
           if(isfinite(y), y - prediction, NULL) AS residual
    FROM observations JOIN ({STUDY_PLANES}) USING (study_id)"""

LINE_RESIDUALS = f"""
    SELECT obs_id, study_id, y, y - (intercept + slope * x1) AS residual
    FROM {LINE_ROWS} JOIN ({STUDY_LINES}) USING (study_id) WHERE slope IS NOT NULL"""

LARGEST_RESIDUALS = f"SELECT DISTINCT * FROM ({LINE_RESIDUALS}) ORDER BY abs(residual) DESC, obs_id LIMIT 100"

CANDIDATE_ERRORS = f"""
    SELECT study_id, candidate, count(error) AS n, avg(error * error) AS mse
    FROM (SELECT study_id, unnest(['flat', 'identity', 'gentle', 'steep']) AS candidate,
                 if({all_finite("x1", "y")}, y, NULL) - unnest([60, x1, 30 + 0.75 * x1, -20 + 2 * x1]) AS error
          FROM observations)
    GROUP BY study_id, candidate"""

_TRAINING_ROWS = (
    f"(SELECT * FROM {PLANE_ROWS} WHERE observed_at < TIMESTAMP '2025-04-01')"
)

HOLDOUT_ERRORS = f"""
    SELECT study_id, count(*) FILTER (is_training) AS train_n, count(*) FILTER (NOT is_training) AS test_n,
           avg(error * error) FILTER (is_training) AS train_mse, avg(error * error) FILTER (NOT is_training) AS test_mse
    FROM (SELECT study_id, observed_at < TIMESTAMP '2025-04-01' AS is_training,
                 y - (intercept + b1 * x1 + b2 * x2) AS error
          FROM {PLANE_ROWS} LEFT JOIN {exact_fit(_TRAINING_ROWS, "study_id", "y", ["x1", "x2"])} USING (study_id)
          WHERE observed_at IS NOT NULL)
    GROUP BY study_id"""

_OUTLIER_FLAGGED_ROWS = f"""(
    SELECT obs_id, study_id, x1, x2, y, mse AS first_mse, y - (intercept + b1 * x1 + b2 * x2) AS residual,
           coalesce(abs(residual) > greatest(3 * sqrt(mse), 0.001), false) AS is_outlier
    FROM {PLANE_ROWS} JOIN ({STUDY_PLANES}) USING (study_id))"""
_INLIERS = (
    f"(SELECT study_id, x1, x2, y FROM {_OUTLIER_FLAGGED_ROWS} WHERE NOT is_outlier)"
)

OUTLIERS = (
    f"SELECT obs_id, study_id, residual FROM {_OUTLIER_FLAGGED_ROWS} WHERE is_outlier"
)

PLANES_WITHOUT_OUTLIERS = f"""
    SELECT counts.*, intercept, b1, b2, mse
    FROM (SELECT study_id, count(*) AS n, first_mse, count(*) FILTER (is_outlier) AS outliers
          FROM {_OUTLIER_FLAGGED_ROWS} GROUP BY ALL) AS counts
    JOIN {exact_fit(_INLIERS, "study_id", "y", ["x1", "x2"])} USING (study_id)"""
