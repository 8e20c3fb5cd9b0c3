"""DuckDB reference queries for the final results of `slopewise.streaming.training` that can be expressed in SQL."""

from slopewise.plans.shared_sql import exact_fit
from slopewise.plans.study_fits_sql import PLANE_ROWS

PLANES_OF_DISTINCT_OBSERVATIONS = f"""
    SELECT study_id, n, intercept, b1, b2, mse
    FROM {exact_fit(f"(SELECT DISTINCT * FROM {PLANE_ROWS})", "study_id", "y", ["x1", "x2"])}"""
