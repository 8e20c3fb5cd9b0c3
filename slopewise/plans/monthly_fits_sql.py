"""DuckDB reference query for the job in `slopewise.plans.monthly_fits`, computed as a single fit over all rows."""

from slopewise.plans.study_fits_sql import LINE_ROWS, STUDY_LINES

LINES_AFTER_ALL_LOADS = f"""
    SELECT study_id, n, loads, mean_x1, mean_y, intercept, slope, mse
    FROM (SELECT study_id, count(DISTINCT date_trunc('month', received_at))::INT AS loads,
                 avg(x1) AS mean_x1, avg(y) AS mean_y
          FROM {LINE_ROWS} GROUP BY study_id)
    JOIN ({STUDY_LINES}) USING (study_id)"""
