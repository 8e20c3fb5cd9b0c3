"""DuckDB reference queries for the final results of `slopewise.streaming.monitoring`."""

from slopewise.plans.shared_sql import correlation
from slopewise.plans.study_fits_sql import COMPLETE_ROWS, LINE_ROWS
from slopewise.plans.supplied_models_sql import CURRENT_MODELS, PREDICTION

HOURLY_ACTION_COUNTS = """
    SELECT date_trunc('hour', acted_at) AS hour_start, action_code, count(*) AS actions
    FROM user_actions WHERE acted_at IS NOT NULL GROUP BY ALL"""

DAILY_CORRELATIONS = f"""
    SELECT observed_day, count(*) - count(a) AS late_rows, count(a) AS n, avg(a) AS mean_x1, avg(b) AS mean_y,
           {correlation("a", "b")} AS correlation
    FROM (SELECT observed_at::DATE AS observed_day, received_at > observed_at + INTERVAL 24 HOURS AS is_late,
                 if(is_late, NULL, x1) AS a, if(is_late, NULL, y) AS b
          FROM {LINE_ROWS} WHERE observed_at IS NOT NULL)
    GROUP BY observed_day"""

WEEKLY_MODEL_ERRORS = f"""
    SELECT window_start, count(*) AS n, avg(error * error) AS mse
    FROM (SELECT observed_at::DATE - unnest(range(7))::INT AS window_start, y - {PREDICTION} AS error
          FROM {COMPLETE_ROWS} JOIN ({CURRENT_MODELS}) USING (study_id)
          WHERE observed_at IS NOT NULL)
    GROUP BY window_start"""
