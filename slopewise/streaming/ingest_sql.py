"""DuckDB reference queries for the final results of `slopewise.streaming.ingest`."""

from slopewise.plans import purchases_sql, supplied_models_sql
from slopewise.plans.measurements_sql import MEASUREMENTS

INGESTED_TOTALS = f"""
    SELECT lines.file_name, count(y) AS good_lines, count(*) - count(y) AS bad_lines,
           sum(x1) AS total_x1, sum(x2) AS total_x2, sum(y) AS total_y
    FROM multivar_lines AS lines LEFT JOIN ({MEASUREMENTS}) USING (line_id)
    WHERE trim(line, ' ') != ''
    GROUP BY ALL"""

STORED_PURCHASES = purchases_sql.CURRENT_PURCHASES

STORED_MODELS = supplied_models_sql.CURRENT_MODELS
