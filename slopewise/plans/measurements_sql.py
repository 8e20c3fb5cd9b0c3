"""DuckDB reference queries for the jobs in `slopewise.plans.measurements`."""

from slopewise.plans.shared_sql import correlation, csv_fields, exact_fit, number

MEASUREMENTS = f"""
    SELECT line_id, file_name, nullif(f[1], '') AS id,
           {number("trim(f[2], ' ')")} AS x1, {number("trim(f[3], ' ')")} AS x2, {number("trim(f[4], ' ')")} AS y
    FROM (SELECT *, {csv_fields("line")} AS f FROM multivar_lines)
    WHERE len(f) = 4 AND x1 IS NOT NULL AND x2 IS NOT NULL AND y IS NOT NULL"""

PREDICTOR_STATISTICS = f"""
    SELECT lines.file_name, count(y) AS n, avg(x1) AS mean_x1, avg(x2) AS mean_x2,
           sqrt(var_pop(x1) * count(y)) AS centered_norm_x1, sqrt(var_pop(x2) * count(y)) AS centered_norm_x2,
           {correlation("x1", "x2")} AS correlation
    FROM multivar_lines AS lines LEFT JOIN ({MEASUREMENTS}) USING (line_id)
    GROUP BY ALL"""

FILE_PLANES = f"""
    SELECT file_name, coalesce(n, 0) AS n, intercept, b1, b2, mse
    FROM (SELECT DISTINCT file_name FROM multivar_lines)
    LEFT JOIN {exact_fit(f"({MEASUREMENTS})", "file_name", "y", ["x1", "x2"])} USING (file_name)"""
