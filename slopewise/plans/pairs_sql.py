"""DuckDB SQL equivalents of the jobs in `slopewise.plans.pairs`."""

from slopewise.plans.shared_sql import correlation, descent_steps, exact_fit, number

PAIRS = f"""(
    SELECT line_id, file_name, {number("f[1]")} AS x, {number("f[2]")} AS y
    FROM (SELECT *, string_split(line, ' ') AS f FROM pair_lines)
    WHERE x IS NOT NULL AND y IS NOT NULL)"""

_SCALED = f"""(
    SELECT *, x / nullif(sqrt(sum(x * x) OVER file), 0) AS unit_x,
           if(min(x) OVER file < max(x) OVER file, (x - avg(x) OVER file) / stddev_samp(x) OVER file, NULL) AS z_x,
           if(min(y) OVER file < max(y) OVER file, (y - avg(y) OVER file) / stddev_samp(y) OVER file, NULL) AS z_y
    FROM {PAIRS} WINDOW file AS (PARTITION BY file_name))"""

_UNIT_ROWS = f"(SELECT * FROM {_SCALED} WHERE unit_x IS NOT NULL)"
_UNIT_EXACT = exact_fit(_UNIT_ROWS, "file_name", "y", ["unit_x"])
_UNIT_DESCENT = f"""(
    SELECT * FROM {descent_steps(_UNIT_ROWS, "file_name", "y", ["unit_x"], "2", 600)} WHERE outcome IS NOT NULL)"""
_STANDARDIZED_ROWS = f"(SELECT *, unnest([1e-10, 1e0]) AS step_size FROM {_SCALED} WHERE z_x IS NOT NULL)"

LABELLED_POINTS = (
    f"SELECT line_id, file_name, y AS label, unit_x AS feature FROM {_SCALED}"
)

STANDARDIZED_RESPONSES = (
    f"SELECT line_id, file_name, x, z_y AS y_standardized FROM {_SCALED}"
)

CLOSED_FORM_REPORT = f"""
    SELECT stats.*, raw.intercept, raw.b1 AS slope, raw.mse,
           unit.intercept AS unit_intercept, unit.b1 AS unit_slope, unit.mse AS unit_mse
    FROM (SELECT file_name, count(*) AS n, max(x) AS max_x, avg(x) AS mean_x, avg(y) AS mean_y,
                 sqrt(sum(x * x)) AS norm_x, {correlation("x", "y")} AS correlation
          FROM {PAIRS} GROUP BY file_name) AS stats
    JOIN {exact_fit(PAIRS, "file_name", "y", ["x"])} AS raw USING (file_name)
    LEFT JOIN {_UNIT_EXACT} AS unit USING (file_name)"""

CLOSED_FORM_FITS = f"SELECT file_name, n, intercept, slope, mse FROM ({CLOSED_FORM_REPORT}) WHERE slope IS NOT NULL"

UNIT_DESCENT_FITS = f"""
    SELECT file_name, n, w1 AS slope, intercept, t AS steps_run, outcome = 'settled' AS stopped_early, mse
    FROM {_UNIT_DESCENT}"""

UNIT_DESCENT_PREDICTIONS = f"""
    SELECT line_id, file_name, y AS label, w1 * unit_x + intercept AS prediction
    FROM {_UNIT_ROWS} JOIN {_UNIT_DESCENT} USING (file_name)"""

UNIT_DESCENT_GAPS = f"""
    SELECT file_name, w1 - b1 AS slope_gap, descent.intercept - best.intercept AS intercept_gap,
           descent.mse AS descent_mse, best.mse AS exact_mse
    FROM {_UNIT_DESCENT} AS descent JOIN {_UNIT_EXACT} AS best USING (file_name)
    WHERE b1 IS NOT NULL"""

STANDARDIZED_DESCENT_FITS = f"""
    SELECT file_name, step_size, w1 AS slope, intercept, t AS steps_run, mse
    FROM {descent_steps(_STANDARDIZED_ROWS, "file_name, step_size", "y", ["z_x"], "step_size", 1000)}
    WHERE outcome IS NOT NULL"""

_EXPORTED = f"(SELECT file_name, x, z_y FROM {_SCALED} WHERE z_y IS NOT NULL)"

EXPORT_DESCENT_FITS = f"""
    SELECT file_name, descent.n, t AS steps_run, if(outcome = 'diverged', NULL, w1) AS slope,
           if(outcome = 'diverged', NULL, descent.intercept) AS intercept,
           if(outcome = 'diverged', NULL, descent.mse) AS mse,
           b1 AS exact_slope, best.intercept AS exact_intercept, best.mse AS exact_mse
    FROM {descent_steps(_EXPORTED, "file_name", "z_y", ["x"], "1e-10", 1000, bound="1e9")} AS descent
    JOIN {exact_fit(_EXPORTED, "file_name", "z_y", ["x"])} AS best USING (file_name)
    WHERE outcome IS NOT NULL"""
