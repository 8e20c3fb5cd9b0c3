"""DuckDB reference queries for the jobs in `slopewise.plans.input_checks`."""

from slopewise.plans.measurements_sql import MEASUREMENTS
from slopewise.plans.pairs_sql import PAIRS
from slopewise.plans.points_sql import POINTS
from slopewise.plans.shared_sql import ascii_lower

LINE_COUNTS = f"""
    SELECT source_table, file_name, count(*) FILTER (is_good) AS good_lines,
           count(*) FILTER (trim(line, ' ') = '') AS blank_lines, count(*) - good_lines - blank_lines AS bad_lines,
           min(line_no) FILTER (NOT is_good AND trim(line, ' ') != '') AS first_bad_line
    FROM (SELECT 'multivar_lines' AS source_table, *, line_id IN (SELECT line_id FROM ({MEASUREMENTS})) AS is_good
          FROM multivar_lines
          UNION ALL SELECT 'pair_lines', *, line_id IN (SELECT line_id FROM {PAIRS}) FROM pair_lines
          UNION ALL SELECT 'point_lines', *, line_id IN (SELECT line_id FROM {POINTS}) FROM point_lines)
    GROUP BY source_table, file_name"""

HEADER_VERDICTS = f"""
    SELECT source_table, file_name, header,
           CASE WHEN header IS NULL THEN 'missing' WHEN found = declared THEN 'match'
                WHEN list_sort(found) = list_sort(declared) THEN 'reordered' ELSE 'different' END AS verdict,
           data_lines
    FROM (SELECT *, list_transform(string_split({ascii_lower("header")}, ','), lambda name: trim(name, ' "')) AS found
          FROM (SELECT source_table, declared, file_name, max(line) FILTER (line_no = 1) AS header,
                       count(*) FILTER (line_no != 1) AS data_lines
                FROM (SELECT 'body_lines' AS source_table, file_name, line_no, line,
                             ['id', 'width', 'height', 'depth', 'material', 'color'] AS declared
                      FROM body_lines
                      UNION ALL
                      SELECT 'people_lines', file_name, line_no, line, ['name', 'age']
                      FROM people_lines WHERE file_type = 'csv')
                GROUP BY ALL))"""
