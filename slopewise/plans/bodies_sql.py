"""DuckDB reference queries for the jobs in `slopewise.plans.bodies`."""

from slopewise.plans.shared_sql import ascii_lower, csv_fields, integer, number

_FIELD_NAMES = ["id", "width", "height", "depth", "material", "color"]
_DATA_LINES = (
    f"(SELECT *, {csv_fields('line')} AS f FROM body_lines WHERE line_no != 1)"
)

BODIES = f"""
    SELECT line_id, {integer("trim(f[1], ' ')")} AS id, {number("trim(f[2], ' ')")} AS width,
           {number("trim(f[3], ' ')")} AS height, {number("trim(f[4], ' ')")} AS depth,
           nullif(f[5], '') AS material, nullif(f[6], '') AS color
    FROM {_DATA_LINES}
    WHERE len(f) = 6 AND id IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL AND depth IS NOT NULL"""

BODY_RECORDS = f"SELECT * EXCLUDE (line_id) FROM ({BODIES})"

VOLUMES = f"SELECT line_id, id, color, width * height * depth AS volume FROM ({BODIES})"

COLOR_TOTALS = f"""
    SELECT color, count(*) AS bodies, sum(width) AS total_width, sum(width * height * depth) AS total_volume
    FROM ({BODIES}) GROUP BY color"""

MATERIAL_VOLUMES = f"""
    SELECT material, count(*) AS bodies, sum(width * height * depth) AS total_volume
    FROM ({BODIES}) GROUP BY material"""

TEXT_BY_HEADER = f"""
    SELECT line_id, {", ".join(f"nullif(f[list_position(header, '{name}')], '') AS {name}" for name in _FIELD_NAMES)}
    FROM {_DATA_LINES}
    LEFT JOIN (SELECT file_name,
                      list_transform({csv_fields("line")}, lambda name: {ascii_lower("trim(name, ' ')")}) AS header
               FROM body_lines WHERE line_no = 1) USING (file_name)
    WHERE trim(line, ' ') != ''"""

TYPE_PROFILE = f"""
    SELECT field_name, count(*) FILTER (kind = 'empty') AS empty_values,
           count(*) FILTER (kind = 'integer') AS integer_values, count(*) FILTER (kind = 'decimal') AS decimal_values,
           count(*) FILTER (kind = 'text') AS text_values,
           CASE WHEN text_values > 0 OR integer_values + decimal_values = 0 THEN 'string'
                WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END AS fitting_type
    FROM (SELECT unnest({_FIELD_NAMES}) AS field_name)
    LEFT JOIN (SELECT field_name, CASE WHEN text = '' THEN 'empty' WHEN {integer("text")} IS NOT NULL THEN 'integer'
                                       WHEN {number("text")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
               FROM (SELECT unnest({_FIELD_NAMES}) AS field_name, trim(unnest(f), ' ') AS text
                     FROM {_DATA_LINES} WHERE len(f) = 6)) USING (field_name)
    GROUP BY field_name"""
