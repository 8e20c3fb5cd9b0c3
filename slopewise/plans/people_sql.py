"""DuckDB SQL equivalents of the jobs in `slopewise.plans.people` that can be expressed in SQL."""

from slopewise.plans.shared_sql import csv_fields, integer

TEXT_FIELDS = """
    SELECT line_id, string_split(rtrim(line, ','), ',') AS fields
    FROM people_lines WHERE file_type = 'txt' AND rtrim(line, ',') != ''"""

_PADDED_AGE = integer("trim(f[2], ' ' || chr(9))")

TEXT_PEOPLE = f"""
    SELECT line_id, f[1] AS name, {_PADDED_AGE} AS age
    FROM (SELECT *, string_split(line, ',') AS f FROM people_lines WHERE file_type = 'txt')
    WHERE age IS NOT NULL"""

_CSV_LINES = f"""(
    SELECT *, {csv_fields("line")} AS f FROM people_lines WHERE file_type = 'csv' AND line_no != 1 AND len(f) = 2)"""

CSV_PEOPLE = f"""
    SELECT line_id, nullif(f[1], '') AS name, {integer("trim(f[2], ' ')")} AS age
    FROM {_CSV_LINES} WHERE age IS NOT NULL OR trim(f[2], ' ') = ''"""

_JSON_MEMBERS = f"""(
    SELECT line_id, member.key AS key, json_extract_string(member.value, '$') AS text,
           CASE WHEN json_type(member.value) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_type(member.value)
                WHEN {integer("member.value::VARCHAR")} IS NOT NULL THEN 'BIGINT'
                WHEN member.value IS NOT NULL THEN 'DOUBLE' END AS kind
    FROM (SELECT line_id, unnest(list_append(map_entries(document::MAP(VARCHAR, JSON)), NULL)) AS member
          FROM (SELECT line_id, try_cast(line AS JSON) AS document FROM people_lines WHERE file_type = 'json')
          WHERE json_type(document) = 'OBJECT'))"""

JSON_PEOPLE = f"""
    SELECT line_id, max(text) FILTER (key = 'name') AS name, try_cast(max(text) FILTER (key = 'age') AS BIGINT) AS age
    FROM {_JSON_MEMBERS}
    GROUP BY line_id
    HAVING count(*) FILTER (key = 'name' AND kind != 'VARCHAR' OR key = 'age' AND kind != 'BIGINT') = 0"""

JSON_FIELDS = f"""
    SELECT key AS field_name,
           CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                ELSE 'string' END AS inferred_type,
           count(kind) AS filled
    FROM {_JSON_MEMBERS} WHERE key IS NOT NULL GROUP BY key"""

OVER_FIFTY = f"SELECT name, age FROM ({JSON_PEOPLE}) WHERE age > 50"

COUNT_BY_AGE = f"SELECT age, count(*) AS people FROM ({JSON_PEOPLE}) GROUP BY age"

MERGED_PEOPLE = f"""
    SELECT trim(name, ' ') AS name, age, count(*) FILTER (source = 'txt') AS txt_records,
           count(*) FILTER (source = 'csv') AS csv_records, count(*) FILTER (source = 'json') AS json_records
    FROM (SELECT 'txt' AS source, name, age FROM ({TEXT_PEOPLE})
          UNION ALL SELECT 'csv', f[1], {_PADDED_AGE} FROM {_CSV_LINES}
          UNION ALL SELECT 'json', name, age FROM ({JSON_PEOPLE}))
    WHERE trim(name, ' ') != '' AND age IS NOT NULL
    GROUP BY ALL"""
