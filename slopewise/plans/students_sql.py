"""DuckDB reference queries for the `slopewise.plans.students` jobs."""

from slopewise.plans.shared_sql import integer

STUDENTS = f"""
    SELECT line_id, f[1] AS name, f[2] AS dept, {integer("f[3]", "INT")} AS age
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM student_lines)
    WHERE age IS NOT NULL"""

DEPARTMENT_AGES = f"""
    SELECT dept, count(*) AS students, avg(age) AS mean_age, max(age) AS max_age, stddev_samp(age) AS sd_age
    FROM ({STUDENTS}) GROUP BY dept"""
