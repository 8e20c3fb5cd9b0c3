"""DuckDB SQL equivalents of the jobs in `slopewise.plans.points` that can be expressed in SQL."""

from slopewise.plans.shared_sql import correlation, exact_fit, number

LABELLED_POINTS = f"""
    SELECT line_id, file_name, {number("parts[1]")} AS label,
           list_transform(string_split(rtrim(parts[2], ' '), ' '), lambda text: {number("text")}) AS features,
           len(features)::INT AS feature_count
    FROM (SELECT *, string_split(line, ',') AS parts FROM point_lines)
    WHERE len(parts) = 2 AND label IS NOT NULL AND list_count(features) = len(features)"""

POINTS = f"(SELECT * FROM ({LABELLED_POINTS}) WHERE feature_count = 8)"

_Z_SCORES = ", ".join(
    f"if(min({x}) OVER () < max({x}) OVER (), ({x} - avg({x}) OVER ()) / stddev_samp({x}) OVER (), 0)"
    for x in (f"features[{i}]" for i in range(1, 9))
)

STANDARDIZED_POINTS = f"SELECT line_id, label, [{_Z_SCORES}] AS features FROM {POINTS}"

_UNPIVOTED_FEATURES = f"(SELECT 'f' || unnest(range(1, 9)) AS feature, unnest(features) AS x, label FROM {POINTS})"

FEATURE_SCREENING = f"""
    SELECT feature, correlation, intercept, b1 AS slope, mse
    FROM (SELECT feature, {correlation("x", "label")} AS correlation FROM {_UNPIVOTED_FEATURES} GROUP BY feature)
    JOIN {exact_fit(_UNPIVOTED_FEATURES, "feature", "label", ["x"])} USING (feature)"""
