"""DuckDB SQL equivalents of the jobs in `slopewise.plans.vector_cells`."""

from slopewise.plans.shared_sql import correlation, exact_fit

_ALL_FINITE = "len({0}) > 0 AND len(list_filter({0}, lambda x: isfinite(x))) = len({0})"
_PAIRS_WITH_LENGTH = "(SELECT *, if(v IS NULL OR w IS NULL, NULL, least(len(v), len(w)))::INT AS n FROM vector_pairs)"
_USABLE_V = f"(SELECT pair_id, len(v)::INT AS n, if({_ALL_FINITE.format('v')}, v, NULL) AS u FROM vector_pairs)"
_ELEMENT_PAIRS = f"""(
    SELECT pair_id, unnest(v[1:n]) AS x, unnest(w[1:n]) AS y
    FROM {_PAIRS_WITH_LENGTH} WHERE {_ALL_FINITE.format("v[1:n]")} AND {_ALL_FINITE.format("w[1:n]")})"""

VECTOR_ARITHMETIC = f"""
    SELECT pair_id, [v[i] + w[i] FOR i IN range(1, n + 1)] AS added,
           [v[i] - w[i] FOR i IN range(1, n + 1)] AS subtracted,
           [x * 2.5 FOR x IN v] AS times_k, [x / 2.5 FOR x IN v] AS over_k, [x - 2.5 FOR x IN v] AS minus_k,
           [x + 2.5 FOR x IN v] AS plus_k, [2.5 * x FOR x IN w] AS k_times, [2.5 - x FOR x IN w] AS k_minus
    FROM {_PAIRS_WITH_LENGTH}"""

VECTOR_SUMMARY = f"""
    SELECT pair_id, n, list_sum(u) AS total, list_avg(u) AS mean, list_max(u) AS maximum,
           sqrt(list_sum([x * x FOR x IN u])) AS norm, list_stddev_samp(u) AS sd
    FROM {_USABLE_V}"""

RESCALED_VECTORS = f"""
    SELECT pair_id, [x - mean FOR x IN u] AS centered,
           if(list_min(u) < maximum, [(x - mean) / sd FOR x IN u], NULL) AS standardized,
           if(norm > 0, [x / norm FOR x IN u], NULL) AS unit_scaled
    FROM {_USABLE_V} JOIN ({VECTOR_SUMMARY}) USING (pair_id)"""

PAIR_ANGLES = f"""
    SELECT pair_id, n, sum(x * y) AS dot, {correlation("x", "y")} AS correlation,
           degrees(acos(correlation)) AS angle_degrees
    FROM {_PAIRS_WITH_LENGTH} LEFT JOIN {_ELEMENT_PAIRS} USING (pair_id)
    GROUP BY pair_id, n"""

PAIR_LINE_FITS = f"""
    SELECT pair_id, sized.n, intercept, b1 AS slope, mse
    FROM {_PAIRS_WITH_LENGTH} AS sized LEFT JOIN {exact_fit(_ELEMENT_PAIRS, "pair_id", "y", ["x"])} USING (pair_id)"""

EMBEDDING_CORRELATIONS = f"""
    SELECT dim_a::INT AS dim_a, dim_b::INT AS dim_b, count(e) AS n, {correlation("e[dim_a]", "e[dim_b]")} AS correlation
    FROM (SELECT *, unnest(range(1, dim_b)) AS dim_a
          FROM (SELECT e, unnest(range(2, 65)) AS dim_b
                FROM (SELECT embedding::DOUBLE[] AS e FROM embeddings
                      WHERE len(embedding) = 64 AND {_ALL_FINITE.format("embedding")}
                      UNION ALL SELECT NULL)))
    GROUP BY ALL"""
