"""Building blocks of the DuckDB SQL that restates the jobs.

They take the plain way on purpose, so that agreeing with them means something: numbers are matched against their
full grammar, fits use Cramer's rule on centered rows, and every descent step and error passes over the rows.
"""

from collections.abc import Sequence
from itertools import product

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(text: str) -> str:
    """The value of finite decimal text, else null."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL}') AND isfinite({value}) THEN {value} END"


def integer(text: str, sql_type: str = "BIGINT") -> str:
    """The value of an optional sign and digits, else null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {sql_type}) END"


def csv_fields(line: str) -> str:
    """The list of a CSV line's unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)"""


def ascii_lower(text: str) -> str:
    """The text with only A to Z in lower case."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def all_finite(*values: str) -> str:
    """The condition that all values are finite."""
    return "(" + " AND ".join(f"isfinite({value})" for value in values) + ")"


def varies(*values: str) -> str:
    """The aggregate condition that none of the values is constant."""
    return (
        "("
        + " AND ".join(["true", *(f"min({value}) < max({value})" for value in values)])
        + ")"
    )


def correlation(a: str, b: str) -> str:
    """The aggregate correlation of two columns that are null in the same rows; null if either is constant."""
    return f"CASE WHEN {varies(a, b)} THEN greatest(-1, least(1, corr({a}, {b}))) END"


def exact_fit(rows: str, key: str, y: str, xs: Sequence[str]) -> str:
    """A subquery with each key's n, intercept, slopes b1, b2, ... and mse; null where the model is not determined."""
    names = [*xs, y]
    matrix = [[f"s_{a}_{b}" for b in xs] for a in xs]
    slopes = {
        f"b{i + 1}": _determinant(
            [[*row[:i], f"s_{a}_{y}", *row[i + 1 :]] for a, row in zip(xs, matrix)]
        )
        for i in range(len(xs))
    }
    diagonal = " * ".join(["1", *(f"s_{x}_{x}" for x in xs)])
    return f"""(
        WITH centered AS (
            SELECT *, {", ".join(f"{a} - avg({a}) OVER (PARTITION BY {key}) AS d_{a}" for a in names)} FROM {rows}),
        sums AS (
            SELECT {key}, count(*) AS n, {varies(*xs)} AS all_vary, {", ".join(f"avg({a}) AS m_{a}" for a in names)},
                   {", ".join(f"sum(d_{a} * d_{b}) AS s_{a}_{b}" for a, b in product(names, names))}
            FROM centered GROUP BY {key}),
        solved AS (
            SELECT *, {_determinant(matrix)} AS determinant,
                   n > {len(xs)} AND all_vary AND determinant / ({diagonal}) >= 1e-8 AS determined,
                   {"".join(f"if(determined, {top} / determinant, NULL) AS {b}," for b, top in slopes.items())}
            FROM sums)
        SELECT {key}, n, {"".join(f"{b}, " for b in slopes)}
               if(determined, m_{y} {"".join(f" - {b} * m_{x}" for b, x in zip(slopes, xs))}, NULL) AS intercept,
               avg(if(determined, pow(d_{y} {"".join(f" - {b} * d_{x}" for b, x in zip(slopes, xs))}, 2), NULL)) AS mse
        FROM solved JOIN centered USING ({key}) GROUP BY ALL)"""


def descent_steps(
    rows: str,
    key: str,
    y: str,
    xs: Sequence[str],
    step_size: str,
    max_steps: int,
    tolerance: float = 0.001,
    bound: str = "'infinity'::DOUBLE",
    with_intercept: bool = True,
) -> str:
    """A subquery with a row for each key and step t from 0: w1, w2, ..., intercept, n, mse, and the last's outcome."""
    inputs = {
        **{f"w{i + 1}": x for i, x in enumerate(xs)},
        "intercept": str(int(with_intercept)),
    }
    error = f"({' + '.join(f'{w} * {x}' for w, x in inputs.items())} - {y})"
    changes = ", ".join(
        f"{step_size} / sqrt(t + 1) * avg({error} * {x}) AS d_{w}"
        for w, x in inputs.items()
    )
    updated = [f"{w} - d_{w}" for w in inputs]
    return f"""(
        WITH RECURSIVE data AS MATERIALIZED (SELECT * FROM {rows}),
        steps AS (
            SELECT DISTINCT {key}, 0 AS t, {"".join(f"0::DOUBLE AS w{i + 1}, " for i in range(len(xs)))}
                   {inputs["intercept"]}::DOUBLE AS intercept, NULL::VARCHAR AS outcome
            FROM data
            UNION ALL
            SELECT {key}, t + 1, {", ".join(updated)}, CASE
                WHEN greatest({", ".join(f"abs({value})" for value in updated)}) > {bound} THEN 'diverged'
                WHEN t >= 1 AND {_l2_norm([f"d_{w}" for w in inputs])} < {tolerance} * greatest(1, {_l2_norm(updated)})
                    THEN 'settled'
                WHEN t + 1 = {max_steps} THEN 'limit' END
            FROM (SELECT {key}, t, {", ".join(inputs)}, {changes} FROM steps JOIN data USING ({key})
                  WHERE outcome IS NULL GROUP BY {key}, t, {", ".join(inputs)}))
        SELECT steps.*, count(*) AS n, avg(pow({error}, 2)) AS mse FROM steps JOIN data USING ({key}) GROUP BY ALL)"""


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    if not matrix:
        return "1"
    terms = (
        f"{'+-'[i % 2]} {cell} * {_determinant([[*row[:i], *row[i + 1 :]] for row in matrix[1:]])}"
        for i, cell in enumerate(matrix[0])
    )
    return f"({' '.join(terms)})"


def _l2_norm(values: Sequence[str]) -> str:
    return f"sqrt({' + '.join(f'pow({value}, 2)' for value in values)})"
