"""Closed-form ordinary least squares (OLS) with an intercept, solved for all groups at once from their moments.

A model's outputs are all null unless it has a unique solution. This requires more rows than predictors, and no
constant or collinear predictors.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
)

from slopewise.functions.columns import finite_or_null, alias_columns, quoted, unquoted
from slopewise.operators.lookup import join_lookup
from slopewise.operators.matrices import (
    MAX_VARIABLES_AS_COLUMNS,
    MIN_DETERMINANT,
    Arrays,
    MomentArrays,
    solve_per_group,
    summarize_columns,
)
from slopewise.operators.models import LinearModel, recompute_unreliable_mse
from slopewise.operators.moments import Moments, summarize


def fit(
    df: DataFrame, response: str, predictors: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Fit OLS on any number of predictors, per group or globally. Return the keys, n, intercept, weights and mse.

    Small models use column expressions and larger ones use matrix operations, with the same semantics.
    """
    group_cols = [f"_group{index}" for index in range(len(keys))]
    value_cols = [f"_value{index}" for index in range(len(predictors) + 1)]
    df = df.select(*map(quoted, [*keys, *predictors, response])).toDF(
        *group_cols, *value_cols
    )
    if len(value_cols) <= MAX_VARIABLES_AS_COLUMNS:
        fits = solve_with_verified_mse(
            summarize(df, group_cols, Moments(*value_cols)),
            df,
            group_cols,
            Moments(*value_cols),
        )
    else:
        fits = solve_matrices(summarize_columns(df, value_cols, group_cols))
    return fits.select(
        *alias_columns(dict(zip(map(unquoted, keys), group_cols))),
        "n",
        "intercept",
        "weights",
        "mse",
    )


def with_residuals(
    df: DataFrame, response: str, predictors: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``prediction`` and ``residual`` columns from each group's model. Rows with no response still get a prediction."""
    if len(predictors) < MAX_VARIABLES_AS_COLUMNS:
        moments = Moments(*predictors, response)
        fits = solve(
            summarize(df, keys, moments, extra=[count("*").alias("_rows")]), moments
        )
    else:
        fits = fit(df, response, predictors, keys).withColumnRenamed("n", "_rows")
    models = fits.select(
        *map(quoted, keys),
        "_rows",
        *alias_columns({"_intercept": "intercept", "_weights": "weights"}),
    )
    prediction = LinearModel.in_columns(len(predictors), prefix="_").predict(
        *map(quoted, predictors)
    )
    return (
        join_lookup(df, models, keys, row_count="_rows")
        .select(*map(quoted, df.columns), prediction.alias("prediction"))
        .withColumn(
            "residual",
            finite_or_null(col(quoted(response)).cast("double")) - col("prediction"),
        )
    )


def solve_with_verified_mse(
    stats: DataFrame, df: DataFrame, keys: Sequence[str], moments: Moments
) -> DataFrame:
    """Run `solve`, recomputing any numerically unreliable ``mse`` from the source rows."""
    model = LinearModel.in_columns(len(moments.predictors))
    is_overdetermined = moments.n > len(moments.variables)
    fits = solve(stats, moments).withColumn(
        "_checked", when(is_overdetermined, col("mse"))
    )
    verified = recompute_unreliable_mse(fits, df, keys, moments, model, "_checked")
    return verified.withColumn("mse", coalesce("_checked", "mse")).drop("_checked")


def solve(stats: DataFrame, moments: Moments, prefix: str = "") -> DataFrame:
    """Add each row's OLS ``intercept``, ``weights`` array and training ``mse``, with `prefix` prepended to the names.

    Runs Gaussian elimination on the scatter matrix with one projection per predictor, so it is intended for small
    models. After elimination, the response's diagonal entry is the sum of squared errors. The product of the pivots,
    each divided by its original diagonal entry, is the determinant of the predictors' correlation matrix.
    """
    names = moments.variables
    num_predictors = len(moments.predictors)
    matrix = {
        (i, j): moments.scatter(names[i], names[j])
        for j in range(num_predictors + 1)
        for i in range(j + 1)
    }
    solved, determinant = stats, lit(1.0)
    for k in range(num_predictors):
        determinant *= try_divide(matrix[k, k], moments.scatter(names[k], names[k]))
        step_cols = {(i, j): f"_step{k}_{i}_{j}" for i, j in matrix if i > k}
        solved = solved.withColumns(
            {
                name: matrix[i, j]
                - matrix[k, i] * try_divide(matrix[k, j], matrix[k, k])
                for (i, j), name in step_cols.items()
            }
        )
        matrix |= {position: col(name) for position, name in step_cols.items()}
    solved = solved.withColumn(
        "_determined",
        (moments.n > num_predictors) & (finite_or_null(determinant) >= MIN_DETERMINANT),
    )
    is_determined = col("_determined")

    slopes: dict[int, Column] = {}
    for k in reversed(range(num_predictors)):
        rhs = reduce(
            operator.sub,
            (matrix[k, j] * slope for j, slope in slopes.items()),
            matrix[k, num_predictors],
        )
        solved = solved.withColumn(
            f"_slope{k}", when(is_determined, try_divide(rhs, matrix[k, k]))
        )
        slopes[k] = col(f"_slope{k}")
    mean_terms = (slopes[k] * moments.mean(x) for k, x in enumerate(moments.predictors))
    # With no more rows than coefficients the fit is exact, so any residual is floating-point noise.
    sse = when(
        moments.n > num_predictors + 1,
        greatest(matrix[num_predictors, num_predictors], lit(0.0)),
    ).otherwise(0.0)
    model_cols = {
        f"{prefix}intercept": reduce(
            operator.sub, mean_terms, moments.mean(moments.response)
        ),
        f"{prefix}weights": array(*(slopes[k] for k in range(num_predictors))).cast(
            "array<double>"
        ),
        f"{prefix}mse": when(is_determined, try_divide(sse, moments.n)),
    }
    return solved.select(*map(quoted, stats.columns), *alias_columns(model_cols))


def solve_matrices(stats: DataFrame, min_eigenvalue: float | None = None) -> DataFrame:
    """Compute each row's OLS ``intercept``, ``weights`` array and training ``mse`` from matrix moments.

    The determinant shrinks with every added predictor, even a weakly correlated one. For wide vectors, set
    `min_eigenvalue` to detect collinearity from the smallest eigenvalue of the correlation matrix instead.
    """

    def fit_models(moments: MomentArrays) -> Iterator[Arrays]:
        coefficients = solve_coefficients(moments, min_eigenvalue)
        num_coefficients = moments.mean.shape[1]
        mse = moments.mse(coefficients) * (moments.n > num_coefficients)
        yield {
            "intercept": coefficients[:, -1],
            "weights": coefficients[:, :-1],
            "mse": mse,
        }

    return solve_per_group(
        stats, fit_models, "intercept double, weights array<double>, mse double"
    )


def solve_coefficients(
    moments: MomentArrays, min_eigenvalue: float | None = None
) -> np.ndarray:
    """Return the OLS coefficients of each dataset, or NaN where there is no unique solution."""
    if min_eigenvalue is None:
        is_determined = moments.is_determined()
    else:
        smallest_eigenvalues = np.linalg.svdvals(moments.unit_root())[:, -1] ** 2
        is_determined = (moments.n >= moments.mean.shape[1]) & (
            smallest_eigenvalues >= min_eigenvalue
        )
    return np.where(is_determined[:, None], moments.best_coefficients(), np.nan)


def variance_inflation_factors(stats: DataFrame) -> DataFrame:
    """Compute each predictor's variance inflation factor (VIF) from matrix moments, as the array ``inflations``.

    A VIF is 1 / (1 - R squared) of a predictor regressed on the others. The values come from the diagonal of the
    inverse correlation matrix, so no regressions are run. All are null if the model would have no unique solution.
    """

    def compute_vifs(moments: MomentArrays) -> Iterator[Arrays]:
        inverse = np.linalg.pinv(moments.correlations(), hermitian=True)
        vifs = np.maximum(np.diagonal(inverse, axis1=1, axis2=2), 1)
        yield {"inflations": np.where(moments.is_determined()[:, None], vifs, np.nan)}

    return solve_per_group(stats, compute_vifs, "inflations array<double>")
