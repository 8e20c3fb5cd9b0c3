"""Classical standard errors and t-tests for the coefficients of least-squares models."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    inline,
    isnotnull,
    lit,
    pandas_udf,
    sqrt,
    try_divide,
    when,
)

from slopewise.operators.matrices import (
    Arrays,
    MomentArrays,
    solve_per_group,
    to_matrix_moments,
)
from slopewise.operators.moments import Moments

# Beyond this many degrees of freedom, changes in the t-distribution are smaller than the numerical error.
_MAX_DEGREES_OF_FREEDOM = 1e7
_CONTINUED_FRACTION_TERMS = 200


def coefficient_tests(
    fits: DataFrame, moments: Moments, keys: list[str], mse_tolerance: float = 1e-6
) -> DataFrame:
    """Run a t-test per coefficient, returning the keys, term, n, estimate, standard_error, t_value and p_value.

    `fits` holds the moments and the output of `least_squares.solve`. P-values are two-sided. Fits with no unique
    solution or no residual degrees of freedom are excluded. A fit with an MSE below `mse_tolerance` is treated as
    exact: its standard errors are 0 and its test statistics are null.
    """
    terms = [*moments.predictors, "intercept"]
    testable = fits.where(isnotnull("mse") & (moments.n > len(terms)))
    stats = to_matrix_moments(
        testable.select(*keys, "intercept", "weights", "mse", *moments.names), moments
    )
    stats = solve_per_group(
        stats, lambda arrays: [_variance_factors(arrays)], "factors array<double>"
    )

    per_term = arrays_zip(
        lit(terms), array_append("weights", col("intercept")), "factors"
    )
    residual_dof = col("n") - len(terms)
    residual_variance = when(
        col("mse") >= mse_tolerance, col("mse") * col("n") / residual_dof
    ).otherwise(0.0)
    tests = (
        stats.select("*", inline(per_term).alias("term", "estimate", "factor"))
        .withColumn("standard_error", sqrt(residual_variance * col("factor")))
        .withColumn("t_value", try_divide("estimate", "standard_error"))
    )
    p_value = pandas_udf(_p_values, "double")("t_value", residual_dof).alias("p_value")
    return tests.select(
        *keys, "term", "n", "estimate", "standard_error", "t_value", p_value
    )


def two_sided_p(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Compute two-sided Student's t p-values using a continued fraction for the incomplete beta function."""
    freedom = np.minimum(freedom, _MAX_DEGREES_OF_FREEDOM)
    x = freedom / (freedom + t**2)
    complement = t**2 / (freedom + t**2)
    # The continued fraction converges quickly only below this threshold. Above it, evaluate the complement instead.
    use_complement = x > (freedom + 2) / (freedom + 5)
    a = np.where(use_complement, 0.5, freedom / 2)
    b = np.where(use_complement, freedom / 2, 0.5)
    x, complement = np.where(use_complement, complement, x), np.where(
        use_complement, x, complement
    )

    fraction = np.ones_like(x)
    for m in range(_CONTINUED_FRACTION_TERMS, -1, -1):
        fraction = (
            1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
        )
        if m:
            fraction = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / fraction
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    tail = (
        x**a
        * complement**b
        * np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b))
        / a
        / fraction
    )
    return np.where(use_complement, 1 - tail, tail)


def _p_values(t: pd.Series, freedom: pd.Series) -> pd.Series:
    return pd.Series(two_sided_p(t.to_numpy(float), freedom.to_numpy(float)))


def _variance_factors(moments: MomentArrays) -> Arrays:
    """Return the factors that scale the residual variance to the variance of each weight and of the intercept."""
    inv_corr = np.linalg.inv(moments.correlations())
    scaled_means = moments.mean[:, :-1] / moments.lengths()
    intercept_factor = 1 / moments.n + np.einsum(
        "gi,gij,gj->g", scaled_means, inv_corr, scaled_means
    )
    return {
        "factors": np.column_stack(
            [
                np.diagonal(inv_corr, axis1=1, axis2=2) / moments.squares(),
                intercept_factor,
            ]
        )
    }
