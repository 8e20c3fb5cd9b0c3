"""Cross-validation and tuning. Per-fold moments are computed in one pass and pooled to form each training set.

`vector_col` holds a row's predictors followed by its response, and `fold_col` holds its 0-based fold index.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from slopewise.functions.columns import ColumnOrName
from slopewise.operators.descent import FIT_SCHEMA, DescentMethod
from slopewise.operators.least_squares import solve_coefficients
from slopewise.operators.matrices import (
    Arrays,
    MomentArrays,
    solve_across_parts,
    summarize_vectors,
)

# A later candidate must reduce validation error by this fraction to beat an earlier one; smaller gains are noise.
_MIN_IMPROVEMENT = 0.01


def cross_validate(
    df: DataFrame, vector_col: ColumnOrName, fold_col: str, num_folds: int
) -> DataFrame:
    """Run k-fold cross-validation of a least-squares model and return each fold's training and test error.

    The result has columns fold, train_n, test_n, train_mse and test_mse, with one row per fold, including empty folds.
    """

    def evaluate_folds(test_moments: MomentArrays) -> Arrays:
        train_moments = test_moments.pooled(~np.eye(num_folds, dtype=bool))
        coefficients = solve_coefficients(train_moments)
        return {
            "fold": np.arange(num_folds),
            "train_n": train_moments.n,
            "test_n": test_moments.n,
            "train_mse": train_moments.mse(coefficients),
            "test_mse": np.where(
                test_moments.n > 0, test_moments.mse(coefficients), np.nan
            ),
        }

    schema = (
        "fold int, train_n bigint, test_n bigint, train_mse double, test_mse double"
    )
    metrics_df = solve_across_parts(
        summarize_vectors(df, vector_col, fold_col),
        fold_col,
        num_folds,
        evaluate_folds,
        schema,
    )
    all_folds_df = df.sparkSession.range(num_folds, numPartitions=1).select(
        col("id").cast("int").alias("fold")
    )
    return all_folds_df.join(broadcast(metrics_df), "fold", "left").fillna(
        0, ["train_n", "test_n"]
    )


def tune_descent(
    df: DataFrame,
    vector_col: ColumnOrName,
    fold_col: str,
    num_folds: int,
    candidates: Sequence[DescentMethod],
) -> DataFrame:
    """Select a descent method by cross-validation and refit it on all rows. List `candidates` in order of preference.

    Returns one row, or none for empty input, with the `FIT_SCHEMA` columns, the index of the ``chosen`` candidate, and
    the ``validation_errors`` of all candidates (null for any that overflowed).
    """

    def select_and_refit(test_moments: MomentArrays) -> Arrays:
        train_moments = test_moments.pooled(~np.eye(num_folds, dtype=bool))
        full_moments = test_moments.pooled()
        errors = np.array(
            [
                np.average(
                    method.run(train_moments).mse(test_moments), weights=test_moments.n
                )
                for method in candidates
            ]
        )
        errors = np.where(np.isfinite(errors), errors, np.inf)
        chosen_index = np.argmax(errors * (1 - _MIN_IMPROVEMENT) <= errors.min())
        fit = candidates[chosen_index].run(full_moments).columns(full_moments)
        return {
            **fit,
            "chosen": np.array([chosen_index]),
            "validation_errors": errors[None],
        }

    schema = f"{FIT_SCHEMA}, chosen int, validation_errors array<double>"
    return solve_across_parts(
        summarize_vectors(df, vector_col, fold_col),
        fold_col,
        num_folds,
        select_and_refit,
        schema,
    )
