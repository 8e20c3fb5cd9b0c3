"""Gradient descent on the mean squared error (MSE), vectorized across groups.

The moments are sufficient statistics for the gradient, so the data is scanned once regardless of the number of
iterations. The updates are identical to those of full-batch gradient descent.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from slopewise.functions.columns import quoted, unquoted
from slopewise.operators.matrices import (
    MAX_VARIABLES_AS_COLUMNS,
    ROUNDING_SPREAD,
    Arrays,
    MomentArrays,
    solve_per_group,
    summarize_columns,
    to_matrix_moments,
)
from slopewise.operators.models import LinearModel, recompute_unreliable_mse
from slopewise.operators.moments import Moments, summarize
from slopewise.operators.scaling import Scaling

SETTLED = "settled"
DIVERGED = "diverged"
LIMIT = "limit"

FIT_SCHEMA = (
    "intercept double, weights array<double>, offsets array<double>, scales array<double>, "
    "raw_intercept double, raw_weights array<double>, steps_run int, outcome string, mse double"
)


class DescentResult(NamedTuple):
    """Final optimizer state for each dataset. Coefficients apply to the scaled predictors, (x - offset) / scale."""

    coefficients: np.ndarray
    offsets: np.ndarray
    scales: np.ndarray
    steps_run: np.ndarray
    outcome: np.ndarray

    def mse(self, moments: MomentArrays) -> np.ndarray:
        """Return the MSE of each model on the corresponding unscaled dataset."""
        return moments.scaled(self.offsets, self.scales).mse(self.coefficients)

    def columns(self, moments: MomentArrays) -> Arrays:
        """Return the `FIT_SCHEMA` column values, with the MSE evaluated on the given datasets."""
        weights = self.coefficients[:, :-1]
        intercept = self.coefficients[:, -1]
        raw_weights = weights / self.scales
        return {
            "intercept": intercept,
            "weights": weights,
            "offsets": self.offsets,
            "scales": self.scales,
            "raw_intercept": intercept - (raw_weights * self.offsets).sum(axis=1),
            "raw_weights": raw_weights,
            "steps_run": self.steps_run,
            "outcome": self.outcome,
            "mse": self.mse(moments),
        }


@dataclass(frozen=True)
class GradientDescent:
    """Gradient descent with learning rate decay, following MLlib's ``LinearRegressionWithSGD``.

    Weights are initialized to 0 and the intercept to 1. Step t subtracts ``step_size / sqrt(t)`` times the gradient.
    A run diverges when a coefficient's magnitude exceeds `divergence_bound`. From step 2 on, it converges when the
    norm of the update is below ``tolerance * max(norm(coefficients), 1)``.
    """

    step_size: float
    max_steps: int = 100
    scaling: Scaling = Scaling.RAW
    tolerance: float = 0.001
    divergence_bound: float = np.inf
    with_intercept: bool = True

    def start(self, num_coefficients: int) -> np.ndarray:
        """Return the initial coefficients."""
        return np.append(np.zeros(num_coefficients - 1), float(self.with_intercept))

    def rate(self, step: int | np.ndarray) -> float | np.ndarray:
        """Return the learning rate for a 1-based step number."""
        return self.step_size / np.sqrt(step)

    def stand_in_rows(self, moments: MomentArrays) -> tuple[np.ndarray, np.ndarray]:
        """Return `MomentArrays.stand_in_rows`, with the intercept column zeroed if the model has no intercept."""
        inputs, responses = moments.stand_in_rows()
        inputs[..., -1] *= self.with_intercept
        return inputs, responses

    def gradient_terms(self, moments: MomentArrays) -> tuple[np.ndarray, np.ndarray]:
        """Return H and t such that ``H @ coefficients - t`` is the gradient: the mean of (prediction - response) * (x, 1)."""
        inputs, responses = self.stand_in_rows(moments)
        return inputs.mT @ inputs, np.einsum("gri,gr->gi", inputs, responses)

    def run(self, moments: MomentArrays) -> DescentResult:
        """Run gradient descent on all datasets at once, stopping each one independently."""
        offsets, scales = _offsets_and_scales(moments, self.scaling)
        inputs, responses = self.stand_in_rows(moments.scaled(offsets, scales))
        num_datasets, num_coefficients = moments.mean.shape
        # Move the datasets to the last axis so that NumPy operates on long contiguous rows.
        inputs, responses = np.moveaxis(inputs, 0, -1).copy(), responses.T.copy()
        coefficients = np.repeat(
            self.start(num_coefficients)[:, None], num_datasets, axis=1
        )
        final_coefficients, active_ids = coefficients.copy(), np.arange(num_datasets)
        steps_run = np.full(num_datasets, self.max_steps)
        outcome = np.full(num_datasets, LIMIT, dtype=object)

        for step in range(1, self.max_steps + 1):
            errors = np.einsum("rig,ig->rg", inputs, coefficients) - responses
            update = self.rate(step) * np.einsum("rig,rg->ig", inputs, errors)
            coefficients -= update
            diverged = (np.abs(coefficients) > self.divergence_bound).any(axis=0)
            converged = _column_norms(update) < self.tolerance * np.maximum(
                _column_norms(coefficients), 1
            )
            stopped = diverged | converged if step > 1 else diverged
            if stopped.any():
                stopped_ids = active_ids[stopped]
                final_coefficients[:, stopped_ids], steps_run[stopped_ids] = (
                    coefficients[:, stopped],
                    step,
                )
                outcome[stopped_ids] = np.where(diverged[stopped], DIVERGED, SETTLED)
                inputs, responses, coefficients, active_ids = (
                    array.compress(~stopped, axis=-1)
                    for array in (inputs, responses, coefficients, active_ids)
                )
            if not active_ids.size:
                break
        final_coefficients[:, active_ids] = coefficients
        outcome[~np.isfinite(final_coefficients).all(axis=0)] = DIVERGED
        return DescentResult(final_coefficients.T, offsets, scales, steps_run, outcome)


@dataclass(frozen=True)
class AdaptiveDescent:
    """Conjugate gradient solver that iterates until the gradient vanishes, reaching the least-squares error.

    Predictors are standardized. Each step runs an exact line search along a direction conjugate to the previous
    ones, which preserves earlier progress (Hestenes and Stiefel, 1952). It converges in tens of steps even on
    ill-conditioned problems with nearly collinear predictors.
    """

    max_steps: int = 600
    tolerance: float = 1e-13

    def run(self, moments: MomentArrays) -> DescentResult:
        """Run the solver on all datasets at once, starting from a model that predicts the mean response."""
        offsets, scales = _offsets_and_scales(moments, Scaling.STANDARDIZED)
        scaled = moments.scaled(offsets, scales)
        root = scaled.root / np.sqrt(np.maximum(moments.n, 1))[:, None, None]
        inputs, residuals = root[..., :-1], root[..., -1]
        neg_grad = np.einsum("gri,gr->gi", inputs, residuals)
        sq_tolerance = self.tolerance**2 * _rowwise_dot(residuals, residuals)
        min_curvature = moments.least_spread() ** 2
        weights = np.zeros_like(neg_grad)
        direction = neg_grad
        sq_grad_norm = _rowwise_dot(neg_grad, neg_grad)
        steps_run = np.zeros(len(weights), dtype=int)
        active = np.ones(len(weights), dtype=bool)

        while active.any() and steps_run.max() < self.max_steps:
            steps_run += active
            prediction_delta = np.einsum("gri,gi->gr", inputs, direction)
            active &= _rowwise_dot(
                prediction_delta, prediction_delta
            ) > min_curvature * _rowwise_dot(direction, direction)
            step_size = np.where(
                active,
                sq_grad_norm / _rowwise_dot(prediction_delta, prediction_delta),
                0,
            )[:, None]
            weights = weights + step_size * direction
            residuals = residuals - step_size * prediction_delta
            neg_grad = np.einsum("gri,gr->gi", inputs, residuals)
            prev_sq_grad_norm = sq_grad_norm
            sq_grad_norm = _rowwise_dot(neg_grad, neg_grad)
            active &= sq_grad_norm > sq_tolerance
            direction = (
                neg_grad
                + np.where(active, sq_grad_norm / prev_sq_grad_norm, 0)[:, None]
                * direction
            )
        return DescentResult(
            scaled.through_means(weights),
            offsets,
            scales,
            steps_run,
            np.where(active, LIMIT, SETTLED),
        )


DescentMethod = GradientDescent | AdaptiveDescent


def fit(
    df: DataFrame,
    response: str,
    predictors: Sequence[str],
    method: DescentMethod,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fit a linear model by gradient descent, per group or globally. Return the keys, n and the `FIT_SCHEMA` columns."""
    group_cols = {f"_group{index}": unquoted(key) for index, key in enumerate(keys)}
    value_cols = [f"_value{index}" for index in range(len(predictors) + 1)]
    df = df.select(*map(quoted, [*keys, *predictors, response])).toDF(
        *group_cols, *value_cols
    )
    if len(value_cols) <= MAX_VARIABLES_AS_COLUMNS:
        moments = Moments(*value_cols)
        fits = fit_descent_with_verified_mse(
            summarize(df, list(group_cols), moments),
            df,
            list(group_cols),
            moments,
            method,
        )
    else:
        fits = fit_descent(summarize_columns(df, value_cols, list(group_cols)), method)
    return fits.drop("method").withColumnsRenamed(group_cols)


def fit_descent(stats: DataFrame, *methods: DescentMethod) -> DataFrame:
    """Fit each non-empty group's matrix moments with each method, adding the ``method`` index and `FIT_SCHEMA` columns.

    ``intercept`` and ``weights`` apply to the scaled predictors, and ``raw_*`` to the original ones. ``outcome`` is
    ``settled`` (converged), ``diverged`` or ``limit`` (reached `max_steps`). Values that overflow become null.
    """

    def run_methods(moments: MomentArrays) -> Iterator[Arrays]:
        for index, method in enumerate(methods):
            yield {
                "method": np.full(len(moments.n), index),
                **method.run(moments).columns(moments),
            }

    return solve_per_group(
        stats.where("n > 0"), run_methods, f"method int, {FIT_SCHEMA}"
    )


def fit_descent_with_verified_mse(
    stats: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    moments: Moments,
    *methods: DescentMethod,
) -> DataFrame:
    """Run `fit_descent` on moment columns, recomputing any numerically unreliable ``mse`` from the source rows."""
    fits = fit_descent(
        to_matrix_moments(
            stats.withColumn("_moments", struct(*moments.names)), moments
        ),
        *methods,
    )
    model = LinearModel.in_columns(len(moments.predictors), prefix="raw_")
    verified = recompute_unreliable_mse(
        fits.drop("n").select("*", "_moments.*").drop("_moments"),
        df,
        keys,
        moments,
        model,
    )
    return verified.select(*map(quoted, fits.drop("_moments").columns))


def fit_descent_with_lowest_mse(stats: DataFrame, method: DescentMethod) -> DataFrame:
    """Return one method's `FIT_SCHEMA` columns and the ``lowest_mse`` achievable by any linear model on each group.

    ``lowest_mse`` also uses directions whose variance is too low for gradient descent, so it reveals if one was missed.
    """

    def run_with_baseline(moments: MomentArrays) -> Iterator[Arrays]:
        lowest_mse = moments.mse(moments.best_coefficients(ROUNDING_SPREAD))
        yield {**method.run(moments).columns(moments), "lowest_mse": lowest_mse}

    return solve_per_group(
        stats.where("n > 0"), run_with_baseline, f"{FIT_SCHEMA}, lowest_mse double"
    )


def _offsets_and_scales(
    moments: MomentArrays, scaling: Scaling
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's offset and scale. A zero scale is replaced with 1, leaving that predictor all zeros."""
    n, mean = moments.n[:, None], moments.mean[:, :-1]
    scales = np.ones_like(mean)
    if scaling == Scaling.STANDARDIZED:
        scales = np.sqrt(moments.squares() / np.maximum(n - 1, 1))
    elif scaling == Scaling.UNIT:
        scales = np.sqrt(moments.squares() + n * mean**2)
    return mean if scaling.subtracts_mean else np.zeros_like(mean), np.where(
        scales > 0, scales, 1
    )


def _column_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ig,ig->g", matrix, matrix))


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("gi,gi->g", a, b)
