"""Model fitting on random samples: a single sample, bootstrap resamples, and SGD mini-batches.

Resamples are never materialized. Each task draws a frequency weight for every row in every resample and aggregates
the moments of all resamples at once, so any number of resamples takes a single scan.

`vector_col` holds a row's predictors followed by its response. A retried task draws the same weights, provided its
input order is deterministic, as it is for file sources.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    percentile,
    rand,
    stddev_samp,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.functions.columns import ColumnOrName, as_column, quoted
from slopewise.operators.matrices import (
    MATRIX_SCHEMA,
    Arrays,
    MomentArrays,
    as_matrix,
    merge_moments,
    solve_across_parts,
    summarize_vectors,
    to_record_batch,
)
from slopewise.storage.folders import checkpoint

WeightSampler = Callable[[np.random.Generator, tuple[int, int]], np.ndarray]

# Treat x as constant in a resample, up to rounding error, if its scatter is below this fraction of the full dataset's.
_ROUNDING_TOLERANCE = 1e-13
_MAX_PRODUCTS_AT_ONCE = 1 << 20


def bootstrap_slope(
    df: DataFrame, x_col: str, y_col: str, resamples: int, seed: int
) -> DataFrame:
    """Compute the least-squares slope of y on x with its bootstrap standard_error and 95% interval (low, high).

    Return one row that also includes n, or no rows if x is constant. The Poisson bootstrap weights rows by Poisson(1),
    which approximates sampling n rows with replacement. Resamples with a constant x have no slope and are excluded.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    inverse_cdf = np.searchsorted(
        poisson_cdf * 2**16, np.arange(0.5, 2**16)
    ).astype(np.uint8)

    def sample_poisson(rng: np.random.Generator, shape: tuple[int, int]) -> np.ndarray:
        return inverse_cdf.take(rng.integers(2**16, size=shape, dtype=np.uint16))

    def fit_slopes(moments: MomentArrays) -> Arrays:
        sxx = moments.squares()[:, 0]
        slopes = np.where(
            sxx > _ROUNDING_TOLERANCE * sxx[0], moments.scatter[:, 0, 1] / sxx, np.nan
        )
        return {
            "is_exact": np.arange(resamples + 1) == 0,
            "n": moments.n,
            "slope": slopes,
        }

    vector_col = array(quoted(x_col), quoted(y_col)).cast("array<double>")
    stats = _resample_moments(df, vector_col, resamples, sample_poisson, seed)
    fits = solve_across_parts(
        stats,
        "resample",
        resamples + 1,
        fit_slopes,
        "is_exact boolean, n bigint, slope double",
    )
    is_exact = col("is_exact")
    resampled_slope = when(~is_exact, col("slope"))
    summary = fits.agg(
        F.max(when(is_exact, col("n"))).alias("n"),
        F.max(when(is_exact, col("slope"))).alias("slope"),
        stddev_samp(resampled_slope).alias("standard_error"),
        percentile(resampled_slope, 0.025).alias("low"),
        percentile(resampled_slope, 0.975).alias("high"),
    )
    return summary.where(isnotnull("slope"))


def fit_on_sample(
    df: DataFrame, vector_col: ColumnOrName, fraction: float, min_rows: int, seed: int
) -> DataFrame:
    """Fit a least-squares model on a random sample and evaluate it on all rows.

    Rows are sampled with probability max(`fraction`, `min_rows` / n). The input is rescanned only if it is small enough
    for `min_rows` to apply. Return n, sample_size, intercept, weights and mse, or no rows for empty input.
    """

    def summarize_splits(probability: float) -> DataFrame:
        return summarize_vectors(
            df.withColumn("_part", (rand(seed) >= probability).cast("int")),
            vector_col,
            "_part",
        )

    def fit_and_score(splits: MomentArrays) -> Arrays:
        return {
            "sample_size": splits.n[:1],
            **_score_coefficients(splits[:1].best_coefficients(), splits.pooled()),
        }

    stats = checkpoint(summarize_splits(fraction))
    n = stats.agg(F.sum("n")).first()[0]
    if n and fraction * n < min_rows:
        stats = summarize_splits(min_rows / n)
    schema = "n bigint, sample_size bigint, intercept double, weights array<double>, mse double"
    return solve_across_parts(stats, "_part", 2, fit_and_score, schema)


def minibatch_descent(
    df: DataFrame, vector_col: ColumnOrName, fraction: float, steps: int, seed: int
) -> DataFrame:
    """Fit a model by mini-batch stochastic gradient descent, sampling a new fraction of the rows at each step.

    Return one row with n, the intercept and weights in raw units, steps_run, and the mse on all rows, or no rows for
    empty input. The variables are centered and the predictors whitened first, and learning rates are capped by the
    batch curvatures. The final model averages the second half of the iterates (tail averaging) to reduce
    mini-batch noise.
    """

    def run_sgd(moments: MomentArrays) -> Arrays:
        full_moments, batches = moments[:1], moments[1:]
        whitening = _whitening_matrix(full_moments)
        whitened = MomentArrays(
            batches.n,
            (batches.mean - full_moments.mean) @ whitening,
            batches.root @ whitening,
        )
        inputs, responses = whitened.stand_in_rows()
        has_rows = batches.n > 0
        curvatures = np.where(
            has_rows, np.linalg.norm(np.nan_to_num(inputs), 2, axis=(1, 2)) ** 2, 1
        )
        learning_rates = has_rows / np.maximum(curvatures, 2 * np.median(curvatures))

        iterates = np.zeros((steps + 1, inputs.shape[2]))
        for i in range(steps):
            iterates[i + 1] = (
                iterates[i]
                - learning_rates[i]
                * (inputs[i] @ iterates[i] - responses[i])
                @ inputs[i]
            )
        tail_average = iterates[steps // 2 + 1 :].mean(axis=0)
        coefficients = full_moments.through_means((whitening @ tail_average)[None, :-1])
        coefficients[:, -1] += tail_average[-1]
        return {
            "steps_run": np.array([steps]),
            **_score_coefficients(coefficients, full_moments),
        }

    stats = _resample_moments(
        df, vector_col, steps, lambda rng, shape: rng.random(shape) < fraction, seed
    )
    schema = (
        "n bigint, intercept double, weights array<double>, steps_run int, mse double"
    )
    return solve_across_parts(stats, "resample", steps + 1, run_sgd, schema)


def _resample_moments(
    df: DataFrame,
    vector_col: ColumnOrName,
    count: int,
    sampler: WeightSampler,
    seed: int,
) -> DataFrame:
    """Compute matrix moments for all finite rows (``resample`` 0) and for resamples 1 through `count`."""
    schema = StructType.fromDDL(f"resample int, {MATRIX_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        buffer = []
        for vectors in _finite_blocks(batches):
            block_moments = MomentArrays.of_runs(vectors, np.array([len(vectors)]))
            resampled_moments = _weighted_moments(
                vectors, sampler(rng, (count, len(vectors))).astype(float)
            )
            for resample_ids, moments in (
                (np.arange(1), block_moments),
                (np.arange(1, count + 1), resampled_moments),
            ):
                buffer.append(
                    to_record_batch(
                        {"resample": resample_ids, **moments.columns()}, arrow_schema
                    )
                )
            partials = pa.concat_batches(buffer).sort_by("resample")
            merged = MomentArrays.from_arrow(partials).merged_runs(
                np.bincount(partials["resample"])
            )
            buffer = [
                to_record_batch(
                    {"resample": np.arange(count + 1), **merged.columns()}, arrow_schema
                )
            ]
        yield from buffer

    return merge_moments(
        df.select(as_column(vector_col).alias("vector")).mapInArrow(
            reduce_partition, schema
        ),
        "resample",
    )


def _finite_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        rows = as_matrix(batch["vector"])
        rows, block_size = (
            rows[np.isfinite(rows).all(axis=1)],
            _MAX_PRODUCTS_AT_ONCE // rows.shape[1] ** 2 + 1,
        )
        yield from (
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        )


def _weighted_moments(rows: np.ndarray, weights: np.ndarray) -> MomentArrays:
    """Compute moments for each row of `weights`, summing products in an orthonormal basis to preserve precision."""
    q, r = np.linalg.qr(rows - rows[0])
    n, dim = weights.sum(axis=1), q.shape[1]
    means = weights @ q / np.maximum(n, 1)[:, None]
    products = weights @ (q[:, None] * q[..., None]).reshape(len(rows), -1)
    scatter = (
        products.reshape(-1, dim, dim)
        - n[:, None, None] * means[:, None] * means[..., None]
    )
    root = MomentArrays.from_scatter(n, means, scatter).root
    return MomentArrays(n.astype(np.int64), rows[0] + means @ r, root @ r)


def _whitening_matrix(moments: MomentArrays) -> np.ndarray:
    """Return the matrix that whitens one dataset's centered predictors and leaves its response unchanged."""
    _, singular_values, vt = np.linalg.svd(moments.unit_root()[0], full_matrices=False)
    above_tolerance = singular_values > moments.least_spread()
    scaled_components = (
        vt[above_tolerance].T * np.sqrt(moments.n) / singular_values[above_tolerance]
    )
    whitening = np.pad(
        (moments.squares().T > 0) * scaled_components / moments.lengths().T, (0, 1)
    )
    whitening[-1, -1] = 1
    return whitening


def _score_coefficients(coefficients: np.ndarray, full_moments: MomentArrays) -> Arrays:
    return {
        "n": full_moments.n,
        "intercept": coefficients[:, -1],
        "weights": coefficients[:, :-1],
        "mse": full_moments.mse(coefficients),
    }
