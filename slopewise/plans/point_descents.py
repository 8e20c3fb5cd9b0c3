"""Gradient descent jobs for points with `feature_count` features. All jobs return no rows if no points match."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from slopewise.functions.columns import finite_or_null
from slopewise.operators import resampling, stepwise, validation
from slopewise.operators.descent import (
    DIVERGED,
    AdaptiveDescent,
    GradientDescent,
    fit_descent,
    fit_descent_with_lowest_mse,
)
from slopewise.operators.lookup import join_lookup
from slopewise.operators.matrices import summarize_vectors
from slopewise.operators.models import (
    LinearModel,
    load_model,
    mean_squared_error,
    save_model,
)
from slopewise.operators.scaling import Scaling
from slopewise.plans.points import (
    FEATURE_COUNT,
    NUM_FOLDS,
    feature_names,
    features_and_label,
    compute_point_moments,
    read_points,
    weight_columns,
)
from slopewise.registry import job
from slopewise.sources.files import from_records
from slopewise.storage.caching import cached
from slopewise.storage.folders import checkpoint, output_folder

log = logging.getLogger(__name__)

SEARCHED_STEP_SIZES = (1e-10, 1e-8, 0.01, 0.1, 1.0, 2.0)
TUNING_CANDIDATES = [
    AdaptiveDescent(),
    *(
        GradientDescent(size, steps, Scaling.STANDARDIZED, tolerance=0)
        for size in (1.0, 0.3)
        for steps in (200, 20)
    ),
]
TUNING_FOLDS = 4

# Relative and absolute tolerance: an MSE within either one of the minimum is considered optimal.
_OPTIMUM_TOLERANCE = 1e-7


@job
def point_descent_with_intercept(
    spark: SparkSession,
    data_dir: str,
    feature_count: int = FEATURE_COUNT,
    step_size: float = 0.1,
    max_steps: int = 100,
) -> DataFrame:
    """Train a model with an intercept on unscaled features, and report its training MSE."""
    fit = fit_descent(
        compute_point_moments(spark, data_dir, feature_count),
        GradientDescent(step_size, max_steps),
    )
    return fit.select(
        "n", *weight_columns(feature_count), "intercept", "steps_run", "mse"
    )


@job
def point_descent_predictions(
    spark: SparkSession,
    data_dir: str,
    feature_count: int = FEATURE_COUNT,
    step_size: float = 0.1,
    max_steps: int = 100,
) -> DataFrame:
    """Return each point's label and prediction, using the same model as `point_descent_with_intercept`."""
    fit = fit_descent(
        compute_point_moments(spark, data_dir, feature_count),
        GradientDescent(step_size, max_steps),
    )
    points = join_lookup(
        read_points(spark, data_dir, feature_count),
        fit.select("intercept", "weights"),
        [],
    )
    prediction = finite_or_null(
        LinearModel.in_columns(feature_count).predict_vector("features")
    )
    return points.select("line_id", "label", prediction.alias("prediction"))


@job
def point_descent_save_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
    step_size: float = 1e-8,
    max_steps: int = 100,
) -> DataFrame:
    """Train a model without an intercept, save and reload it, and report both MSEs to show that they match."""
    folder = output_folder(spark, output_dir, "descent-model")
    method = GradientDescent(step_size, max_steps, with_intercept=False)
    weights = weight_columns(feature_count)
    with cached(
        read_points(spark, data_dir, feature_count, numbered=False).select(
            "label", "features"
        )
    ) as points:
        fit = fit_descent(summarize_vectors(points, features_and_label()), method)
        fit_rows = fit.collect()
        fit = from_records(spark, fit_rows, fit.schema)
        save_model(fit, folder)
        if (loaded := load_model(folder)) is None:
            return fit.select(
                "n", *weights, "steps_run", "mse", col("mse").alias("loaded_mse")
            )
        mse, loaded_mse = points.agg(
            mean_squared_error(
                "label", LinearModel.from_row(fit_rows[0]).predict_vector("features")
            ),
            mean_squared_error("label", loaded.predict_vector("features")),
        ).first()
    metrics = {
        "mse": lit(mse).cast("double"),
        "loaded_mse": lit(loaded_mse).cast("double"),
    }
    return fit.withColumns({"weights": array(*loaded.weights), **metrics}).select(
        "n", *weights, "steps_run", *metrics
    )


@job
def point_descent_rescaled(
    spark: SparkSession,
    data_dir: str,
    feature_count: int = FEATURE_COUNT,
    step_size: float = 1.0,
    max_steps: int = 200,
) -> DataFrame:
    """Run gradient descent on standardized features, and return each coefficient in both scaled and raw units."""
    method = GradientDescent(step_size, max_steps, Scaling.STANDARDIZED, tolerance=0)
    fit = fit_descent(compute_point_moments(spark, data_dir, feature_count), method)
    terms = arrays_zip(
        lit([*feature_names(feature_count), "intercept"]),
        concat("weights", array("intercept")),
        concat("raw_weights", array("raw_intercept")),
    )
    return fit.select(inline(terms).alias("term", "scaled_value", "raw_value"))


@job
def point_step_size_search(
    spark: SparkSession,
    data_dir: str,
    feature_count: int = FEATURE_COUNT,
    step_sizes: Sequence[float] = SEARCHED_STEP_SIZES,
    max_steps: int = 600,
) -> DataFrame:
    """Evaluate several step sizes on unscaled features to find which ones stall, converge or diverge."""
    methods = [
        GradientDescent(float(size), max_steps, divergence_bound=1e9)
        for size in step_sizes
    ]
    return fit_descent(
        compute_point_moments(spark, data_dir, feature_count), *methods
    ).select(
        get(lit([method.step_size for method in methods]), "method").alias("step_size"),
        "outcome",
        "steps_run",
        when(col("outcome") != DIVERGED, col("mse")).alias("mse"),
    )


@job
def point_descent_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
    step_size: float = 0.1,
    max_steps: int = 600,
) -> DataFrame:
    """Write the model and MSE for every step, without early stopping. A restart resumes from the last saved step."""
    folder = output_folder(spark, output_dir, "loss-curve")
    stats = compute_point_moments(spark, data_dir, feature_count)
    curve = stepwise.loss_curve(
        stats, GradientDescent(step_size, max_steps), folder, steps_per_save=200
    )
    return curve.select("step_no", *weight_columns(feature_count), "intercept", "mse")


@job
def point_descent_to_optimum(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Run gradient descent to the least-squares optimum, and log a warning if the minimum MSE is not reached."""
    fit = checkpoint(
        fit_descent_with_lowest_mse(
            compute_point_moments(spark, data_dir, feature_count), AdaptiveDescent()
        )
    )
    if (row := fit.first()) and not _is_at_optimum(row.mse, row.lowest_mse):
        log.warning(
            "After %d steps the error is %s, but %s is possible",
            row.steps_run,
            row.mse,
            row.lowest_mse,
        )
    intercept = col("raw_intercept").alias("intercept")
    return fit.select(
        "n",
        *weight_columns(feature_count, "raw_weights"),
        intercept,
        "steps_run",
        "mse",
    )


@job
def point_minibatch_descent(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    feature_count: int = FEATURE_COUNT,
    steps: int = 200,
) -> DataFrame:
    """Train with mini-batch SGD on a new 10% random sample at each step, and evaluate on all points."""
    points = read_points(spark, data_dir, feature_count, numbered=False)
    fit = resampling.minibatch_descent(
        points, features_and_label(), fraction=0.1, steps=steps, seed=seed
    )
    return fit.select(
        "n", *weight_columns(feature_count), "intercept", "steps_run", "mse"
    )


@job
def point_tuned_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Tune gradient descent on 80% of the points, save the model, and reload it to score the 20% holdout set.

    The holdout set is fold 0 of `point_cross_validation`. Hyperparameters are selected by a separate cross-validation
    on the training set, so holdout labels do not leak into the model.
    """
    points = read_points(spark, data_dir, feature_count)
    is_holdout = pmod("line_id", NUM_FOLDS) == 0
    training = points.where(~is_holdout).withColumn(
        "fold", pmod(xxhash64("line_id"), TUNING_FOLDS)
    )
    folder = output_folder(spark, output_dir, "tuned-model")
    save_model(
        validation.tune_descent(
            training, features_and_label(), "fold", TUNING_FOLDS, TUNING_CANDIDATES
        ),
        folder,
    )

    model = load_model(folder)
    if model is None:
        return points.limit(0).select(
            "line_id", "label", lit(None).cast("double").alias("prediction")
        )
    prediction = coalesce(
        finite_or_null(model.predict_vector("features")), model.intercept
    )
    return points.where(is_holdout).select(
        "line_id", "label", prediction.alias("prediction")
    )


def _is_at_optimum(mse: float | None, lowest_mse: float | None) -> bool:
    return None not in (
        mse,
        lowest_mse,
    ) and mse - lowest_mse <= _OPTIMUM_TOLERANCE * max(lowest_mse, 1)
