"""Separate model training and batch scoring jobs for ``point_lines``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, get, isnull, lit, size, when

from slopewise.operators import least_squares
from slopewise.operators.descent import DIVERGED, GradientDescent, fit_descent
from slopewise.operators.matrices import summarize_vectors
from slopewise.operators.models import load_models, predict_with_models, save_model
from slopewise.plans.points import (
    FEATURE_COUNT,
    features_and_label,
    compute_point_moments,
    read_points,
)
from slopewise.registry import job
from slopewise.sources.formats import BAD, GOOD, parse_points
from slopewise.sources.loading import load
from slopewise.sources.tables import read_lines
from slopewise.storage.folders import Folder, checkpoint, output_folder


class TrainingRun(NamedTuple):
    """Hyperparameters for one gradient descent run on unscaled features."""

    step_size: float
    max_steps: int
    with_intercept: bool


TRAINING_RUNS = (
    TrainingRun(1e-8, 100, False),
    TrainingRun(0.1, 100, True),
    TrainingRun(0.1, 600, True),
)
DIVERGENCE_BOUND = 1e9


@job
def point_training_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[TrainingRun] = TRAINING_RUNS,
) -> DataFrame:
    """Train a gradient descent model per run and feature count in the data, and save those that did not diverge.

    Each run specifies a step size, a step limit and whether to fit an intercept. All runs share a single scan. Models
    are saved with their hyperparameters for `point_scoring_run`, under names like ``run2-8`` (run 2, 8 features).
    """
    points = read_points(spark, data_dir, None, numbered=False).withColumn(
        "feature_count", size("features")
    )
    runs = [
        TrainingRun(float(step_size), max_steps, with_intercept)
        for step_size, max_steps, with_intercept in runs
    ]
    methods = [
        GradientDescent(**run._asdict(), divergence_bound=DIVERGENCE_BOUND)
        for run in runs
    ]
    fits = fit_descent(
        summarize_vectors(points, features_and_label(), "feature_count"), *methods
    )
    settings = {
        name: get(lit(list(values)), "method")
        for name, values in zip(TrainingRun._fields, zip(*runs))
    }
    fits = checkpoint(
        fits.withColumns({"run_no": col("method") + 1, **settings}).drop("method")
    )

    not_diverged = col("outcome") != DIVERGED
    model_name = format_string("run%d-%d", "run_no", "feature_count")
    named_models = fits.where(not_diverged).withColumn("model_name", model_name)
    save_model(named_models, output_folder(spark, output_dir, "trained-models"))
    result_columns = (
        when(not_diverged, col(name)).alias(name)
        for name in ("weights", "intercept", "mse")
    )
    return fits.select(
        "run_no", "feature_count", "n", "outcome", "steps_run", *result_columns
    )


@job
def point_models_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
    step_size: float = 0.1,
    max_steps: int = 100,
) -> DataFrame:
    """Fit closed-form and gradient descent models with intercepts in one scan and save both for `point_scoring_run`."""
    stats = checkpoint(compute_point_moments(spark, data_dir, feature_count))
    fits = {
        "exact": least_squares.solve_matrices(stats),
        "descent": fit_descent(stats, GradientDescent(step_size, max_steps)),
    }
    exact, descent = (
        fit.select(lit(name).alias("model_name"), "n", "weights", "intercept", "mse")
        for name, fit in fits.items()
    )
    folder = output_folder(spark, output_dir, "point-models")
    save_model(exact.union(descent), folder)
    return folder.read(exact.schema)


@job
def point_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write predictions from every saved model for each labelled or unlabelled point, and quarantine invalid lines.

    `model_dir` can be the output of any job or fit that saves models. If provided, no training runs; otherwise
    `point_models_save` runs first. Lines whose feature count matches no model are also quarantined.
    """
    if model_dir is None:
        model_dir = output_folder(spark, None, "point-models").path
        point_models_save(spark, data_dir, model_dir)
    parsed = parse_points(read_lines(spark, data_dir, "point_lines"), needs_label=False)
    is_valid = col("status") == GOOD
    points = parsed.withColumn("features", when(is_valid, col("features")))
    scored = predict_with_models(points, load_models(Folder(spark, model_dir))).drop(
        "features"
    )
    scored = scored.withColumn(
        "status", when(is_valid & isnull("model_name"), BAD).otherwise(col("status"))
    )
    predictions = load(scored, output_folder(spark, output_dir, "point-predictions"))
    return predictions.select(
        "model_name", "line_id", "file_name", "label", "prediction"
    )
