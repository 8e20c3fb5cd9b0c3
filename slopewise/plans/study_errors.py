"""Jobs that evaluate per-study models on ``observations``: residuals, outliers and holdout errors."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    when,
)

from slopewise.functions.columns import stack_rows, array_to_columns, is_finite
from slopewise.operators import least_squares
from slopewise.operators.lookup import join_lookup
from slopewise.operators.models import (
    LinearModel,
    mean_squared_error,
    recompute_unreliable_mse,
)
from slopewise.operators.moments import Moments, summarize
from slopewise.operators.selection import top_distinct
from slopewise.plans.observations import observed_before, read_observations
from slopewise.plans.study_fits import TRAINING_CUTOFF
from slopewise.registry import job
from slopewise.storage.folders import output_folder


class CandidateLine(NamedTuple):
    """A manually specified linear model that predicts y from x1."""

    candidate: str
    intercept: float
    slope: float


CANDIDATE_LINES = (
    CandidateLine("flat", 60.0, 0.0),
    CandidateLine("identity", 0.0, 1.0),
    CandidateLine("gentle", 30.0, 0.75),
    CandidateLine("steep", -20.0, 2.0),
)
PERCENTS = [1, 5, 25, 50, 75, 95, 99]
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Prevents floating-point error from producing false outliers when a study's model fits exactly.
MIN_OUTLIER_RESIDUAL = 0.001


@job
def study_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's prediction and residual from its study's regression of y on x1 and x2.

    Rows with a missing y still get a prediction.
    """
    scored = least_squares.with_residuals(
        read_observations(spark, data_dir), "y", ["x1", "x2"], ["study_id"]
    )
    return scored.select("obs_id", "study_id", "prediction", "residual")


@job
def study_largest_residuals(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the distinct observations with the largest absolute residuals from their study's fit of y on x1."""
    residuals = _compute_line_residuals(spark, data_dir).select(
        "obs_id", "study_id", "y", "residual"
    )
    return top_distinct(residuals, [F.abs("residual").desc(), "obs_id"], count)


@job
def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the residuals from per-study fits of y on x1, to assess spread and tails."""
    quantiles = percentile_approx(
        "residual", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    summary = _compute_line_residuals(spark, data_dir).agg(
        F.count("*").alias("n"), quantiles.alias("quantiles")
    )
    return summary.select(
        "n", posexplode("quantiles").alias("index", "residual")
    ).select(get(lit(PERCENTS), "index").alias("percent"), "n", "residual")


@job
def candidate_line_errors(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[CandidateLine] = CANDIDATE_LINES,
) -> DataFrame:
    """Compute the mean squared error of each candidate model for every study."""
    models = {
        name: LinearModel(lit(float(intercept)), [lit(float(slope))])
        for name, intercept, slope in candidates
    }
    y = when(is_finite("x1", "y"), col("y"))
    errors = array(
        *(mean_squared_error(y, model.predict("x1")) for model in models.values())
    )
    stats = (
        read_observations(spark, data_dir)
        .groupBy("study_id")
        .agg(F.count(y).alias("n"), errors.alias("errors"))
    )
    stacked = stack_rows(
        ["candidate", "n", "mse"],
        ([lit(name), "n", get("errors", i)] for i, name in enumerate(models)),
    )
    return stats.select("study_id", stacked)


@job
def study_outlier_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: float = 3.0,
) -> DataFrame:
    """Fit y on x1 and x2 per study, exclude rows whose absolute residual exceeds `limit` times the RMSE, and refit.

    The outliers are written to `output_dir` with their obs_id, study_id and residual.
    """
    df = read_observations(spark, data_dir).where(is_finite("x1", "x2", "y"))
    initial_fits = least_squares.fit(df, "y", ["x1", "x2"], ["study_id"])
    initial_fits = initial_fits.withColumnsRenamed({"n": "all", "mse": "first_mse"})
    residual = col("y") - LinearModel.in_columns(2).predict("x1", "x2")
    threshold = greatest(limit * sqrt("first_mse"), lit(MIN_OUTLIER_RESIDUAL))
    is_outlier = coalesce(F.abs(residual) > threshold, lit(False))
    joined = join_lookup(df, initial_fits, ["study_id"], "inner", row_count="all")
    outliers = joined.where(is_outlier).select(
        "obs_id", "study_id", residual.alias("residual")
    )
    output_folder(spark, output_dir, "outliers").publish(outliers)

    refits = least_squares.fit(
        joined.withColumn("y", when(~is_outlier, col("y"))),
        "y",
        ["x1", "x2"],
        ["study_id"],
    )
    return refits.join(
        initial_fits.select("study_id", "all", "first_mse"), "study_id"
    ).select(
        "study_id",
        col("all").alias("n"),
        "first_mse",
        (col("all") - col("n")).alias("outliers"),
        "intercept",
        *array_to_columns("weights", ["b1", "b2"]),
        "mse",
    )


@job
def study_holdout_errors(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compute train and test MSE for each study's fit of y on x1 and x2, training on rows before the cutoff."""
    train = Moments("x1", "x2", "y", prefix="train_", where="is_earlier")
    test = Moments("x1", "x2", "y", prefix="test_", where="is_later")
    df = read_observations(spark, data_dir).withColumns(
        {"is_earlier": observed_before(cutoff), "is_later": ~observed_before(cutoff)}
    )
    stats = summarize(df, ["study_id"], train, test).where(train.n + test.n > 0)
    fits = least_squares.solve_with_verified_mse(
        stats, df, ["study_id"], train
    ).withColumnRenamed("mse", "train_mse")
    model = LinearModel.in_columns(2)
    scored = recompute_unreliable_mse(
        fits.withColumn("test_mse", model.mse(test)),
        df,
        ["study_id"],
        test,
        model,
        "test_mse",
    )
    return scored.select("study_id", "train_n", "test_n", "train_mse", "test_mse")


def _compute_line_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = least_squares.with_residuals(
        read_observations(spark, data_dir), "y", ["x1"], ["study_id"]
    )
    return scored.where(isnotnull("residual"))
