"""Jobs over ``supplied_models``: externally trained linear models whose coefficient ci applies to (xi - mi) / si.

A model is usable if all its parameters are finite and no scale si is zero. A study's current model is its latest
usable one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from slopewise.functions.columns import alias_columns
from slopewise.operators import least_squares
from slopewise.operators.lookup import join_lookup
from slopewise.operators.models import LinearModel, recompute_unreliable_mse
from slopewise.operators.moments import Moments, summarize
from slopewise.operators.selection import get_latest_records
from slopewise.plans.observations import MEASURE_COLUMNS, PREDICTORS, read_observations
from slopewise.registry import job
from slopewise.sources.tables import read_table
from slopewise.storage.folders import output_folder

# Errors below this fraction of the response's magnitude are treated as floating-point noise.
_ROUNDING_TOLERANCE = 1e-12


@job
def model_unscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model's coefficients to apply to unscaled predictors; return nulls for unusable models."""
    model = supplied_model()
    raw_model = model.in_raw_units()
    is_usable = model.is_usable()
    coefs = zip(
        ["raw_intercept", "raw_c1", "raw_c2", "raw_c3"],
        [raw_model.intercept, *raw_model.weights],
        strict=True,
    )
    return read_table(spark, data_dir, "supplied_models").select(
        "model_id",
        *alias_columns({name: when(is_usable, value) for name, value in coefs}),
    )


@job
def model_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each observation's prediction from its study's current model, or null if the study has no such model."""
    models = current_models(read_table(spark, data_dir, "supplied_models"))
    predictions = join_lookup(
        read_observations(spark, data_dir), models, ["study_id"]
    ).select(
        "obs_id", "model_id", supplied_model().predict(*PREDICTORS).alias("prediction")
    )
    folder = output_folder(spark, output_dir, "predictions")
    folder.publish(predictions)
    return folder.read(predictions.schema)


@job
def model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean squared error and bias on its study's observations.

    Models are joined to pre-aggregated moments instead of rows, so the cost per model does not grow with study size.
    """
    df = read_observations(spark, data_dir)
    moments = Moments(*MEASURE_COLUMNS)
    model = supplied_model()
    stats = summarize(df, ["study_id"], moments)
    scored = join_lookup(
        read_table(spark, data_dir, "supplied_models"), stats, ["study_id"]
    )
    scored = scored.withColumn("mse", when(model.is_usable(), model.mse(moments)))
    bias = when(model.is_usable(), model.bias(moments))
    return recompute_unreliable_mse(scored, df, ["study_id"], moments, model).select(
        "model_id", "study_id", zeroifnull("n").alias("n"), "mse", bias.alias("bias")
    )


@job
def model_refit_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current model's MSE with that of a least-squares refit to identify models worth replacing.

    The gain is the relative reduction in MSE from refitting. It is 0 if the model already fits perfectly, and null if
    the refit has no unique solution.
    """
    df = read_observations(spark, data_dir)
    moments = Moments(*MEASURE_COLUMNS)
    model = supplied_model()
    stats = summarize(df, ["study_id"], moments).where(moments.n > 0)
    refits = least_squares.solve_with_verified_mse(stats, df, ["study_id"], moments)
    refits = refits.select("study_id", *moments.names, col("mse").alias("refit_mse"))
    joined = refits.join(
        current_models(read_table(spark, data_dir, "supplied_models")), "study_id"
    )
    joined = recompute_unreliable_mse(
        joined.withColumn("mse", model.mse(moments)), df, ["study_id"], moments, model
    )

    mse_reduction = col("mse") - col("refit_mse")
    tolerance = _ROUNDING_TOLERANCE**2 * moments.dot("y", "y") / moments.n
    gain = when(mse_reduction <= tolerance, 0.0).otherwise(
        try_divide(mse_reduction, "mse")
    )
    return joined.select(
        "study_id", "model_id", "n", "mse", "refit_mse", gain.alias("gain")
    )


def supplied_model() -> LinearModel:
    """Build a `LinearModel` from the columns of ``supplied_models``."""
    weights, offsets, scales = (
        [col(f"{prefix}{i}") for i in (1, 2, 3)] for prefix in "cms"
    )
    return LinearModel(col("intercept"), weights, offsets, scales)


def current_models(models: DataFrame) -> DataFrame:
    """Return the most recently saved usable model for each study, breaking ties by highest model_id."""
    return get_latest_records(
        models.where(supplied_model().is_usable()),
        ["study_id"],
        ["saved_at", "model_id"],
    )
