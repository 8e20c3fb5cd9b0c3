"""Jobs that fit regression models to ``observations``, mostly one model per study.

Each fit uses the rows where all of its columns are finite, including duplicates. Closed-form fits return null
coefficients and errors if there are too few rows, or if the predictors are constant or collinear.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from slopewise.functions.columns import (
    stack_rows,
    array_to_columns,
    is_finite,
    alias_columns,
)
from slopewise.operators import descent, least_squares, resampling, shrinkage
from slopewise.operators.descent import DIVERGED, GradientDescent
from slopewise.operators.lookup import join_lookup
from slopewise.operators.matrices import to_matrix_moments
from slopewise.operators.models import LinearModel, recompute_unreliable_mse
from slopewise.operators.moments import Moments, summarize, within_group_aggregates
from slopewise.operators.scaling import Scaling
from slopewise.plans.observations import (
    MEASURE_COLUMNS,
    PREDICTORS,
    observed_before,
    read_observations,
)
from slopewise.registry import job
from slopewise.storage.folders import checkpoint

TRAINING_CUTOFF = date(2025, 4, 1)
COMPARED_SCALINGS = [Scaling.RAW, Scaling.UNIT, Scaling.STANDARDIZED]


@job
def study_fit_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of y on x1 per study, and report its training MSE."""
    return _fit_least_squares(spark, data_dir, {"x1": "slope"})


@job
def study_fit_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of y on x1 and x2 per study, and report its training MSE."""
    return _fit_least_squares(spark, data_dir, {"x1": "b1", "x2": "b2"})


@job
def study_fit_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of y on x1, x2 and x3 per study, and report its training MSE."""
    return _fit_least_squares(spark, data_dir, {"x1": "b1", "x2": "b2", "x3": "b3"})


@job
def study_nested_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MSE and R-squared per study for nested models with zero to three predictors, fitted on the same rows."""
    df = read_observations(spark, data_dir)
    moments = Moments(*MEASURE_COLUMNS)
    sizes = range(len(PREDICTORS) + 1)
    fits = summarize(df, ["study_id"], moments).where(moments.n > 0)
    for size in sizes:
        fits = least_squares.solve(
            fits, moments.only(*PREDICTORS[:size], "y"), prefix=f"first{size}_"
        )
    fields = ["intercept", "weights", "mse"]
    stacked = stack_rows(
        ["predictors", *fields],
        ([lit(size), *(f"first{size}_{field}" for field in fields)] for size in sizes),
    )
    models = fits.select("study_id", *moments.names, "first0_mse", stacked)
    model = LinearModel(
        col("intercept"),
        [zeroifnull(get("weights", index)) for index in range(len(PREDICTORS))],
    )
    return recompute_unreliable_mse(models, df, ["study_id"], moments, model).select(
        "study_id",
        "predictors",
        "n",
        "mse",
        (1 - try_divide("mse", "first0_mse")).alias("r_squared"),
    )


@job
def within_study_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit y on x1 and x2 across all studies, centered both overall (pooled) and within each study (fixed effects).

    Where the two differ, the pooled slopes reflect between-study differences rather than within-study effects.
    """
    moments = Moments("x1", "x2", "y")
    valid_df = read_observations(spark, data_dir).where(is_finite(*moments.variables))
    stats = checkpoint(
        valid_df.rollup("study_id").agg(
            grouping_id().alias("is_overall"), *moments.aggregates()
        )
    )
    centering_flags = spark.range(2, numPartitions=1).toDF("is_overall")
    combined_stats = (
        stats.unionByName(centering_flags, allowMissingColumns=True)
        .groupBy("is_overall")
        .agg(*within_group_aggregates(moments))
    )
    fits = least_squares.solve(combined_stats, moments).select(
        "is_overall", "n", "weights"
    )

    slopes = [get("weights", index) for index in range(len(moments.predictors))]
    centered_model = LinearModel(-LinearModel(lit(0.0), slopes).bias(moments), slopes)
    scored = join_lookup(stats, fits.drop("n"), ["is_overall"]).withColumn(
        "mse", centered_model.mse(moments)
    )
    exploded = valid_df.withColumn(
        "is_overall", explode(lit([0, 1]).cast("array<bigint>"))
    )
    exploded = exploded.withColumn(
        "study_id", when(col("is_overall") == 0, col("study_id"))
    )
    scored = recompute_unreliable_mse(
        scored, exploded, ["is_overall", "study_id"], moments, centered_model
    )
    errors = scored.groupBy("is_overall").agg(
        try_divide(F.sum(moments.n * col("mse")), F.sum(moments.n)).alias("mse")
    )

    fits = fits.join(errors, "is_overall", "left")
    centering = when(col("is_overall") == 1, "overall").otherwise("study")
    return fits.select(
        centering.alias("centering"),
        "n",
        *array_to_columns("weights", ["b1", "b2"]),
        "mse",
    )


@job
def study_descent_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each study by gradient descent on three standardized predictors, and return coefficients in raw units."""
    optimizer = GradientDescent(
        step_size=1.0, max_steps=600, scaling=Scaling.STANDARDIZED
    )
    return descent.fit(
        read_observations(spark, data_dir), "y", PREDICTORS, optimizer, ["study_id"]
    ).select(
        "study_id",
        col("raw_intercept").alias("intercept"),
        *array_to_columns("raw_weights", ["b1", "b2", "b3"]),
        "steps_run",
        "mse",
    )


@job
def descent_scaling_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same gradient descent on raw, unit-scaled and standardized x1 to show how scaling affects convergence."""
    moments = Moments("x1", "y")
    stats = summarize(read_observations(spark, data_dir), [], moments).where(
        moments.varies("x1")
    )
    optimizers = [
        GradientDescent(2.0, 600, scaling, divergence_bound=1e9)
        for scaling in COMPARED_SCALINGS
    ]
    final_values = {
        "slope": get("weights", 0),
        "intercept": col("intercept"),
        "mse": col("mse"),
    }
    return descent.fit_descent(to_matrix_moments(stats, moments), *optimizers).select(
        get(lit([scaling.value for scaling in COMPARED_SCALINGS]), "method").alias(
            "scaling"
        ),
        "outcome",
        "steps_run",
        *alias_columns(
            {
                name: when(col("outcome") != DIVERGED, value)
                for name, value in final_values.items()
            }
        ),
    )


@job
def slope_bootstrap_error(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Estimate the pooled slope of y on x1, with a bootstrap standard error and 95% interval from 200 resamples."""
    return resampling.bootstrap_slope(
        read_observations(spark, data_dir), "x1", "y", resamples=200, seed=seed
    )


@job
def study_forecast_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on rows observed before the cutoff and predict y for later rows, including those from unseen studies."""
    valid_df = read_observations(spark, data_dir).where(is_finite(*PREDICTORS))
    train_df = valid_df.where(observed_before(cutoff))
    test_df = valid_df.where(~observed_before(cutoff)).select(
        "obs_id", "study_id", *PREDICTORS
    )
    predictions = shrinkage.forecast(train_df, test_df, "y", PREDICTORS, ["study_id"])
    return predictions.select("obs_id", "study_id", "prediction").distinct()


def _fit_least_squares(
    spark: SparkSession, data_dir: str, slope_names: dict[str, str]
) -> DataFrame:
    fits = least_squares.fit(
        read_observations(spark, data_dir), "y", list(slope_names), ["study_id"]
    )
    return fits.select(
        "study_id",
        "n",
        "intercept",
        *array_to_columns("weights", list(slope_names.values())),
        "mse",
    )
