"""Jobs for ``pair_lines``: text files of ``x y`` points, where each file is a separate dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, get, isnotnull, lit, when

from slopewise.functions.columns import alias_columns
from slopewise.operators import least_squares
from slopewise.operators.descent import (
    DIVERGED,
    SETTLED,
    AdaptiveDescent,
    GradientDescent,
    fit_descent,
    fit_descent_with_verified_mse,
)
from slopewise.operators.lookup import join_lookup
from slopewise.operators.matrices import (
    scatter_cell,
    summarize_vectors,
    to_matrix_moments,
)
from slopewise.operators.models import LinearModel
from slopewise.operators.moments import Moments
from slopewise.operators.scaling import Scaling, rescale
from slopewise.registry import job
from slopewise.sources.formats import filter_valid_records, parse_pairs
from slopewise.sources.loading import load
from slopewise.sources.tables import read_lines
from slopewise.storage.folders import Folder, checkpoint, output_folder
from slopewise.storage.text_files import read_written_lines, write_lines

UNIT_DESCENT = GradientDescent(step_size=2.0, max_steps=600, scaling=Scaling.UNIT)
STANDARDIZED_DESCENTS = [
    GradientDescent(size, max_steps=1000, scaling=Scaling.STANDARDIZED)
    for size in (1e-10, 1.0)
]

_LINE_MOMENTS = Moments("x", "y")


@job
def pair_text_labelled_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pairs as labelled points with x scaled to unit norm per file, and quarantine invalid lines."""
    pairs = load(
        parse_pairs(read_lines(spark, data_dir, "pair_lines")),
        output_folder(spark, output_dir, "pairs"),
    )
    scaled = rescale(pairs, {"feature": (Scaling.UNIT, "x")}, ["file_name"])
    return scaled.select("line_id", "file_name", col("y").alias("label"), "feature")


@job
def pair_closed_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's summary statistics, closed-form fit and MSE for both raw and unit-scaled x."""
    pairs = read_pairs(spark, data_dir, numbered=False)
    return closed_form_report(pairs, compute_file_moments(pairs))


@job
def pair_descent_unit_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each file by gradient descent on unit-scaled x, and report the model, MSE and whether it stopped early."""
    return unit_descent_report(
        compute_file_moments(read_pairs(spark, data_dir, numbered=False))
    )


@job
def pair_descent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's label and the prediction from its file's gradient descent fit on unit-scaled x."""
    pairs = read_pairs(spark, data_dir)
    return unit_descent_predictions(pairs, compute_file_moments(pairs))


@job
def pair_descent_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each file on standardized x with two step sizes: a tiny one that stalls and a typical one that converges."""
    pairs = read_pairs(spark, data_dir, numbered=False)
    return standardized_descent_report(pairs, compute_file_moments(pairs))


@job
def pair_descent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's gradient descent fit on unit-scaled x with the closed-form solution.

    The steps decay until they meet the stopping criterion, which on uncentered x happens well before the optimum.
    Each gap is the gradient descent coefficient minus the closed-form coefficient.
    """
    pairs = read_pairs(spark, data_dir, numbered=False)
    exact = least_squares.solve_with_verified_mse(
        compute_file_moments(pairs).where(_LINE_MOMENTS.varies("x")),
        pairs,
        ["file_name"],
        _LINE_MOMENTS,
    )
    exact = exact.withColumnsRenamed(
        {name: f"exact_{name}" for name in ("intercept", "weights", "mse")}
    )
    fits = fit_descent(to_matrix_moments(exact, _LINE_MOMENTS), UNIT_DESCENT)
    exact_unit_slope = get("exact_weights", 0) * get("scales", 0)
    return fits.select(
        "file_name",
        (get("weights", 0) - exact_unit_slope).alias("slope_gap"),
        (col("intercept") - col("exact_intercept")).alias("intercept_gap"),
        col("mse").alias("descent_mse"),
        "exact_mse",
    )


@job
def pair_descent_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent to the least-squares optimum for each file, and return coefficients in raw units.

    Avoids the premature stopping shown by `pair_descent_check` by standardizing x and testing for convergence on
    the gradient rather than on the size of the updates.
    """
    stats = summarize_vectors(
        read_pairs(spark, data_dir, numbered=False), array("x", "y"), "file_name"
    )
    return fit_descent(stats.where(scatter_cell(0, 0) > 0), AdaptiveDescent()).select(
        "file_name",
        "n",
        col("raw_intercept").alias("intercept"),
        get("raw_weights", 0).alias("slope"),
        "mse",
    )


@job
def pair_standardized_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each pair file with raw x and standardized y, as text that round-trips without loss of precision.

    If y is constant in a file, its standard deviation is zero: those points get a null and are not written.
    """
    pairs = checkpoint(
        read_pairs(spark, data_dir).select("line_id", "file_name", "line_no", "x", "y")
    )
    points = rescale(
        pairs, {"y_standardized": (Scaling.STANDARDIZED, "y")}, ["file_name"]
    )
    lines = points.where(isnotnull("y_standardized")).withColumn(
        "line", concat_ws(" ", "x", "y_standardized")
    )
    write_lines(lines, output_folder(spark, output_dir, "standardized-pairs"))
    return points.select("line_id", "file_name", "x", "y_standardized")


@job
def pair_export_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    is_export: bool = False,
    step_size: float = 1e-10,
    max_steps: int = 1000,
) -> DataFrame:
    """Export pairs with standardized y, read them back, and fit each file by gradient descent and in closed form.

    If `is_export` is set, `data_dir` is the output of a previous export and the export step is skipped.
    """
    export = (
        Folder(spark, data_dir)
        if is_export
        else output_folder(spark, output_dir, "standardized-pairs")
    )
    if not is_export:
        pair_standardized_export(spark, data_dir, export.path)
    stats = compute_file_moments(
        filter_valid_records(parse_pairs(read_written_lines(export)))
    )
    exact = to_matrix_moments(
        least_squares.solve(stats, _LINE_MOMENTS, prefix="exact_"), _LINE_MOMENTS
    )
    result_columns = {
        "slope": get("weights", 0),
        "intercept": col("intercept"),
        "mse": col("mse"),
    }
    return fit_descent(
        exact, GradientDescent(step_size, max_steps, divergence_bound=1e9)
    ).select(
        "file_name",
        "n",
        "steps_run",
        *alias_columns(
            {
                name: when(col("outcome") != DIVERGED, value)
                for name, value in result_columns.items()
            }
        ),
        get("exact_weights", 0).alias("exact_slope"),
        "exact_intercept",
        "exact_mse",
    )


def read_pairs(spark: SparkSession, data_dir: str, numbered: bool = True) -> DataFrame:
    """Read the valid points from all files, returning the `read_lines` columns plus x and y."""
    return filter_valid_records(
        parse_pairs(read_lines(spark, data_dir, "pair_lines", numbered))
    )


def compute_file_moments(pairs: DataFrame) -> DataFrame:
    """Aggregate the points into one row per file with the statistics needed by the reports below."""
    return pairs.groupBy("file_name").agg(
        F.max("x").alias("max_x"), *_LINE_MOMENTS.aggregates()
    )


def closed_form_report(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the `pair_closed_form_report` result from points and per-file moments. Scaling x only affects the slope."""
    slope = get("weights", 0)
    norm = _LINE_MOMENTS.norm("x")
    return least_squares.solve_with_verified_mse(
        stats, pairs, ["file_name"], _LINE_MOMENTS
    ).select(
        "file_name",
        "n",
        "max_x",
        *_LINE_MOMENTS.named_means("x", "y"),
        norm.alias("norm_x"),
        _LINE_MOMENTS.correlation("x", "y").alias("correlation"),
        "intercept",
        slope.alias("slope"),
        "mse",
        col("intercept").alias("unit_intercept"),
        (slope * norm).alias("unit_slope"),
        col("mse").alias("unit_mse"),
    )


def unit_descent_report(stats: DataFrame) -> DataFrame:
    """Build the `pair_descent_unit_scaled` result from the output of `compute_file_moments`."""
    return _fit_unit_scaled(stats).select(
        "file_name",
        "n",
        get("weights", 0).alias("slope"),
        "intercept",
        "steps_run",
        (col("outcome") == SETTLED).alias("stopped_early"),
        "mse",
    )


def unit_descent_predictions(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the `pair_descent_predictions` result from points and the output of `compute_file_moments`."""
    models = _fit_unit_scaled(stats).select(
        "file_name", "n", "raw_intercept", "raw_weights"
    )
    prediction = LinearModel.in_columns(1, prefix="raw_").predict("x")
    return join_lookup(pairs, models, ["file_name"], "inner", row_count="n").select(
        "line_id", "file_name", col("y").alias("label"), prediction.alias("prediction")
    )


def standardized_descent_report(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Build the `pair_descent_standardized` result from points and the output of `compute_file_moments`."""
    fits = fit_descent_with_verified_mse(
        stats.where(_LINE_MOMENTS.varies("x")),
        pairs,
        ["file_name"],
        _LINE_MOMENTS,
        *STANDARDIZED_DESCENTS,
    )
    step_size = get(
        lit([method.step_size for method in STANDARDIZED_DESCENTS]), "method"
    )
    return fits.select(
        "file_name",
        step_size.alias("step_size"),
        get("weights", 0).alias("slope"),
        "intercept",
        "steps_run",
        "mse",
    )


def _fit_unit_scaled(stats: DataFrame) -> DataFrame:
    return fit_descent(
        to_matrix_moments(stats.where(_LINE_MOMENTS.norm("x") > 0), _LINE_MOMENTS),
        UNIT_DESCENT,
    )
