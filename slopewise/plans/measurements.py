"""Jobs over ``multivar_lines``: headerless CSV files of id, x1, x2 and y. Each file is a separate dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slopewise.functions.columns import array_to_columns
from slopewise.operators import least_squares
from slopewise.operators.moments import Moments, summarize
from slopewise.operators.significance import coefficient_tests
from slopewise.registry import job
from slopewise.sources.formats import GOOD, parse_measurements
from slopewise.sources.loading import load
from slopewise.sources.records import MEASUREMENT, conform_to_schema
from slopewise.sources.tables import read_lines
from slopewise.storage.folders import output_folder

_PLANE_MOMENTS = Moments("x1", "x2", "y", where="is_good")


@job
def multivar_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the measurement files into a typed table, and quarantine lines that are not an id and three numbers."""
    parsed_df = parse_measurements(read_lines(spark, data_dir, "multivar_lines"))
    return load(parsed_df, output_folder(spark, output_dir, "measurements")).drop(
        "line_no"
    )


@job
def multivar_csv_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means, centered norms and correlation of the two predictors in each file."""
    return summarize(_lines(spark, data_dir), ["file_name"], _PLANE_MOMENTS).select(
        "file_name",
        "n",
        *_PLANE_MOMENTS.named_means("x1", "x2"),
        _PLANE_MOMENTS.centered_norm("x1").alias("centered_norm_x1"),
        _PLANE_MOMENTS.centered_norm("x2").alias("centered_norm_x2"),
        _PLANE_MOMENTS.correlation("x1", "x2").alias("correlation"),
    )


@job
def multivar_csv_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit y on x1 and x2 by least squares per file. Coefficients and training MSE are null if no unique fit exists."""
    return _fit_per_file(spark, data_dir).select(
        "file_name", "n", "intercept", *array_to_columns("weights", ["b1", "b2"]), "mse"
    )


@job
def multivar_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of each file's coefficients, returning standard errors, t-values and p-values."""
    return coefficient_tests(
        _fit_per_file(spark, data_dir), _PLANE_MOMENTS, ["file_name"]
    )


def _fit_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = _lines(spark, data_dir)
    return least_squares.solve_with_verified_mse(
        summarize(lines_df, ["file_name"], _PLANE_MOMENTS),
        lines_df,
        ["file_name"],
        _PLANE_MOMENTS,
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines. Invalid ones are flagged, not dropped, so files with no valid lines still appear in reports."""
    parsed_df = parse_measurements(
        read_lines(spark, data_dir, "multivar_lines", numbered=False)
    )
    return conform_to_schema(
        parsed_df, MEASUREMENT, keep=["file_name", "status"]
    ).withColumn("is_good", col("status") == GOOD)
