"""Statistics and column arithmetic over ``observations``: three predictors and a response from many studies.

Rows are not deduplicated. Statistics exclude null, NaN and infinite values.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from slopewise.functions.columns import is_finite, alias_columns
from slopewise.operators import summaries
from slopewise.operators.positions import zip_series
from slopewise.operators.scaling import Scaling, rescale
from slopewise.registry import job
from slopewise.sources.tables import read_table

PREDICTORS = ["x1", "x2", "x3"]
MEASURE_COLUMNS = [*PREDICTORS, "y"]


@job
def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, maximum, norm and standard deviation of each numeric column over all rows."""
    return summaries.describe(read_observations(spark, data_dir), MEASURE_COLUMNS)


@job
def study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, maximum, norm and standard deviation of each numeric column per study."""
    return summaries.describe(
        read_observations(spark, data_dir), MEASURE_COLUMNS, ["study_id"]
    )


@job
def column_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and centered dot products between all numeric columns, as used in least squares."""
    return summaries.dot_products(read_observations(spark, data_dir), MEASURE_COLUMNS)


@job
def study_correlation_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and corresponding angle for each pair of numeric columns per study."""
    return summaries.correlations(
        read_observations(spark, data_dir), MEASURE_COLUMNS, ["study_id"]
    )


@job
def column_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centered, standardized and unit-norm versions of x1, using whole-table statistics."""
    outputs = {
        "centered": (Scaling.CENTERED, "x1"),
        "standardized": (Scaling.STANDARDIZED, "x1"),
        "unit_scaled": (Scaling.UNIT, "x1"),
    }
    return rescale(read_observations(spark, data_dir), outputs).select(
        "obs_id", *outputs
    )


@job
def study_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each numeric column per study, so that studies on different scales can be compared."""
    outputs = {
        alias: (Scaling.STANDARDIZED, column)
        for alias, column in zip(["z1", "z2", "z3", "zy"], MEASURE_COLUMNS, strict=True)
    }
    return rescale(read_observations(spark, data_dir), outputs, ["study_id"]).select(
        "obs_id", "study_id", *outputs
    )


@job
def column_arithmetic(spark: SparkSession, data_dir: str, k: float = 2.5) -> DataFrame:
    """Apply element-wise arithmetic between x1 and x2, and with the scalar k as the left or right operand."""
    x1, x2 = col("x1"), col("x2")
    exprs = {
        "added": x1 + x2,
        "subtracted": x1 - x2,
        "times_k": x1 * k,
        "over_k": try_divide(x1, lit(k)),
        "minus_k": x1 - k,
        "plus_k": x1 + k,
        "k_times": k * x2,
        "k_minus": k - x2,
    }
    return read_observations(spark, data_dir).select("obs_id", *alias_columns(exprs))


@job
def series_zip(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Split each study's responses at the cutoff, pair the two series in time order, and compute the differences."""
    responses_df = read_observations(spark, data_dir).where(is_finite("y"))
    return (
        zip_series(
            responses_df,
            ["study_id"],
            observed_before(cutoff),
            order=["observed_at", "obs_id"],
            value="y",
        )
        .withColumnsRenamed({"first_value": "early_y", "second_value": "late_y"})
        .withColumn("difference", col("late_y") - col("early_y"))
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ``observations`` table."""
    return read_table(spark, data_dir, "observations")


def observed_before(cutoff: date) -> Column:
    """Return whether observed_at is before the start of the cutoff date, or null if observed_at is null."""
    return col("observed_at") < lit(cutoff).cast("timestamp_ntz")
