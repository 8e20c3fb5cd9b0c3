"""Loading and closed-form regression jobs for ``point_lines``: ``label,f1 f2 ...`` text files read as one dataset.

Jobs that take a `feature_count` only use points with exactly that many features.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    first,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    try_divide,
    zeroifnull,
)

from slopewise.functions.columns import array_to_columns
from slopewise.functions.scalars import angle_degrees, clamp_cosine
from slopewise.operators import least_squares, resampling, spark_ml, validation
from slopewise.operators.matrices import (
    predictor_moments,
    scatter_cell,
    summarize_vectors,
)
from slopewise.operators.scaling import standardize_features
from slopewise.registry import job
from slopewise.sources.formats import filter_valid_records, parse_points
from slopewise.sources.loading import load
from slopewise.sources.tables import read_lines
from slopewise.storage.folders import output_folder

FEATURE_COUNT = 8
NUM_FOLDS = 5


@job
def point_text_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load labelled points with any number of features into a typed table, and quarantine invalid lines."""
    points = load(
        parse_points(read_lines(spark, data_dir, "point_lines")),
        output_folder(spark, output_dir, "points"),
    )
    return points.select(
        "line_id",
        "file_name",
        "label",
        "features",
        size("features").alias("feature_count"),
    )


@job
def point_standardize(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Standardize each feature over the whole dataset to prepare the points for gradient-based training."""
    points = read_points(spark, data_dir, feature_count).select(
        "line_id", "label", "features"
    )
    return standardize_features(points, "features", feature_count)


@job
def point_least_squares(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Return the exact least-squares fit as one row. All columns except n are null if there is no unique solution."""
    fit = least_squares.solve_matrices(
        compute_point_moments(spark, data_dir, feature_count)
    )
    model_columns = (
        first(name).alias(name) for name in ("weights", "intercept", "mse")
    )
    single_row_fit = fit.agg(zeroifnull(F.sum("n")).alias("n"), *model_columns)
    return single_row_fit.select(
        "n", *weight_columns(feature_count), "intercept", "mse"
    )


@job
def point_feature_screening(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Report each feature's correlation with the label, along with its univariate regression fit and MSE."""
    correlation = clamp_cosine(
        try_divide(scatter_cell(0, 1), sqrt(scatter_cell(0, 0) * scatter_cell(1, 1)))
    )
    stats = predictor_moments(
        compute_point_moments(spark, data_dir, feature_count)
    ).withColumn("correlation", correlation)
    return least_squares.solve_matrices(stats).select(
        get(lit(feature_names(feature_count)), "predictor").alias("feature"),
        "correlation",
        "intercept",
        get("weights", 0).alias("slope"),
        "mse",
    )


@job
def point_collinearity(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Report each feature's collinearity with the other features as R squared, variance inflation factor and angle."""
    factors = least_squares.variance_inflation_factors(
        compute_point_moments(spark, data_dir, feature_count)
    )
    r_squared = 1 - 1 / col("inflation")
    return factors.select(
        posexplode("inflations").alias("predictor", "inflation")
    ).select(
        get(lit(feature_names(feature_count)), "predictor").alias("feature"),
        r_squared.alias("r_squared"),
        "inflation",
        angle_degrees(sqrt(r_squared)).alias("angle_degrees"),
    )


@job
def point_cross_validation(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Estimate the least-squares model's test error by five-fold cross-validation, assigning folds by line_id."""
    points = read_points(spark, data_dir, feature_count).withColumn(
        "fold", pmod("line_id", NUM_FOLDS)
    )
    return validation.cross_validate(points, features_and_label(), "fold", NUM_FOLDS)


@job
def point_sampled_fit(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Fit a least-squares model on a 10% random sample (minimum of about 1,000 rows), and evaluate on all points."""
    points = read_points(spark, data_dir, feature_count, numbered=False)
    fit = resampling.fit_on_sample(
        points, features_and_label(), fraction=0.1, min_rows=1000, seed=seed
    )
    return fit.select(
        "n", "sample_size", *weight_columns(feature_count), "intercept", "mse"
    )


@job
def point_ml_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Train a Spark ML model, save it in Spark ML format for other tools, and use it to score every point."""
    points = read_points(spark, data_dir, feature_count)
    if points.isEmpty():
        return points.select(
            "line_id", "label", lit(None).cast("double").alias("prediction")
        )
    folder = output_folder(spark, output_dir, "ml-model")
    spark_ml.fit_and_save(points, folder)
    return spark_ml.predict_with_saved_model(points, folder).select(
        "line_id", "label", "prediction"
    )


def read_points(
    spark: SparkSession, data_dir: str, feature_count: int | None, numbered: bool = True
) -> DataFrame:
    """Read valid points, optionally filtered by `feature_count`, as `read_lines` columns plus label and features."""
    return filter_valid_records(
        parse_points(
            read_lines(spark, data_dir, "point_lines", numbered), feature_count
        )
    )


def features_and_label() -> Column:
    """Append the label to the features to build the input vector for the fitting operators."""
    return array_append("features", col("label"))


def compute_point_moments(
    spark: SparkSession, data_dir: str, feature_count: int
) -> DataFrame:
    """Compute the matrix moments of all points. Returns one row, or no rows if there are no points."""
    return summarize_vectors(
        read_points(spark, data_dir, feature_count, numbered=False),
        features_and_label(),
    )


def feature_names(feature_count: int) -> list[str]:
    """Return the feature names f1, f2, etc."""
    return [f"f{i}" for i in range(1, feature_count + 1)]


def weight_columns(feature_count: int, weights: str = "weights") -> list[Column]:
    """Expand a weights array into columns named w1, w2, etc."""
    return array_to_columns(weights, [f"w{i}" for i in range(1, feature_count + 1)])
