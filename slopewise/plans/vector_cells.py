"""Jobs over vectors stored in array columns: v and w of ``vector_pairs``, and the ``embeddings`` table.

Array pairs are aligned by index and truncated to the shorter length. Statistics are null for an array that is null, is
empty, or contains a non-finite value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_size,
    col,
    get,
    isnotnull,
    try_divide,
    when,
    zip_with,
)

from slopewise.functions import vectors
from slopewise.functions.columns import with_optimizer_barrier, alias_columns
from slopewise.functions.scalars import angle_degrees
from slopewise.operators import least_squares
from slopewise.operators.matrices import summarize_vectors
from slopewise.operators.moments import Moments, summarize_arrays
from slopewise.operators.scaling import Scaling, rescale_arrays
from slopewise.operators.summaries import correlation_matrix
from slopewise.registry import job
from slopewise.sources.tables import read_table

_V, _V_AND_W = Moments("v"), Moments("v", "w")


@job
def vector_arithmetic(spark: SparkSession, data_dir: str, k: float = 2.5) -> DataFrame:
    """Apply elementwise arithmetic between the arrays v and w, and between each array and the scalar k."""
    result_cols = {
        "added": vectors.add("v", "w"),
        "subtracted": vectors.subtract("v", "w"),
        "times_k": vectors.multiply_scalar("v", k),
        "over_k": vectors.over("v", k),
        "minus_k": vectors.subtract_scalar("v", k),
        "plus_k": vectors.add_scalar("v", k),
        "k_times": vectors.multiply_scalar("w", k),
        "k_minus": vectors.subtract_from_scalar(k, "w"),
    }
    return read_table(spark, data_dir, "vector_pairs").select(
        "pair_id", *alias_columns(result_cols)
    )


@job
def vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, sum, mean, maximum, L2 norm and standard deviation of each array v."""
    return summarize_arrays(read_table(spark, data_dir, "vector_pairs"), _V).select(
        "pair_id",
        "n",
        _V.total("v").alias("total"),
        _V.mean("v").alias("mean"),
        when(isnotnull(_V.mean("v")), array_max("v")).alias("maximum"),
        _V.norm("v").alias("norm"),
        _V.sd("v").alias("sd"),
    )


@job
def vector_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center, standardize and L2-normalize each array v using its own statistics."""
    scalings = {
        "centered": Scaling.CENTERED,
        "standardized": Scaling.STANDARDIZED,
        "unit_scaled": Scaling.UNIT,
    }
    return rescale_arrays(
        read_table(spark, data_dir, "vector_pairs"), "v", scalings
    ).select("pair_id", *scalings)


@job
def vector_pair_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product and correlation of each v and w, and the angle corresponding to that correlation."""
    stats_df = summarize_arrays(read_table(spark, data_dir, "vector_pairs"), _V_AND_W)
    return stats_df.select(
        "pair_id",
        "n",
        _V_AND_W.dot("v", "w").alias("dot"),
        _V_AND_W.correlation("v", "w").alias("correlation"),
    ).withColumn("angle_degrees", angle_degrees("correlation"))


@job
def vector_pair_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of w on v within each row and compute its mean squared error."""
    fits_df = least_squares.solve(
        summarize_arrays(read_table(spark, data_dir, "vector_pairs"), _V_AND_W),
        _V_AND_W,
    )
    models_df = fits_df.select(
        "pair_id",
        "n",
        "v",
        "w",
        with_optimizer_barrier("intercept", get("weights", 0).alias("slope")),
    )
    sq_errors = zip_with(
        "v", "w", lambda v, w: F.pow(w - (col("intercept") + col("slope") * v), 2)
    )
    return models_df.select(
        "pair_id",
        "n",
        "intercept",
        "slope",
        try_divide(vectors.total(sq_errors), "n").alias("mse"),
    )


@job
def embedding_correlations(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Compute pairwise correlations between dimensions, using only embeddings of size `width` with finite values."""
    return correlation_matrix(
        read_table(spark, data_dir, "embeddings"), "embedding", width
    )


@job
def embedding_wide_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact least-squares regression of the label on all dimensions, with one model per embedding size."""
    df = read_table(spark, data_dir, "embeddings").withColumn(
        "feature_count", array_size("embedding")
    )
    vector = array_append("embedding", col("label").cast("double"))
    stats_df = summarize_vectors(
        df.where("feature_count > 0 AND label IS NOT NULL"), vector, "feature_count"
    )
    fits_df = least_squares.solve_matrices(stats_df.where("n > 0"), min_eigenvalue=1e-8)
    weights = when(isnotnull("intercept"), col("weights")).alias("weights")
    return fits_df.select("feature_count", "n", weights, "intercept", "mse")
