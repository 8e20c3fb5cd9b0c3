"""Spark ML integration for models that need regularization or must be loadable by other tools."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from slopewise.storage.caching import cached
from slopewise.storage.folders import Folder


def with_ml_vectors(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to a Spark ML vector."""
    return df.withColumn("features", array_to_vector("features"))


def fit_and_save(df: DataFrame, folder: Folder, ridge_penalty: float = 0.0) -> None:
    """Fit a linear regression with Spark ML's normal-equation solver and save the pipeline model to a new folder.

    The solver sums uncentered products and loses precision on features far from zero, so the pipeline centers them.
    """
    scaler = StandardScaler(
        inputCol="features", outputCol="centered_features", withMean=True, withStd=False
    )
    regression = LinearRegression(
        featuresCol="centered_features", solver="normal", regParam=ridge_penalty
    )
    with cached(df.select("label", "features")) as training_df:
        model = Pipeline(stages=[scaler, regression]).fit(with_ml_vectors(training_df))
    with folder.appearing_whole() as staging_folder:
        model.save(staging_folder.path)


def predict_with_saved_model(df: DataFrame, folder: Folder) -> DataFrame:
    """Add a ``prediction`` column using the Spark ML model saved in the folder."""
    return (
        PipelineModel.load(folder.path)
        .transform(with_ml_vectors(df))
        .drop("centered_features")
    )
