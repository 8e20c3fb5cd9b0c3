"""Job input tables, each stored at ``<data_dir>/<name>.parquet`` as a Parquet file or a folder of Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession

from slopewise.sources.files import read_text_lines
from slopewise.storage.folders import Folder

_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "observations": (
        "obs_id bigint, study_id bigint, observed_at timestamp_ntz, received_at timestamp_ntz, "
        "x1 double, x2 double, x3 double, y double"
    ),
    "supplied_models": (
        "study_id bigint, model_id bigint, saved_at timestamp_ntz, intercept double, c1 double, c2 double, c3 double, "
        "m1 double, m2 double, m3 double, s1 double, s2 double, s3 double"
    ),
    "vector_pairs": "pair_id bigint, v array<double>, w array<double>",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "purchases": (
        "purchase_id bigint, customer_id bigint, date_text string, time_text string, tz string, amount double, "
        "received_at timestamp_ntz"
    ),
    "user_profiles": (
        "uid bigint, full_name string, email string, age int, latitude double, longitude double, subscribed boolean"
    ),
    "user_actions": "uid bigint, action_code int, acted_at timestamp_ntz",
    "multivar_lines": _LINES_SCHEMA,
    "pair_lines": _LINES_SCHEMA,
    "point_lines": _LINES_SCHEMA,
    "body_lines": _LINES_SCHEMA,
    "student_lines": _LINES_SCHEMA,
    "people_lines": f"{_LINES_SCHEMA}, file_type string",
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of an input table."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return table_location(spark, data_dir, name).read(SCHEMAS[name])


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema stored in its files, for jobs that validate the schema themselves."""
    return spark.read.parquet(table_location(spark, data_dir, name).path)


def text_location(spark: SparkSession, data_dir: str, name: str) -> Folder | None:
    """Return the text folder ``<data_dir>/<name>`` if it exists and the Parquet table does not, otherwise None."""
    text_folder = Folder(spark, data_dir) / name
    return (
        text_folder
        if text_folder.exists() and not table_location(spark, data_dir, name).exists()
        else None
    )


def read_lines(
    spark: SparkSession,
    data_dir: str,
    name: str,
    numbered: bool = True,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read text lines from the named Parquet table or text folder. See `read_text_lines` for the options."""
    if text_folder := text_location(spark, data_dir, name):
        return read_text_lines(spark, text_folder.path, numbered, file_filter)
    lines = read_table(spark, data_dir, name)
    return lines if file_filter is None else lines.where(file_filter)
