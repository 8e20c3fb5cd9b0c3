"""Jobs over ``student_lines``: tab-separated files of name, department and age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.operators.moments import Moments, summarize
from slopewise.registry import job
from slopewise.sources.formats import filter_valid_records, parse_students
from slopewise.sources.loading import load
from slopewise.sources.records import STUDENT, conform_to_schema
from slopewise.sources.tables import read_lines
from slopewise.storage.folders import output_folder


@job
def student_tsv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the student files into a typed table, and quarantine lines whose third field is not a 32-bit integer."""
    parsed = parse_students(read_lines(spark, data_dir, "student_lines"))
    return conform_to_schema(
        load(parsed, output_folder(spark, output_dir, "students")),
        STUDENT,
        keep=["line_id"],
    )


@job
def student_department_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student count and the mean, maximum and standard deviation of age per department.

    Department names are not normalized before grouping.
    """
    students = filter_valid_records(
        parse_students(read_lines(spark, data_dir, "student_lines", numbered=False))
    )
    moments = Moments("age")
    return summarize(
        students, ["dept"], moments, extra=[F.max("age").alias("max_age")]
    ).select(
        "dept",
        moments.n.alias("students"),
        *moments.named_means("age"),
        "max_age",
        moments.sd("age").alias("sd_age")
    )
