"""Data quality checks to run on input files before loading or fitting."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from slopewise.plans.people import people_lines
from slopewise.plans.points import FEATURE_COUNT
from slopewise.registry import job
from slopewise.sources.csv_headers import check_headers
from slopewise.sources.formats import (
    BAD,
    BLANK,
    GOOD,
    parse_measurements,
    parse_pairs,
    parse_points,
)
from slopewise.sources.records import BODY, PERSON
from slopewise.sources.tables import read_lines


@job
def regression_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the good, blank and bad lines in each regression input file, and report its first bad line number."""
    parsed_by_source = {
        "multivar_lines": parse_measurements(
            read_lines(spark, data_dir, "multivar_lines")
        ),
        "pair_lines": parse_pairs(read_lines(spark, data_dir, "pair_lines")),
        "point_lines": parse_points(
            read_lines(spark, data_dir, "point_lines"), FEATURE_COUNT
        ),
    }
    lines_df = _labelled_union(
        {
            name: df.select("file_name", "line_no", "status")
            for name, df in parsed_by_source.items()
        }
    )
    status_col = col("status")
    return lines_df.groupBy("source_table", "file_name").agg(
        *(
            count_if(status_col == status).alias(f"{status}_lines")
            for status in (GOOD, BLANK, BAD)
        ),
        F.min(when(status_col == BAD, col("line_no"))).alias("first_bad_line"),
    )


@job
def csv_header_check(
    spark: SparkSession, data_dir: str, unknown_as: str | None = None
) -> DataFrame:
    """Validate each CSV file's header against its schema. Column order matters because loads read by position."""
    return _labelled_union(
        {
            "body_lines": check_headers(
                read_lines(spark, data_dir, "body_lines"), BODY.names
            ),
            "people_lines": check_headers(
                people_lines(spark, data_dir, "csv", unknown_as), PERSON.names
            ),
        }
    )


def _labelled_union(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(lit(name).alias("source_table"), "*")
        for name, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
