"""Jobs over ``body_lines``: CSV files of solid bodies (id, three dimensions, material and color) with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slopewise.functions.scalars import register_sql_functions, volume
from slopewise.registry import job
from slopewise.sources import csv_headers
from slopewise.sources.files import read_csv
from slopewise.sources.formats import filter_valid_records, parse_bodies
from slopewise.sources.loading import load
from slopewise.sources.records import BODY, conform_to_schema
from slopewise.sources.tables import read_lines
from slopewise.storage.folders import output_folder
from slopewise.storage.text_files import write_csv


@job
def body_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load body records into a typed table, mapping fields by position, and quarantine malformed lines."""
    parsed_df = parse_bodies(read_lines(spark, data_dir, "body_lines"))
    return as_bodies(load(parsed_df, output_folder(spark, output_dir, "bodies")))


@job
def body_csv_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line into string columns, mapping fields by name using each file's header.

    Values are not cast, so the result does not match `BODY`: `as_bodies` rejects it and lists the mismatched columns.
    """
    return csv_headers.read_by_header(
        read_lines(spark, data_dir, "body_lines"), BODY.names
    )


@job
def body_csv_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type and count its values by type to show what would prevent a typed read."""
    return csv_headers.profile_types(
        read_lines(spark, data_dir, "body_lines"), BODY.names
    )


@job
def body_color_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate body count, total width and total volume by color, without normalizing color values."""
    return color_totals(read_bodies(spark, data_dir))


@job
def body_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the color and volume of each body."""
    bodies_df = read_bodies(spark, data_dir)
    return bodies_df.select(
        "line_id", "id", "color", volume("width", "height", "depth").alias("volume")
    )


@job
def body_material_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate body count and total volume by material, using the ``volume`` SQL function on the ``bodies`` view."""
    read_bodies(spark, data_dir).createOrReplaceTempView("bodies")
    register_sql_functions(spark)
    return spark.sql(
        """SELECT material, count(*) AS bodies, sum(volume(width, height, depth)) AS total_volume
           FROM bodies GROUP BY material"""
    )


@job
def body_csv_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid body records as CSV files that strict parsers accept, then read them back."""
    folder = output_folder(spark, output_dir, "clean-bodies")
    write_csv(read_bodies(spark, data_dir).select(*BODY.names), folder)
    return read_csv(spark, folder.path, BODY, header=True, multi_line=True)


def as_bodies(df: DataFrame) -> DataFrame:
    """Select line_id and the `BODY` columns. Raise `SchemaMismatchError` if one is missing or has the wrong type."""
    return conform_to_schema(df, BODY, keep=["line_id"])


def read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines as body records."""
    return as_bodies(
        filter_valid_records(parse_bodies(read_lines(spark, data_dir, "body_lines")))
    )


def color_totals(bodies_df: DataFrame) -> DataFrame:
    """Compute `body_color_totals` for any DataFrame that conforms to the `BODY` schema."""
    by_color = as_bodies(bodies_df).groupBy("color")
    return by_color.agg(
        count("*").alias("bodies"),
        F.sum("width").alias("total_width"),
        F.sum(volume("width", "height", "depth")).alias("total_volume"),
    )
