"""Jobs for ``people_lines``: names and ages in text, CSV and JSON Lines files.

When reading a folder, each file's format is inferred from its extension. An unrecognized extension raises an error
unless the job's `unknown_as` specifies a fallback format: txt, csv or json.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

from slopewise.registry import job
from slopewise.sources import formats, json_schema
from slopewise.sources.files import FILE_TYPES, list_unknown_type_files
from slopewise.sources.formats import GOOD, filter_valid_records
from slopewise.sources.loading import load
from slopewise.sources.records import PERSON, conform_to_schema
from slopewise.sources.tables import read_lines, text_location
from slopewise.storage.folders import output_folder

log = logging.getLogger(__name__)

PEOPLE_VIEW = "people"
OLDER_THAN_SQL = f"SELECT name, age FROM {PEOPLE_VIEW} WHERE age > :age"


@job
def people_text_fields(
    spark: SparkSession, data_dir: str, unknown_as: str | None = None
) -> DataFrame:
    """Split text lines on commas, dropping trailing empty fields and lines with no remaining fields."""
    # The lookbehind prevents rescanning a long run of commas in the middle of a line from each of its commas.
    content = regexp_replace("line", r"(?<!,),++\z", "")
    non_empty_lines = people_lines(spark, data_dir, "txt", unknown_as).where(
        btrim("line", lit(",")) != ""
    )
    return non_empty_lines.select("line_id", split(content, ",").alias("fields"))


@job
def people_text_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unknown_as: str | None = None,
) -> DataFrame:
    """Load ``name, age`` text files into a typed table, and quarantine lines without an integer age."""
    return _load_people(
        formats.parse_people_text(people_lines(spark, data_dir, "txt", unknown_as)),
        output_dir,
    )


@job
def people_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unknown_as: str | None = None,
) -> DataFrame:
    """Load CSV files of names and ages into a typed table, and quarantine invalid lines. Empty ages become null."""
    return _load_people(
        formats.parse_people_csv(people_lines(spark, data_dir, "csv", unknown_as)),
        output_dir,
    )


@job
def people_json_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unknown_as: str | None = None,
) -> DataFrame:
    """Load JSON Lines files into a typed table, and quarantine invalid person records. Missing values become null."""
    return _load_people(
        formats.parse_people_json(people_lines(spark, data_dir, "json", unknown_as)),
        output_dir,
    )


@job
def people_json_schema(
    spark: SparkSession, data_dir: str, unknown_as: str | None = None
) -> DataFrame:
    """Return each top-level key in the JSON files with its inferred type and non-null count."""
    return json_schema.top_level_fields(
        people_lines(spark, data_dir, "json", unknown_as, numbered=False)
    )


@job
def people_json_inferred_table(
    spark: SparkSession, data_dir: str, unknown_as: str | None = None
) -> DataFrame:
    """Parse the JSON files into a table using a schema inferred from all objects, including nested fields."""
    table = json_schema.parse_with_inferred_schema(
        people_lines(spark, data_dir, "json", unknown_as)
    )
    log.info("Inferred schema:\n%s", table.schema.treeString())
    return table


@job
def people_over_fifty(
    spark: SparkSession,
    data_dir: str,
    use_sql: bool = True,
    unknown_as: str | None = None,
) -> DataFrame:
    """Return people older than 50 from the JSON files, using either Spark SQL or the DataFrame API.

    In both cases, the unfiltered records are registered as the temporary view ``people``.
    """
    people = _read_json_people(spark, data_dir, unknown_as)
    people.createOrReplaceTempView(PEOPLE_VIEW)
    return (
        spark.sql(OLDER_THAN_SQL, {"age": 50})
        if use_sql
        else filter_older_than(people, 50)
    )


@job
def people_count_by_age(
    spark: SparkSession, data_dir: str, unknown_as: str | None = None
) -> DataFrame:
    """Count the people in the JSON files by age. Null ages are grouped into one row."""
    return count_by_age(_read_json_people(spark, data_dir, unknown_as))


@job
def people_sources_merge(
    spark: SparkSession, data_dir: str, unknown_as: str | None = None
) -> DataFrame:
    """Deduplicate people by trimmed name and age, with a record count for each of the three source formats."""
    parsers = {
        "txt": formats.parse_people_text,
        "csv": lambda lines: formats.parse_people_csv(
            lines, age_padding=formats.SPACE_OR_TAB
        ),
        "json": formats.parse_people_json,
    }
    # Apply all three parsers in a single scan. Each parser receives null for lines in other formats.
    rows = people_lines(spark, data_dir, None, unknown_as).select(
        "file_type", "line_no", col("line").alias("text")
    )
    for file_type, parse in parsers.items():
        parsed = parse(
            rows.withColumn("line", when(col("file_type") == file_type, col("text")))
        )
        rows = parsed.select(
            *rows.columns,
            when(col("status") == GOOD, struct("name", "age")).alias(file_type),
        )
    person = coalesce(*parsers)
    people = rows.select(
        "file_type", trim(person["name"]).alias("name"), person["age"].alias("age")
    )
    counts = (
        count_if(col("file_type") == file_type).alias(f"{file_type}_records")
        for file_type in parsers
    )
    return (
        people.where("name != '' AND age IS NOT NULL")
        .groupBy("name", "age")
        .agg(*counts)
    )


def filter_older_than(people: DataFrame, age: int) -> DataFrame:
    """Return the name and age of people older than `age`. DataFrame API equivalent of `OLDER_THAN_SQL`."""
    return people.where(col("age") > age).select("name", "age")


def count_by_age(people: DataFrame) -> DataFrame:
    """Build the `people_count_by_age` result from any DataFrame of people."""
    return people.groupBy("age").agg(count("*").alias("people"))


def people_lines(
    spark: SparkSession,
    data_dir: str,
    file_type: str | None,
    unknown_as: str | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Read lines from files of the given `file_type` (txt, csv or json), or from all files if it is None."""
    if unknown_as not in (None, *FILE_TYPES):
        raise ValueError(
            f"unknown_as must be one of {', '.join(FILE_TYPES)}, not {unknown_as!r}"
        )
    location = text_location(spark, data_dir, "people_lines")
    if (
        location
        and not unknown_as
        and (unknown := list_unknown_type_files(spark, location.path))
    ):
        raise ValueError(
            f"{len(unknown)} files, such as {unknown[0]}, are of no known format; state it as unknown_as"
        )
    resolved_type = coalesce("file_type", lit(unknown_as))
    lines = read_lines(
        spark,
        data_dir,
        "people_lines",
        numbered,
        resolved_type == file_type if file_type else None,
    )
    return lines.withColumn("file_type", resolved_type)


def _read_json_people(
    spark: SparkSession, data_dir: str, unknown_as: str | None
) -> DataFrame:
    lines = people_lines(spark, data_dir, "json", unknown_as, numbered=False)
    return conform_to_schema(
        filter_valid_records(formats.parse_people_json(lines)), PERSON
    )


def _load_people(parsed: DataFrame, output_dir: str | None) -> DataFrame:
    return conform_to_schema(
        load(parsed, output_folder(parsed.sparkSession, output_dir, "people")),
        PERSON,
        keep=["line_id"],
    )
