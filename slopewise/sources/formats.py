"""Parsers for the line formats of the input files.

Each parser takes a DataFrame with raw text in ``line`` and adds the typed fields and a ``status``: good, bad, blank or
header. Field values are only meaningful when the status is good. All parsers also support streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    regexp_like,
    replace,
    rtrim,
    schema_of_variant,
    size,
    split,
    startswith,
    trim,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from slopewise.functions import parsing
from slopewise.functions.columns import with_optimizer_barrier, is_finite
from slopewise.sources.records import (
    BODY,
    MEASUREMENT,
    PAIR,
    PERSON,
    STUDENT,
    SchemaMismatchError,
)

GOOD = "good"
BAD = "bad"
BLANK = "blank"
HEADER = "header"
SPACE, SPACE_OR_TAB = " ", " \t"

_JSON_MEMBERS = "map<string, variant>"


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from a parser's output, dropping the line and status columns."""
    return parsed_df.where(col("status") == GOOD).drop("line", "status")


def parse_csv(
    lines: DataFrame, schema: StructType, has_header: bool = False, padding: str = SPACE
) -> DataFrame:
    """Parse CSV lines that have exactly the schema's fields, matching by position regardless of any header.

    Strings are unquoted but not trimmed, and become null if empty. A number may be surrounded by the `padding`
    characters, and may be empty only if its field is nullable.
    """
    field_cols = {}
    is_valid = size("fields") == len(schema)
    for index, field in enumerate(schema):
        text = parsing.unquote(get("fields", index))
        if field.dataType == StringType():
            field_cols[field.name] = parsing.null_if_empty(text)
            if not field.nullable:
                is_valid &= _has_valid_value(field)
        else:
            text = _trim_padding(text, padding)
            field_cols[field.name] = _number(text, field)
            is_valid &= (
                (_has_valid_value(field) | (text == ""))
                if field.nullable
                else _has_valid_value(field)
            )
    return _classify_lines(
        lines,
        [{"fields": parsing.csv_fields("line")}, field_cols],
        is_valid,
        has_header=has_header,
    )


def parse_delimited(
    lines: DataFrame,
    schema: StructType,
    separator: str,
    padding: str = "",
    is_blank: Column | None = None,
) -> DataFrame:
    """Parse delimited lines with no header or quoting. All schema fields must be present; extra fields are ignored.

    `separator` is a regular expression. Strings are kept verbatim. A number may be surrounded by the `padding`
    characters, and may not be empty.
    """
    field_cols = {}
    is_valid = size("fields") >= len(schema)
    for index, field in enumerate(schema):
        text = get("fields", index)
        if field.dataType == StringType():
            field_cols[field.name] = text
        else:
            field_cols[field.name] = _number(_trim_padding(text, padding), field)
            is_valid &= _has_valid_value(field)
    return _classify_lines(
        lines,
        [{"fields": split("line", separator, len(schema) + 1)}, field_cols],
        is_valid,
        is_blank,
    )


def parse_measurements(lines: DataFrame) -> DataFrame:
    """Parse headerless CSV with a string id and numeric x1, x2 and y."""
    return parse_csv(lines, MEASUREMENT)


def parse_bodies(lines: DataFrame) -> DataFrame:
    """Parse CSV with a header: an integer id, width, height, depth, material and color."""
    return parse_csv(lines, BODY, has_header=True)


def parse_people_csv(lines: DataFrame, age_padding: str = SPACE) -> DataFrame:
    """Parse ``name,age`` CSV with a header. The age may be empty."""
    return parse_csv(lines, PERSON, has_header=True, padding=age_padding)


def parse_people_text(lines: DataFrame) -> DataFrame:
    """Parse plain-text ``name, age`` lines. A line containing only commas is treated as blank."""
    return parse_delimited(
        lines, PERSON, ",", SPACE_OR_TAB, is_blank=btrim("line", lit(",")) == ""
    )


def parse_students(lines: DataFrame) -> DataFrame:
    """Parse tab-separated name, dept and age (a 32-bit integer)."""
    return parse_delimited(lines, STUDENT, "\t")


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse numeric x and y separated by a single space."""
    return parse_delimited(lines, PAIR, " ")


def parse_points(
    lines: DataFrame, feature_count: int | None = None, needs_label: bool = True
) -> DataFrame:
    """Parse ``label,f1 f2 ...`` into a label and a feature array, which must have size `feature_count` if given.

    If `needs_label` is false, an empty label is allowed and becomes null.
    """
    digits = parsing.DECIMAL_CHARACTERS
    is_unlabelled = lit(not needs_label) & startswith("line", lit(","))
    text = when(is_unlabelled, concat(lit("0"), "line")).otherwise(col("line"))
    matches_format = regexp_like(text, lit(rf"\A[{digits}]+,[{digits}][{digits} ]*\z"))
    fields = split(replace(rtrim(text), lit(","), lit(" ")), " ")
    numbers = when(matches_format, fields.try_cast("array<double>"))
    actual_count = size("numbers") - 1
    field_cols = {
        "label": when(~is_unlabelled, get("numbers", 0)),
        "features": F.slice("numbers", 2, actual_count),
    }

    # array_contains returns null rather than false if the array contains a null, i.e. a non-numeric field.
    is_valid = ~array_contains("numbers", float("nan")) & is_finite(
        array_min("numbers"), array_max("numbers")
    )
    if feature_count is not None:
        is_valid &= actual_count == feature_count
    return _classify_lines(lines, [{"numbers": numbers}, field_cols], is_valid)


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Parse one JSON object per line into the variant column ``document``."""
    field_cols = {
        "document": parsing.unwrap_json_envelope("envelope", "line", "variant")
    }
    is_object = isnotnull("document") & regexp_like("line", lit(r"\A\s*\{"))
    return _classify_lines(
        lines,
        [{"envelope": parsing.parse_json_envelope("line")}, field_cols],
        is_object,
    )


def parse_people_json(lines: DataFrame) -> DataFrame:
    """Parse JSON objects with an optional string name and an optional integer-literal age (not "41" or 41.0)."""
    members = parsing.unwrap_json_envelope("envelope", "line", _JSON_MEMBERS)
    name = col("members")["name"]
    age = col("members")["age"]
    field_cols = {"name": name.try_cast("string"), "age": age.try_cast("bigint")}
    is_valid = (
        isnotnull("members")
        & _is_null_or_type(name, "STRING")
        & _is_null_or_type(age, "BIGINT")
    )
    return _classify_lines(
        lines,
        [
            {"envelope": parsing.parse_json_envelope("line")},
            {"members": members},
            field_cols,
        ],
        is_valid,
    )


def _classify_lines(
    lines: DataFrame,
    steps: Sequence[Mapping[str, Column]],
    is_valid: Column,
    is_blank: Column | None = None,
    has_header: bool = False,
) -> DataFrame:
    """Add each step's columns in order, then return the input columns, the last step's columns and the status."""
    parsed_df = lines
    for step in steps:
        parsed_df = parsed_df.withColumns(dict(step))
    is_blank = parsing.is_blank("line") if is_blank is None else is_blank
    status = when(is_valid, GOOD).when(is_blank, BLANK).otherwise(BAD)
    if has_header:
        status = when(col("line_no") == 1, HEADER).otherwise(status)
    return parsed_df.select(
        *lines.columns, with_optimizer_barrier(*steps[-1], status.alias("status"))
    )


def _trim_padding(text: Column, padding: str) -> Column:
    if padding == SPACE:
        return trim(text)
    return btrim(text, lit(padding)) if padding else text


def _number(text: Column, field: StructField) -> Column:
    if field.dataType == DoubleType():
        return parsing.to_double(text)
    if isinstance(field.dataType, IntegralType):
        return parsing.to_integer(text, field.dataType.simpleString())
    raise SchemaMismatchError(
        f"field '{field.name}' must be a string, an integer or a double to be read from text"
    )


def _has_valid_value(field: StructField) -> Column:
    return (
        is_finite(field.name)
        if field.dataType == DoubleType()
        else isnotnull(field.name)
    )


def _is_null_or_type(variant: Column, type_name: str) -> Column:
    return coalesce(schema_of_variant(variant), lit("VOID")).isin(type_name, "VOID")
