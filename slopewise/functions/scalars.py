"""Scalar functions, provided as column expressions and SQL functions."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    coalesce,
    concat_ws,
    degrees,
    length,
    lit,
    regexp_count,
    signum,
    when,
)

from slopewise.functions.columns import ColumnOrName, as_column

_SQL_FUNCTIONS = (
    """datetime_text(date_text STRING, time_text STRING, tz STRING) RETURNS STRING
       RETURN concat_ws(' ', coalesce(date_text, 'null'), coalesce(time_text, 'null'), coalesce(tz, 'null'))""",
    """volume(width DOUBLE, height DOUBLE, depth DOUBLE) RETURNS DOUBLE
       RETURN width * height * depth""",
)


def datetime_text(
    date: ColumnOrName, time: ColumnOrName, timezone: ColumnOrName
) -> Column:
    """Concatenate date, time and time zone verbatim with single spaces. Null parts become the string ``null``."""
    null_placeholder = lit("null")
    return concat_ws(
        " ", *(coalesce(part, null_placeholder) for part in (date, time, timezone))
    )


def volume(width: ColumnOrName, height: ColumnOrName, depth: ColumnOrName) -> Column:
    """Compute the volume of a box."""
    return as_column(width) * as_column(height) * as_column(depth)


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, as in Java or JavaScript. Characters above U+FFFF count twice."""
    return length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))


def clamp_cosine(cosine: ColumnOrName) -> Column:
    """Clamp a cosine to [-1, 1] to correct for floating-point error. Nulls are preserved."""
    return when(F.abs(cosine) > 1, signum(cosine)).otherwise(as_column(cosine))


def angle_degrees(cosine: ColumnOrName) -> Column:
    """Convert a cosine to degrees (0 to 180). For a correlation, this is the angle between the centered vectors."""
    return degrees(acos(clamp_cosine(cosine)))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``datetime_text`` and ``volume`` as temporary SQL functions. Spark inlines them, avoiding UDF overhead."""
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
