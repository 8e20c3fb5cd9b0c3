"""Header validation, header-based parsing and type profiling for CSV files, before any schema is applied.

The first line of each file is treated as its header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from slopewise.functions import parsing
from slopewise.functions.columns import is_finite, alias_columns
from slopewise.operators.lookup import join_lookup

_VALUE_TYPES = ("empty", "integer", "decimal", "text")


def check_headers(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return one row per file: file_name, header, verdict (match, reordered, different or missing) and data_lines."""
    expected = lit([name.lower() for name in field_names])
    actual = transform(
        split(parsing.ascii_lower("header"), ","), lambda name: btrim(name, lit(' "'))
    )
    verdict = (
        when(isnull("header"), "missing")
        .when(actual == expected, "match")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("different")
    )
    return _summarize_files(lines).select(
        "file_name", "header", verdict.alias("verdict"), "data_lines"
    )


def read_by_header(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return each data line's line_id and the named fields as strings, located using its file's header.

    A value is null if the field is empty, the line has too few fields, or the name is not in the header.
    """
    header_names = transform(
        parsing.csv_fields("header"),
        lambda field: parsing.ascii_lower(trim(parsing.unquote(field))),
    )
    index_cols = {
        f"{name}_index": (array_position("names", name.lower()) - 1).cast("int")
        for name in field_names
    }
    layouts_df = (
        _summarize_files(lines)
        .withColumn("names", header_names)
        .select("file_name", "data_lines", *alias_columns(index_cols))
    )

    data_df = lines.where((col("line_no") != 1) & ~parsing.is_blank("line"))
    values = {
        name: parsing.null_if_empty(parsing.unquote(get("fields", f"{name}_index")))
        for name in field_names
    }
    return (
        join_lookup(data_df, layouts_df, ["file_name"], row_count="data_lines")
        .withColumn("fields", parsing.csv_fields("line"))
        .select("line_id", *alias_columns(values))
    )


def profile_types(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Count the empty, integer, decimal and text values of each field, by position, and infer its fitting_type.

    Only data lines with exactly one field per name are counted.
    """
    value_type = (
        when(col("text") == "", "empty")
        .when(isnotnull(parsing.to_integer("text")), "integer")
        .when(is_finite(parsing.to_double("text")), "decimal")
        .otherwise("text")
    )
    value_types_df = (
        lines.where(col("line_no") != 1)
        .select(parsing.csv_fields("line").alias("fields"))
        .select(
            posexplode(when(size("fields") == len(field_names), col("fields"))).alias(
                "index", "field"
            )
        )
        .withColumn("text", trim(parsing.unquote(col("field"))))
        .select("index", value_type.alias("kind"))
    )
    all_fields_df = lines.sparkSession.range(len(field_names), numPartitions=1).select(
        col("id").cast("int").alias("index")
    )
    counts = {f"{name}_values": count_if(col("kind") == name) for name in _VALUE_TYPES}
    inferred_type = (
        when(col("text_values") > 0, "string")
        .when(col("decimal_values") > 0, "double")
        .when(col("integer_values") > 0, "bigint")
        .otherwise("string")
    )
    return (
        value_types_df.unionByName(all_fields_df, allowMissingColumns=True)
        .groupBy("index")
        .agg(*alias_columns(counts))
        .select(
            get(lit(list(field_names)), "index").alias("field_name"),
            *counts,
            inferred_type.alias("fitting_type"),
        )
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's header and non-header line count. Pre-aggregating avoids sorting the individual lines."""
    header = when(col("line_no") == 1, col("line"))
    counts_df = lines.groupBy("file_name", header.alias("header")).count()
    return counts_df.groupBy("file_name").agg(
        F.min("header").alias("header"),
        F.sum(when(isnull("header"), col("count")).otherwise(0)).alias("data_lines"),
    )
