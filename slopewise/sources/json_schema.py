"""Schema inference for JSON Lines. Scans every line and skips those that are not a single JSON object."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    every,
    explode,
    inline,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    schema_of_variant_agg,
    when,
)
from pyspark.sql.types import StructType

from slopewise.functions.columns import with_optimizer_barrier
from slopewise.sources.formats import filter_valid_records, parse_json_objects

# Matches one token of a variant schema string: a field name with its colon, or a type that must be mapped to a
# supported column type.
_SCHEMA_TOKEN = re.compile(
    r"(?:`(?:[^`]|``)*`|\w+):|(OBJECT<>|OBJECT|VARIANT|VOID|DECIMAL)(?:\(\d+,\d+\))?"
)
_COLUMN_TYPES = {
    "OBJECT<>": "STRING",
    "OBJECT": "STRUCT",
    "VARIANT": "STRING",
    "VOID": "STRING",
    "DECIMAL": "DOUBLE",
}
# Matches any JSON string, capturing it in group 1 only if it is an object key.
_KEY_OR_STRING = r'''("(?:[^"\\]++|\\.)*+")\s*:|"(?:[^"\\]++|\\.)*+"'''


def top_level_fields(lines: DataFrame) -> DataFrame:
    """Return one row per top-level key: field_name, the inferred_type for all its values, and its non-null count."""
    members_df = filter_valid_records(parse_json_objects(lines)).select(
        explode(col("document").cast("map<string, variant>")).alias(
            "field_name", "value"
        )
    )
    value_type = nullif(
        regexp_extract(schema_of_variant("value"), "[A-Z]+", 0), lit("VOID")
    )
    type_col = col("kind")
    inferred_type = (
        when(every(type_col == "BIGINT"), "bigint")
        .when(every(type_col.isin("BIGINT", "DECIMAL", "DOUBLE")), "double")
        .when(every(type_col == "BOOLEAN"), "boolean")
        .when(every(type_col == "OBJECT"), "struct")
        .when(every(type_col == "ARRAY"), "array")
        .otherwise("string")
    )
    return (
        members_df.select(
            "field_name", with_optimizer_barrier(value_type.alias("kind"))
        )
        .groupBy("field_name")
        .agg(inferred_type.alias("inferred_type"), F.count(type_col).alias("filled"))
    )


def parse_with_inferred_schema(lines: DataFrame, max_keys: int = 10_000) -> DataFrame:
    """Parse JSON objects into line_id and one column per key, with nested objects as structs.

    A key with mixed value types becomes a string column. A name that collides case-insensitively with an earlier one
    gets underscores appended. Raises `ValueError` before inferring a schema if the approximate distinct key count
    exceeds `max_keys`, e.g. when objects are keyed by ID.
    """
    keys_df = lines.select(
        explode(regexp_extract_all("line", lit(_KEY_OR_STRING), 1)).alias("key")
    )
    if (count := keys_df.agg(approx_count_distinct("key")).first()[0]) > max_keys:
        raise ValueError(
            f"about {count} different keys are too many for a table; see top_level_fields for a listing"
        )
    documents_df = filter_valid_records(parse_json_objects(lines))
    merged_schema = documents_df.select(schema_of_variant_agg("document")).first()[0]
    if merged_schema in ("VOID", "OBJECT<>"):
        return documents_df.select("line_id")
    schema = StructType.fromDDL(
        _SCHEMA_TOKEN.sub(
            lambda token: _COLUMN_TYPES.get(token[1], token[0]), merged_schema
        )
    )
    parsed_df = documents_df.select(
        "line_id", inline(array(col("document").try_cast(schema)))
    )
    return parsed_df.toDF(*_deduplicate_names(parsed_df.columns))


def _deduplicate_names(names: list[str]) -> list[str]:
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())
