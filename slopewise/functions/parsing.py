"""Expressions for splitting lines into fields and strictly parsing numbers.

Spark's built-in casts are lenient: they accept ``1d``, ``0x1p3``, ``NaN`` and padded strings as numbers. These
expressions return null for anything but plain decimal strings, so malformed lines are detected without failing the job.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    startswith,
    translate,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from slopewise.functions.columns import ColumnOrName, as_column

# A string limited to these characters casts to a double if and only if it is a decimal number. Checking the characters
# and letting the cast validate the syntax is about three times as fast as a regex for the full grammar.
DECIMAL_CHARACTERS = "-+.0123456789eE"

# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_CSV_QUOTING = r'\A"|"\z|"(")'


def to_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or return null if invalid. Values that overflow become infinite."""
    has_valid_chars = regexp_like(text, lit(rf"\A[{DECIMAL_CHARACTERS}]+\z"))
    return when(has_valid_chars, as_column(text).try_cast("double"))


def to_integer(text: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as `integer_type`, or return null if invalid or out of range."""
    return when(
        regexp_like(text, lit(r"\A[-+]?[0-9]+\z")),
        as_column(text).try_cast(integer_type),
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is empty or contains only spaces."""
    return trim(text) == ""


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. The slower regex runs only on lines that contain a quote."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(contains(line, lit('"')), quote_aware_fields).otherwise(
        split(line, ",")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by `csv_fields` and unescape doubled quotes."""
    return when(
        startswith(field, lit('"')), regexp_replace(field, _CSV_QUOTING, "$1")
    ).otherwise(field)


def parse_json_envelope(line: ColumnOrName) -> Column:
    """Parse a JSON line into a variant envelope for `unwrap_json_envelope`.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the line is wrapped in an
    array followed by its own hash: the hash is the second element only if the line contains exactly one value.
    """
    return try_parse_json(
        concat(lit("["), line, lit(","), xxhash64(line).cast("string"), lit("]"))
    )


def unwrap_json_envelope(
    envelope: ColumnOrName, line: ColumnOrName, target_type: str
) -> Column:
    """Extract the value as `target_type`. Return null unless the line is exactly one JSON value castable to that type."""
    is_single_value = try_variant_get(envelope, "$[1]", "bigint") == xxhash64(line)
    return when(is_single_value, try_variant_get(envelope, "$[0]", target_type))
