"""Record schemas and schema validation. Non-nullable fields are treated as required."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MEASUREMENT = (
    StructType()
    .add("id", StringType())
    .add("x1", DoubleType(), nullable=False)
    .add("x2", DoubleType(), nullable=False)
    .add("y", DoubleType(), nullable=False)
)
PAIR = (
    StructType()
    .add("x", DoubleType(), nullable=False)
    .add("y", DoubleType(), nullable=False)
)
PERSON = StructType().add("name", StringType()).add("age", LongType())
STUDENT = (
    StructType()
    .add("name", StringType())
    .add("dept", StringType())
    .add("age", IntegerType(), nullable=False)
)
BODY = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("width", DoubleType(), nullable=False)
    .add("height", DoubleType(), nullable=False)
    .add("depth", DoubleType(), nullable=False)
    .add("material", StringType())
    .add("color", StringType())
)
PURCHASE = (
    StructType()
    .add("purchase_id", LongType(), nullable=False)
    .add("customer_id", LongType())
    .add("date_text", StringType())
    .add("time_text", StringType())
    .add("tz", StringType())
    .add("amount", DoubleType())
)
USER = (
    StructType()
    .add("uid", LongType(), nullable=False)
    .add("full_name", StringType())
    .add("email", StringType())
    .add("age", IntegerType(), nullable=False)
    .add("latitude", DoubleType(), nullable=False)
    .add("longitude", DoubleType(), nullable=False)
    .add("subscribed", BooleanType(), nullable=False)
)
ACTION = (
    StructType()
    .add("uid", LongType(), nullable=False)
    .add("action_code", IntegerType(), nullable=False)
)

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaMismatchError(TypeError):
    """Raised when a DataFrame's columns are incompatible with the expected schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select the columns in `keep`, followed by the schema's fields in their declared order and types.

    Columns are matched by name, case-insensitively as in Spark, and may only be widened. A missing or incompatible
    column raises `SchemaMismatchError` before any row is read. With `strict`, a null in a required field also fails
    the query.
    """
    mismatches = [
        mismatch
        for field in schema
        if (mismatch := _describe_mismatch(df.schema, field))
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    field_cols = []
    for field in schema:
        value = col(field.name).cast(field.dataType)
        if strict and not field.nullable:
            value = coalesce(
                value, raise_error(f"required field '{field.name}' is null")
            )
        field_cols.append(value.alias(field.name))
    return df.select(*keep, *field_cols)


def missing_fields(schema: StructType) -> Column:
    """Return the comma-separated names of a row's null required fields, or an empty string if there are none."""
    return concat_ws(
        ",",
        *(
            when(isnull(field.name), field.name)
            for field in schema
            if not field.nullable
        ),
    )


def _describe_mismatch(schema: StructType, field: StructField) -> str | None:
    actual_types = [
        column.dataType.simpleString()
        for column in schema
        if column.name.lower() == field.name.lower()
    ]
    expected_type = field.dataType.simpleString()
    if len(actual_types) != 1:
        return f"column '{field.name}' is {'ambiguous' if actual_types else 'absent'}"
    if actual_types[0] in (expected_type, "void") or expected_type in _WIDER_TYPES.get(
        actual_types[0], ()
    ):
        return None
    return (
        f"column '{field.name}' is {actual_types[0]} and cannot become {expected_type}"
    )
