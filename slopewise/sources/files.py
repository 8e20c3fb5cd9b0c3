"""Readers for text, CSV and JSON files and for in-memory records.

The CSV and JSON readers expect clean input and fail on the first malformed line. For files that may contain malformed
lines, use `read_text_lines` with a parser from `slopewise.sources.formats`.
"""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.operators.lookup import join_lookup
from slopewise.sources.records import conform_to_schema
from slopewise.storage.folders import Folder

# Common extensions for each text file type, optionally followed by a compression suffix.
FILE_TYPES = {"txt": "txt|text", "csv": "csv", "json": "json|jsonl|ndjson"}
_TYPE_PATTERNS = {
    name: rf"(?i)\.({exts})(\.(gz|bz2|zst|lz4|snappy|deflate))?$"
    for name, exts in FILE_TYPES.items()
}


def read_text_lines(
    spark: SparkSession,
    path: str,
    numbered: bool = True,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read the lines of a file, or of all files under a folder, as line_id, file_name, file_type, line_no and line.

    `file_name` is relative to the folder, and `file_type` is one of `FILE_TYPES` or null. `line_no` starts at 1 in
    each file, and `line_id` runs across all files in name order, regardless of how Spark splits them. Both require an
    extra pass to count the lines per split and are only included if `numbered` is set. The line text is not copied.
    `file_filter` is a predicate on file name and type. Excluded files are neither opened nor counted.
    """
    source = Folder(spark, path)
    file_name = col("_metadata.file_name")
    file_type = coalesce(
        *(
            when(file_name.rlike(pattern), name)
            for name, pattern in _TYPE_PATTERNS.items()
        )
    )
    lines = spark.read.text(source.path, recursiveFileLookup=True).select(
        relative_file_path(source).alias("file_name"),
        file_type.alias("file_type"),
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("split"),
    )
    lines = lines if file_filter is None else lines.where(file_filter)
    return _add_line_numbers(lines) if numbered else lines.drop("split")


def relative_file_path(source: Folder) -> Column:
    """Return each row's input file path relative to `source`, or to its parent if `source` is a file."""
    folder_uri = source.uri().rpartition("/")[0] if source.is_file() else source.uri()
    file_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    scheme = r"\A\w+:/*"
    return substr(
        regexp_replace(file_uri, scheme, ""),
        lit(len(re.sub(scheme, "", folder_uri)) + 2),
    )


def list_unknown_type_files(spark: SparkSession, path: str) -> list[str]:
    """List the files under a folder whose extensions match none of the `FILE_TYPES`, without opening them."""
    file_uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return sorted(
        uri
        for uri in file_uris
        if not any(re.search(pattern, uri) for pattern in _TYPE_PATTERNS.values())
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each line as its split's line offset plus its position in the split. Windows process one row per split."""
    lines = lines.withColumn("sequence", monotonically_increasing_id())
    split_keys = ["file_name", "split"]
    splits_df = lines.groupBy(*split_keys).agg(
        F.min("sequence").alias("first"), count("*").alias("size")
    )
    windows = {
        "line_id": Window.orderBy(*split_keys),
        "line_no": Window.partitionBy("file_name").orderBy("split"),
    }
    splits_df = splits_df.withColumns(
        {name: F.sum("size").over(w) - col("size") for name, w in windows.items()}
    )

    position = col("sequence") - col("first") + 1
    input_changed_error = raise_error(
        "the text files changed or were split anew since their lines were counted"
    )
    position = when(position.between(1, col("size")), position).otherwise(
        input_changed_error
    )
    line_number_cols = {name: position + col(name) for name in windows}
    numbered_df = join_lookup(
        lines, splits_df, split_keys, row_count="size"
    ).withColumns(line_number_cols)
    return numbered_df.select("line_id", "file_name", "file_type", "line_no", "line")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = False,
    separator: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files with the given schema. A header must list the schema's fields in order.

    With `multi_line`, quoted fields may contain line breaks, and each file is then read by a single task.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=separator,
        escape='"',
        header=header,
        multiLine=multi_line,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=True,
        mode="FAILFAST",
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share the same header, with every column as a string."""
    return spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines files, inferring the schema from all lines, then conform the result to `schema` if given."""
    df = spark.read.json(path, mode="FAILFAST")
    return df if schema is None else conform_to_schema(df, schema)


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory records, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [dict(zip(struct_type.names, values, strict=True)) for values in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def from_values(spark: SparkSession, values: Iterable, data_type: str) -> DataFrame:
    """Create a small DataFrame with a single ``value`` column from in-memory values."""
    return from_records(spark, zip(values), f"value {data_type}")
