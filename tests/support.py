"""Test helpers for writing input tables, querying them with DuckDB and comparing results."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.operators.skew import MIN_SLICE_ROWS_SETTING
from slopewise.sources.tables import SCHEMAS

# Force large-data code paths on small inputs: no broadcasts, salted joins, many tasks and many Arrow batches.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    MIN_SLICE_ROWS_SETTING: 5,
}

RELATIVE_TOLERANCE = 1e-8
ABSOLUTE_TOLERANCE = 1e-9
# Near 0 and 180 degrees, an error of 1e-16 in the cosine changes the angle by about 1e-6 degrees.
ANGLE_TOLERANCE = 1e-3


def write_table(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write one Parquet file per table to `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def build_line_rows(
    files: dict[str, Sequence[str | None]], with_file_type: bool = False
) -> list[tuple]:
    """Build one row per line of each file. A None entry is skipped, leaving a gap in the file's line numbers."""
    numbered_lines = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        (
            line_id,
            name,
            line_no,
            line,
            *([name.rpartition(".")[2]] if with_file_type else []),
        )
        for line_id, (name, line_no, line) in enumerate(numbered_lines, -3)
        if line is not None
    ]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            path_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{path_glob}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        for name, value in row.items():
            tolerance = (
                ANGLE_TOLERANCE if name == "angle_degrees" else ABSOLUTE_TOLERANCE
            )
            assert _is_close(
                value, expected_row[name], tolerance
            ), f"{name} differs: {row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value)
        for value in row.values()
        if value is not None and not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value:.5g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
