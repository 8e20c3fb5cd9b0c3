"""Tests for writing lines to one text file per data set."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, lit, unhex, when

from slopewise.sources.files import from_records
from slopewise.storage.folders import Folder
from slopewise.storage.text_files import (
    LINES_PER_BLOCK,
    read_written_lines,
    write_lines,
)

LINES_SCHEMA = "file_name string, line_no bigint, line string"
EDGE_CASE_LINES = [
    ("a.txt", 2, "second"),
    ("a.txt", 1, "first"),
    ("a.txt", 2, "second"),
    ("a.txt", None, "without a number"),
    *(("long.txt", block * LINES_PER_BLOCK, f"block {block}") for block in range(20)),
    ("d=2025/données (1).txt", 1, "é 😀"),
    ("", 1, ""),
    ("null line", 1, None),
    (None, 1, "without a name"),
]


@pytest.fixture
def without_native_library(monkeypatch):
    """Simulate a missing native library, which makes Hadoop spawn a process for every file."""
    monkeypatch.setattr(
        Folder, "starts_process_per_file", lambda folder: True, raising=False
    )


def read_part_files(folder: Path) -> dict[Path, bytes]:
    return {
        file.parent.relative_to(folder): file.read_bytes()
        for file in folder.rglob("part-*.txt")
    }


@pytest.mark.parametrize("files, uses_hadoop", [(200, False), (2, True)])
def test_only_small_files_bypass_hadoop(
    spark, tmp_path, monkeypatch, without_native_library, files, uses_hadoop
):
    original_text, calls = DataFrameWriter.text, []
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda writer, path: calls.append(path) or original_text(writer, path),
    )
    lines_df = from_records(
        spark, [(str(i % files), i, str(i)) for i in range(4000)], LINES_SCHEMA
    )
    folder = Folder(spark, tmp_path / "texts")
    write_lines(lines_df, folder)
    assert bool(calls) == uses_hadoop
    assert sorted(read_written_lines(folder).collect()) == sorted(
        lines_df.drop("line_no").collect()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_LINES, []], ids=["odd lines", "no lines"])
def test_direct_write_matches_spark_writer_output(spark, tmp_path, monkeypatch, rows):
    # Inject a synthetic invalid UTF-8 byte into one line.
    corrupted_line = concat(
        "line",
        when(col("line") == "first", unhex(lit("ff")).cast("string")).otherwise(""),
    )
    lines_df = from_records(spark, rows, LINES_SCHEMA).withColumn(
        "line", corrupted_line
    )
    direct_dir = tmp_path / "100% plain" / "texts"
    spark_dir = tmp_path / "by spark"
    for path in (direct_dir, spark_dir):
        monkeypatch.setattr(
            Folder,
            "starts_process_per_file",
            lambda folder, is_direct=path == direct_dir: is_direct,
        )
        write_lines(lines_df, Folder(spark, f"file://{path}"))

    assert read_part_files(direct_dir) == read_part_files(spark_dir)
    assert sum(
        content.count(b"\n") for content in read_part_files(direct_dir).values()
    ) == len(rows)
    assert sorted(entry.name for entry in direct_dir.iterdir()) == sorted(
        entry.name for entry in spark_dir.iterdir()
    )
    assert pq.read_table(direct_dir / "_index").sort_by("data_set") == pq.read_table(
        spark_dir / "_index"
    ).sort_by("data_set")


def test_task_retry_does_not_duplicate_lines(
    spark, tmp_path, monkeypatch, without_native_library
):
    original_collect = RDD.collect
    folder = Folder(spark, tmp_path / "texts")
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: original_collect(rdd) and original_collect(rdd)
    )
    write_lines(from_records(spark, EDGE_CASE_LINES, LINES_SCHEMA), folder)
    assert read_written_lines(folder).count() == len(EDGE_CASE_LINES)
