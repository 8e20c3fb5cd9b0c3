"""Export DataFrames as text and CSV files."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    floor,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    spark_partition_id,
)

from slopewise.operators.lookup import join_lookup
from slopewise.storage.folders import Folder

LINES_PER_BLOCK = 100_000

_INDEX_SCHEMA = "data_set string, file_name string, n_lines bigint"
# On a mounted file system, Hadoop would write a hidden checksum file next to each of the many small text files.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Spawning two subprocesses per file costs more than passing this many lines through Python.
_SMALL_FILE_MAX_LINES = 500
# The directory name Spark uses for an empty partition value.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_lines(lines: DataFrame, folder: Folder) -> None:
    """Write the ``line`` column to a new folder, partitioned by ``file_name`` as ``bucket=<n>/data_set=<label>``.

    Each label is the sanitized file name followed by a hash of the full name. The Parquet table ``_index`` maps each
    label to its file name and line count. Lines are repartitioned in blocks of ``line_no``, so a large file is
    written in parallel as several sorted parts. Each task writes its own bucket, so the job commit takes one rename
    per task, regardless of the number of files.
    """
    safe_name = left(regexp_replace("file_name", r"[^\w.-]", "_"), lit(40))
    labelled = lines.withColumn(
        "data_set", concat_ws("-", safe_name, left(sha2("file_name", 256), lit(32)))
    )
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = (
        labelled.repartition(
            num_partitions, "data_set", floor(col("line_no") / LINES_PER_BLOCK)
        )
        .withColumn("bucket", spark_partition_id())
        .sortWithinPartitions("bucket", "data_set", "line_no")
        .select("bucket", "data_set", "line")
    )
    index = labelled.groupBy("data_set", "file_name").agg(count("*").alias("n_lines"))
    with folder.appearing_whole() as staging_dir:
        index.write.parquet((staging_dir / "_index").path)
        if staging_dir.starts_process_per_file() and _has_small_files(staging_dir):
            _write_without_hadoop(sorted_lines, staging_dir)
        else:
            writer = sorted_lines.write.mode("append").partitionBy("bucket", "data_set")
            writer.options(**_NO_CHECKSUM_OPTIONS).text(staging_dir.path)


def read_written_lines(folder: Folder) -> DataFrame:
    """Read the output of `write_lines`, returning each ``line`` with its original ``file_name``."""
    label = regexp_extract("_metadata.file_path", r"/data_set=([^/]+)/[^/]+\z", 1)
    lines = folder.spark.read.text(folder.path, recursiveFileLookup=True)
    lines = lines.select(label.alias("data_set"), col("value").alias("line"))
    return join_lookup(
        lines, _read_index(folder), ["data_set"], row_count="n_lines"
    ).select("file_name", "line")


def write_csv(df: DataFrame, folder: Folder) -> None:
    """Write CSV files with a header to a new folder. All fields are quoted to preserve leading and trailing spaces."""
    options = {
        "quoteAll": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    folder.publish(df, file_format="csv", header=True, **options)


def _read_index(folder: Folder) -> DataFrame:
    return (folder / "_index" / "*.parquet").read(_INDEX_SCHEMA)


def _has_small_files(folder: Folder) -> bool:
    (mean_lines,) = _read_index(folder).agg(avg("n_lines")).first()
    return mean_lines is not None and mean_lines <= _SMALL_FILE_MAX_LINES


def _write_without_hadoop(sorted_lines: DataFrame, folder: Folder) -> None:
    """Write sorted lines to a mounted folder in Spark's output layout, bypassing Hadoop.

    Each task attempt writes to its own hidden directory, which is renamed to the bucket only if the attempt succeeds.
    """
    root = folder.mounted_path()

    def write_bucket(bucket: int, rows: Iterator[Row]) -> Iterator[tuple[int, str]]:
        attempt_dir = Path(root, f"_attempt-{TaskContext.get().taskAttemptId()}")
        for label, group_rows in groupby(rows, itemgetter(0)):
            partition_dir = attempt_dir / f"data_set={label or _DEFAULT_PARTITION_NAME}"
            partition_dir.mkdir(parents=True)
            with open(partition_dir / f"part-{bucket:05d}.txt", "xb") as file:
                file.writelines(line for _, line in group_rows)
        if attempt_dir.exists():
            yield bucket, attempt_dir.name

    encoded_lines = sorted_lines.select(
        "data_set", concat_ws("", "line", lit("\n")).cast("binary")
    )
    for bucket, attempt_name in encoded_lines.rdd.mapPartitionsWithIndex(
        write_bucket
    ).collect():
        (folder / attempt_name).move_to(folder / f"bucket={bucket}")
    Path(root, "_SUCCESS").touch()
