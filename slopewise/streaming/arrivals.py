"""File stream sources and helpers for running streaming queries with the available-now trigger."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from slopewise.session import with_settings
from slopewise.sources.files import relative_file_path
from slopewise.sources.tables import SCHEMAS, read_table, table_location, text_location
from slopewise.storage.folders import Folder

# Cap each micro-batch at this fraction of the table and this many bytes to limit the work lost on interruption.
MAX_BATCH_FRACTION = 0.42
MAX_BATCH_BYTES = 1024**4

_MIN_STAGED_FILES = 6
_MAX_ROWS_PER_STAGED_FILE = 200_000
_FAST_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Keep state on executor disk rather than on the heap, and upload only each batch's changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, folder: Folder
) -> DataFrame:
    """Read an input table as a stream, for a job that stores its checkpoint in `folder`.

    A directory table is read in place, and files added later are picked up by the next run. Spark cannot split a file
    across micro-batches, so a single-file table is first staged as several files. If that file changes afterwards,
    its new rows cannot be identified and a ValueError is raised.
    """
    table = table_location(spark, data_dir, name)
    source = folder / f"arrivals-{table.version()}" if table.is_file() else table
    if any(
        entry.startswith("arrivals") and (folder / entry).path != source.path
        for entry in folder.names()
    ):
        raise ValueError(
            f"{table.path} has changed since the stream in {folder.path} began; "
            "start anew in another output folder, or keep a growing table as a folder of files"
        )
    if table.is_file() and not source.exists():
        df = read_table(spark, data_dir, name)
        rows_per_file = min(
            math.ceil(df.count() / _MIN_STAGED_FILES), _MAX_ROWS_PER_STAGED_FILE
        )
        source.publish(df, maxRecordsPerFile=rows_per_file, **_FAST_WRITE_OPTIONS)
    return (
        _create_rate_limited_reader(source).schema(SCHEMAS[name]).parquet(source.path)
    )


def read_line_stream(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, str]:
    """Return a stream of ``file_name`` and ``line`` from text files read in place, and a label identifying the source.

    The label changes when a single-file table is replaced, since that makes it a new source.
    """
    if text_dir := text_location(spark, data_dir, name):
        lines = _create_rate_limited_reader(text_dir).text(
            text_dir.path, recursiveFileLookup=True
        )
        return (
            lines.select(
                relative_file_path(text_dir).alias("file_name"),
                col("value").alias("line"),
            ),
            "texts",
        )
    table = table_location(spark, data_dir, name)
    # Spark can stream a single file only if its path is a glob pattern.
    path, label = (
        (f"{table.path[:-1]}[t]", f"file-{table.version()}")
        if table.is_file()
        else (table.path, "table")
    )
    return (
        _create_rate_limited_reader(table)
        .schema(SCHEMAS[name])
        .parquet(path)
        .select("file_name", "line"),
        label,
    )


def run_available_now(writer: DataStreamWriter, folder: Folder) -> None:
    """Run a streaming query until all available data is processed, storing its checkpoint in `folder`."""
    with with_settings(folder.spark, _ROCKSDB_STATE_CONF):
        query = (
            writer.option("checkpointLocation", (folder / "progress").path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], folder: Folder
) -> None:
    """Call `run_available_now` with a foreachBatch sink. A failed batch is replayed with the same data and id."""
    run_available_now(stream.writeStream.foreachBatch(process_batch), folder)


@contextmanager
def splitting_hot_partitions(batch: DataFrame) -> Iterator[None]:
    """Temporarily enable AQE to split skewed shuffle partitions, which Spark otherwise never does in stateful streams.

    The batch's session is private to the stream, so this needs no lock and can stay active for a whole job.
    """
    conf = batch.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _AQE_NO_COALESCE_CONF}
    try:
        for name, value in _AQE_NO_COALESCE_CONF.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def _create_rate_limited_reader(source: Folder) -> DataStreamReader:
    batch_bytes = (
        min(math.ceil(source.size() * MAX_BATCH_FRACTION), MAX_BATCH_BYTES)
        or MAX_BATCH_BYTES
    )
    return source.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
