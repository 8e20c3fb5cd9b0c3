"""Load parsed lines into a typed table and quarantine the malformed ones.

A single write produces the ``status=good`` and ``status=bad`` partitions, so the input is parsed once and both are
committed atomically. A quarantined line keeps its file name, line number and raw text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from slopewise.sources.formats import BAD, GOOD
from slopewise.storage.folders import Folder

_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")


def prepare_load_rows(parsed_df: DataFrame) -> DataFrame:
    """Select the parsed fields of valid lines and the raw text of malformed ones. Supports streaming DataFrames."""
    status = col("status")
    is_valid = status == GOOD
    field_names = [
        name
        for name in parsed_df.columns
        if name not in (*_LINEAGE_COLUMNS, "file_type", "line", "status")
    ]
    return parsed_df.where(status.isin(GOOD, BAD)).select(
        *_LINEAGE_COLUMNS,
        *(when(is_valid, col(name)).alias(name) for name in field_names),
        when(~is_valid, col("line")).alias("rejected_line"),
        "status",
    )


def load(parsed_df: DataFrame, folder: Folder) -> DataFrame:
    """Write valid records and quarantined lines to a new folder, then read back the valid records."""
    output_df = prepare_load_rows(parsed_df)
    folder.publish(output_df, partition_by=["status"])
    return (
        folder.read(output_df.schema)
        .where(col("status") == GOOD)
        .drop("rejected_line", "status")
    )


def read_quarantine(folder: Folder) -> DataFrame:
    """Read the lines quarantined by a load: line_id, file_name, line_no and rejected_line."""
    df = folder.read(
        "line_id bigint, file_name string, line_no bigint, rejected_line string, status string"
    )
    return df.where(col("status") == BAD).drop("status")
