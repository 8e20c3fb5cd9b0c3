"""An append-only Parquet table organized by batch ID."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slopewise.storage.folders import Folder


class BatchLog:
    """A table with one folder per batch. Appends are atomic and idempotent."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self._folder = folder
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._part(batch_id).exists()

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it has already been committed."""
        if not self.has(batch_id):
            self._part(batch_id).publish(batch_df)

    def read(self) -> DataFrame:
        """Read all batches as one DataFrame."""
        return self._folder.read_parts(self._folder.names(), self._schema)

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per batch, in descending batch ID order."""
        return (
            (self._folder / name).read(self._schema)
            for name in reversed(self._folder.names())
        )

    def _part(self, batch_id: int) -> Folder:
        return self._folder / f"batch-{batch_id:012d}"
