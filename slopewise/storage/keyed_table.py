"""A Parquet table with one row per key, maintained through idempotent batch upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slopewise.operators.lookup import join_lookup
from slopewise.storage.folders import Folder

MAX_PENDING_BATCHES = 32


class KeyedTable:
    """A merge-on-read table that applies each batch exactly once.

    `merge` reduces rows of the table's schema to one row per key, and its result must not depend on batch boundaries.
    Each batch commits one folder, so an interrupted write leaves the previous state readable and intact.
    Batches are stored as ``<id>-changes`` until the changes reach half the size of the snapshot; the next batch then
    compacts everything into ``<id>-snapshot``. This avoids rewriting a large table for every small batch.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._folder = folder
        self._schema = schema
        self._merge = merge

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        names = self._folder.names()
        return int(names[-1].partition("-")[0]) if names else -1

    def upsert(self, df: DataFrame, batch_id: int, is_merged: bool = False) -> None:
        """Upsert a batch, skipping it if it is already committed. Batch ids must be strictly increasing.

        Set `is_merged` if the input already has one row per key, which avoids a shuffle.
        """
        if batch_id <= self.last_batch():
            return
        parts = self._current_parts()
        if parts and self._is_due_for_snapshot(parts):
            kind = "snapshot"
            output_df = self._merge(
                df.unionByName(self._folder.read_parts(parts, self._schema))
            )
        else:
            kind = "changes" if parts else "snapshot"
            output_df = df if is_merged else self._merge(df)
        (self._folder / f"{batch_id:012d}-{kind}").publish(output_df)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, optionally filtered to the distinct keys in `among` before any shuffle."""
        parts = self._current_parts()
        df = self._folder.read_parts(parts, self._schema)
        if among is not None and parts:
            df = join_lookup(df, among, among.columns, "inner")
        return self._merge(df) if len(parts) > 1 else df

    def superseded(self) -> list[str]:
        """Return the paths superseded by the latest snapshot. They are left in place for in-flight readers."""
        names = self._folder.names()
        return [(self._folder / name).path for name in names[: _latest_snapshot(names)]]

    def _current_parts(self) -> list[str]:
        names = self._folder.names()
        return names[_latest_snapshot(names) :]

    def _is_due_for_snapshot(self, parts: list[str]) -> bool:
        snapshot_bytes, *change_bytes = ((self._folder / name).size() for name in parts)
        return (
            len(change_bytes) >= MAX_PENDING_BATCHES
            or 2 * sum(change_bytes) >= snapshot_bytes
        )


def _latest_snapshot(names: list[str]) -> int:
    return max(
        (index for index, name in enumerate(names) if name.endswith("-snapshot")),
        default=0,
    )
