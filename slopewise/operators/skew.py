"""Data skew detection for groups that are too large for a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, xxhash64

from slopewise.sources.literals import literal_table

SLICE_COUNT_COLUMN = "_slices"
MIN_SLICE_ROWS_SETTING = "spark.slopewise.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups and the number of slices to split each one into.

    Groups are identified by a hash of their keys. A hash collision may also split a small group, which is harmless.
    """

    keys: Sequence[str]
    slices_by_hash: dict[int, int]

    @classmethod
    def among(cls, df: DataFrame, keys: Sequence[str]) -> "HotGroups":
        """Detect hot groups by counting the rows per key."""
        return cls.from_sizes(
            df.groupBy(*keys).agg(count("*").alias("_rows")), keys, "_rows"
        )

    @classmethod
    def from_sizes(
        cls, group_sizes: DataFrame, keys: Sequence[str], count_col: str
    ) -> "HotGroups":
        """Detect hot groups from the precomputed row counts in `count_col`.

        Only the k largest groups are collected, where k depends on the number of shuffle partitions rather than on the
        data. The target slice size is at least 1/k of their total row count, which no remaining group can exceed.
        """
        conf = group_sizes.sparkSession.conf
        min_slice_rows = int(
            conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        k = _SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
        candidates = group_sizes.where(col(count_col) > min_slice_rows).select(
            xxhash64(*keys), count_col
        )
        largest = candidates.orderBy(desc(count_col)).take(k)
        slice_rows = max(min_slice_rows, sum(size for _, size in largest) / k)
        return cls(
            keys,
            {
                key_hash: math.ceil(size / slice_rows)
                for key_hash, size in largest
                if size > slice_rows
            },
        )

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``_slices`` column with the slice count for rows in hot groups and null for all other rows."""
        lookup = broadcast(
            literal_table(
                df.sparkSession,
                self.slices_by_hash.items(),
                f"_hash long, {SLICE_COUNT_COLUMN} long",
            )
        )
        return df.join(lookup, xxhash64(*self.keys) == col("_hash"), "left").drop(
            "_hash"
        )
