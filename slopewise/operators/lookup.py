"""Lookup joins that attach per-group values, such as statistics or models, to every row in the group."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from slopewise.functions.columns import quoted, unquoted
from slopewise.operators.skew import SLICE_COUNT_COLUMN, HotGroups
from slopewise.storage.folders import checkpoint

# Spark's 10 MB default is meant for size estimates from compressed files. A measured size allows a higher threshold.
_DEFAULT_BROADCAST_LIMIT = "64m"
_HASH_ENTRY_BYTES = 48
_SALT = "_salt"


class GroupLookup:
    """A lookup table with one row per join key, materialized once for reuse in any number of joins.

    The number of groups grows with the data, so the table's size is measured. It is broadcast only if it fits within
    ``spark.sql.autoBroadcastJoinThreshold`` (64 MB if unset). Otherwise both sides are shuffled, and skewed keys are
    salted to spread them across tasks. If `row_count` names a column holding each group's row count, skewed keys are
    detected from that column, which avoids a separate count.
    """

    def __init__(
        self, lookup_df: DataFrame, keys: Sequence[str], row_count: str | None = None
    ):
        self._groups = checkpoint(lookup_df)
        self._keys = list(map(quoted, keys))
        self._row_count = row_count
        self._strategy = _choose_join_strategy(self._groups)

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup columns to `df` with a null-safe left or inner join."""
        lookup_df, keys = self._groups, self._keys
        if any(
            df.schema[key].dataType != lookup_df.schema[key].dataType
            for key in map(unquoted, keys)
        ):
            raise TypeError(f"the keys {keys} must have the same types on both sides")
        if self._strategy == "broadcast":
            return _join_on_keys(df, broadcast(lookup_df), keys, how)
        skewed = (
            HotGroups.from_sizes(lookup_df, keys, self._row_count)
            if self._row_count
            else HotGroups.among(df, keys)
        )
        if skewed:
            num_salts = coalesce(SLICE_COUNT_COLUMN, lit(1))
            df = (
                skewed.mark(df)
                .withColumn(_SALT, _deterministic_salt(df, keys, num_salts))
                .drop(SLICE_COUNT_COLUMN)
            )
            lookup_df = (
                skewed.mark(lookup_df)
                .withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
                .drop(SLICE_COUNT_COLUMN)
            )
            keys = [*keys, _SALT]
        # Without the hint, Spark could underestimate the table's size and broadcast it anyway.
        return _join_on_keys(df, lookup_df.hint(self._strategy), keys, how).drop(_SALT)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Add the lookup columns to `df`. Without join keys, `lookup_df` is a single row, attached as a scalar subquery."""
    if keys:
        return GroupLookup(lookup_df, keys, row_count).attach_to(df, how)
    lookup_row = lookup_df.select(struct("*")).scalar()
    return (
        df.withColumn("_whole_table", lookup_row)
        .select("*", "_whole_table.*")
        .drop("_whole_table")
    )


def _join_on_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {unquoted(key): f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = reduce(
        operator.and_,
        (equal_null(quoted(key), alias) for key, alias in key_aliases.items()),
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _deterministic_salt(
    df: DataFrame, keys: Sequence[str], num_salts: Column
) -> Column:
    """Return a salt in [0, `num_salts`) that, unlike a random salt, is stable across task retries.

    The first numeric non-key column, usually an ID, spreads distinct rows. The partition ID spreads exact duplicates.
    """
    non_key_fields = df.drop(*map(unquoted, keys)).schema
    numeric_cols = [
        quoted(field.name)
        for field in non_key_fields
        if isinstance(field.dataType, NumericType)
    ]
    return pmod(
        F.hash(*keys, *numeric_cols[:1]).cast("bigint") + spark_partition_id(),
        num_salts,
    )


def _choose_join_strategy(df: DataFrame) -> str:
    """Choose broadcast if the table fits the broadcast limit, shuffle hash if one partition does, or else sort-merge."""
    spark = df.sparkSession
    size = _estimate_size_bytes(df)
    limit = _broadcast_limit(spark)
    if size <= limit:
        return "broadcast"
    return (
        "shuffle_hash"
        if size / int(spark.conf.get("spark.sql.shuffle.partitions")) <= limit
        else "merge"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` as a hash table: per-entry overhead, eight bytes per value and variable-length data."""
    row_bytes = lit(_HASH_ENTRY_BYTES + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        name = quoted(field.name)
        match field.dataType:
            case StringType() | BinaryType():
                row_bytes += zeroifnull(octet_length(name))
            case ArrayType(elementType=NumericType()):
                row_bytes += 16 + 8 * zeroifnull(array_size(name))
            case ArrayType() | MapType() | StructType():
                # An element takes at least three characters as a string, and eight bytes plus a null bit in memory.
                row_bytes += 4 * zeroifnull(octet_length(col(name).cast("string")))
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_LIMIT
    )
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
