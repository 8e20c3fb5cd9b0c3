"""Skew-tolerant row numbering and positional pairing of two series within each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from slopewise.operators.lookup import join_lookup
from slopewise.operators.skew import SLICE_COUNT_COLUMN, HotGroups
from slopewise.storage.folders import checkpoint


def number_runs(
    df: DataFrame, keys: Sequence[str], run_col: str, output_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each group of a presorted DataFrame.

    A group's rows with the same `run_col` value must be contiguous in one partition, and `run_col` must increase
    from one run to the next. The window is applied only to the per-run row counts.
    """
    indexed = checkpoint(df.withColumn("_sequence", monotonically_increasing_id()))
    runs = indexed.groupBy(*keys, run_col).agg(
        F.min("_sequence").alias("_first"), count("*").alias("_rows")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(run_col)
    ) - col("_rows")
    offsets = runs.select(
        *keys, run_col, "_rows", (preceding_count + 1 - col("_first")).alias("_shift")
    )
    joined = join_lookup(indexed, offsets, [*keys, run_col], "inner", row_count="_rows")
    return joined.select(
        *df.columns, (col("_sequence") + col("_shift")).alias(output_col)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Assign row numbers like a windowed ``row_number``, but distribute each group's sort across tasks."""
    # Break ties by input partition ID so that heavily duplicated sort keys are also spread across partitions.
    tagged = df.withColumn("_origin", spark_partition_id())
    sorted_df = tagged.repartitionByRange(
        *keys, *order, "_origin"
    ).sortWithinPartitions(*keys, *order)
    runs = sorted_df.drop("_origin").withColumn("_run", spark_partition_id())
    return number_runs(runs, keys, "_run", output_col).drop("_run")


def zip_series(
    df: DataFrame,
    keys: Sequence[str],
    is_first: Column,
    order: Sequence[str],
    value: str,
) -> DataFrame:
    """Zip each group's two series, truncating to the shorter. Return the keys, place, first_value and second_value.

    `is_first` assigns each row to a series; rows where it is null are dropped. Regular groups are numbered and paired
    after a single shuffle, while hot groups are numbered by `number_rows`. With no keys, all rows form one group.
    """
    series_keys = [*keys, "_is_first"]
    df = df.where(isnotnull(is_first)).select(
        *dict.fromkeys([*keys, *order, value]), is_first.alias("_is_first")
    )

    def number_with_window(series_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*series_keys).orderBy(*order)
        )
        return series_df.repartition(*keys).withColumn(
            "place", row_number.cast("bigint")
        )

    def pair_rows(numbered_df: DataFrame) -> DataFrame:
        position_window = Window.partitionBy(*keys, "place").orderBy("_is_first")
        pairs = numbered_df.select(
            *keys,
            "place",
            lead(value).over(position_window).alias("first_value"),
            col(value).alias("second_value"),
            lead("_is_first").over(position_window).alias("_has_partner"),
        )
        return pairs.where("_has_partner").drop("_has_partner")

    if not keys:
        return pair_rows(number_rows(df, series_keys, order, "place"))
    hot_groups = HotGroups.among(df, keys)
    if not hot_groups:
        return pair_rows(number_with_window(df))
    marked_df = hot_groups.mark(df)
    regular_df = marked_df.where(isnull(SLICE_COUNT_COLUMN)).drop(SLICE_COUNT_COLUMN)
    hot_df = marked_df.where(isnotnull(SLICE_COUNT_COLUMN)).drop(SLICE_COUNT_COLUMN)
    return pair_rows(number_with_window(regular_df)).union(
        pair_rows(number_rows(hot_df, series_keys, order, "place"))
    )
