"""Interval merging for the spans of each document."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans from ``start`` to ``end`` (exclusive) for each ``key``.

    The result has ``key``, ``spans`` (a sorted array of start/end structs) and ``covered``, their total length.
    """
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    with_run = spans.select(
        "key", "start", "end", when(is_run_start, col("start")).alias("run")
    )
    with_run = with_run.withColumn("run", F.max("run").over(window))
    merged = with_run.groupBy("key", col("run").alias("start")).agg(
        F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("covered"),
    )
