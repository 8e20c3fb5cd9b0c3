"""Scalability tests: skewed keys are split, broadcasts are size-checked, and scans read only the required data."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from slopewise.operators.lookup import join_lookup
from slopewise.operators.positions import number_rows, zip_series
from slopewise.operators.selection import top_distinct
from slopewise.plans import (
    bodies,
    measurements,
    observations,
    pairs,
    people,
    points,
    study_errors,
    study_fits,
)
from slopewise.plans.vector_cells import vector_pair_fit
from tests.support import assert_same_table, get_physical_plan, settings

ROW_COUNT = 6000


@pytest.fixture(params=[7, None], ids=["hot key", "hot null"])
def skewed(request, spark):
    """Return a skewed DataFrame in which half of the rows are exact duplicates sharing one hot key."""
    is_hot = col("id") % 2 == 0
    return spark.range(ROW_COUNT, numPartitions=32).select(
        when(is_hot, lit(request.param)).otherwise(100 + col("id") % 1001).alias("key"),
        when(is_hot, 0).otherwise(col("id")).alias("value"),
    )


def max_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / ROW_COUNT
    )


@pytest.mark.parametrize("row_count", ["count", None])
def test_join_splits_hot_key_across_partitions(skewed, as_if_large, row_count):
    joined_df = join_lookup(
        skewed, skewed.groupBy("key").count(), ["key"], row_count=row_count
    )
    assert_same_table(
        joined_df,
        skewed.withColumn("count", count("*").over(Window.partitionBy("key"))),
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_join_splits_hot_key_from_single_input_partition(spark, as_if_large):
    df = spark.range(ROW_COUNT, numPartitions=1).withColumn(
        "key", greatest(col("id") - ROW_COUNT // 2, lit(0))
    )
    assert (
        max_partition_fraction(
            join_lookup(df, df.groupBy("key").count(), ["key"], "inner")
        )
        < 0.25
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    lookup_df = (
        skewed.select("key").distinct().withColumn("text", repeat(lit("x"), 1000))
    )
    for threshold, strategy in [
        ("2MB", "BroadcastHashJoin"),
        ("500k", "ShuffledHashJoin"),
        (1000, "SortMergeJoin"),
    ]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert re.findall(
                r"\w+Join", get_physical_plan(join_lookup(skewed, lookup_df, ["key"]))
            ) == [strategy]


def test_number_rows_splits_hot_key_across_partitions(skewed, as_if_large):
    numbered_df = number_rows(skewed, ["key"], ["value"], "place")
    expected_row_number = (
        row_number().over(Window.partitionBy("key").orderBy("value")).cast("bigint")
    )
    assert_same_table(numbered_df, skewed.withColumn("place", expected_row_number))
    assert max_partition_fraction(numbered_df) < 0.4


def test_ungrouped_zip_truncates_to_shorter_series(spark, as_if_large):
    zipped_df = zip_series(spark.range(100), [], col("id") < 30, ["id"], "id")
    assert sorted(zipped_df.collect()) == [
        (position, position - 1, position + 29) for position in range(1, 31)
    ]


def test_top_distinct_ignores_duplicates(skewed):
    assert [row.value for row in top_distinct(skewed, ["value"], 3).collect()] == [
        0,
        1,
        3,
    ]


def capture_plans(spark, monkeypatch, job, data_dir):
    """Run a job and return the concatenated physical plans of its checkpoints and final result."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    plans.append(get_physical_plan(job(spark, data_dir)))
    return "".join(plans)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (bodies.body_volume, 0),
        (people.people_over_fifty, 0),
        (vector_pair_fit, 0),
        (measurements.multivar_csv_fit, 1),
        (people.people_sources_merge, 1),
        (observations.study_correlation_angles, 1),
        (observations.study_summary, 1),
        (pairs.pair_closed_form_report, 1),
        (pairs.pair_descent_check, 1),
        (points.point_collinearity, 1),
        (study_errors.candidate_line_errors, 1),
        (study_errors.study_holdout_errors, 1),
        (study_fits.study_descent_fits, 1),
        (study_fits.study_nested_fits, 1),
    ],
)
def test_jobs_scan_once_and_shuffle_at_most_once(
    spark, odd_dir, monkeypatch, job, shuffles
):
    plan = capture_plans(spark, monkeypatch, job, odd_dir)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Join|Cartesian|Window|BatchEvalPython", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, monkeypatch):
    plans = capture_plans(spark, monkeypatch, study_fits.study_fit_one, odd_dir)
    assert "struct<study_id:bigint,x1:double,y:double>" in plans
    assert "EqualTo(file_type,json)" in get_physical_plan(
        people.people_count_by_age(spark, odd_dir)
    )


def test_lines_are_parsed_once_regardless_of_fields_used(spark, odd_dir):
    assert (
        get_physical_plan(people.people_over_fifty(spark, odd_dir)).count("parseJson")
        == 1
    )
    assert (
        get_physical_plan(bodies.body_color_totals(spark, odd_dir)).count("split(") == 1
    )
    assert (
        get_physical_plan(points.point_least_squares(spark, odd_dir)).count("split(")
        == 1
    )
