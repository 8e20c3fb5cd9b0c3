"""Test how the per-study training stream partitions its rows, and that partitioning does not affect the models."""

import pytest

from slopewise.streaming.training import stream_study_fit
from slopewise.streaming.training_sql import PLANES_OF_DISTINCT_OBSERVATIONS
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    settings,
    write_table,
)


@pytest.fixture
def batch_plans(spark, monkeypatch):
    """Capture the physical plan that aggregates each micro-batch into moments."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = checkpoint(df)
        if "n" in df.columns:
            plans.append(get_physical_plan(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_plan)
    return plans


def make_observation(obs_id: int, study_id: int | None) -> tuple:
    return (
        obs_id,
        study_id,
        None,
        None,
        float(obs_id % 7),
        float(obs_id % 11),
        None,
        float(obs_id % 13),
    )


def write_batches(data_dir, *batches) -> str:
    for batch_id, rows in enumerate(batches):
        write_table(
            data_dir / "observations.parquet" / f"{batch_id}.parquet",
            "observations",
            rows,
        )
    return str(data_dir)


def test_rebalance_colocates_small_studies_and_splits_skewed_study(
    spark, tmp_path, batch_plans
):
    rows = [
        make_observation(obs_id, obs_id % 301 if obs_id % 3 else -1)
        for obs_id in range(9000)
    ]
    data_dir = write_batches(tmp_path, rows[:5000], rows[4000:])
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        assert_same_table(
            stream_study_fit(spark, data_dir),
            run_sql(PLANES_OF_DISTINCT_OBSERVATIONS, data_dir),
        )
    assert len(batch_plans) == 2
    assert all(
        "REBALANCE" in plan and "AQEShuffleRead skewed" in plan for plan in batch_plans
    )


@pytest.mark.parametrize("studies", [3, 2000], ids=["large studies", "single rows"])
def test_rebalance_is_disabled_when_not_beneficial(
    spark, tmp_path, batch_plans, studies
):
    rows = [make_observation(obs_id, obs_id % studies) for obs_id in range(2000)]
    data_dir = write_batches(tmp_path, rows[:1000], rows[1000:])
    assert_same_table(
        stream_study_fit(spark, data_dir),
        run_sql(PLANES_OF_DISTINCT_OBSERVATIONS, data_dir),
    )
    assert ["REBALANCE" in plan for plan in batch_plans] == [True, False]


def test_null_keys_are_retained_and_duplicate_batches_are_ignored(spark, tmp_path):
    null_id_row = (None, *make_observation(0, 1)[1:])
    rows = [
        *(
            make_observation(i, study_id)
            for i, study_id in enumerate([None, None, 0, 1])
        ),
        null_id_row,
        null_id_row,
    ]
    models_df = stream_study_fit(
        spark, write_batches(tmp_path, rows, rows, rows)
    ).orderBy("study_id")
    assert [row[:2] for row in models_df.collect()] == [(None, 2), (0, 1), (1, 2)]
