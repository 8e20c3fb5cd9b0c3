"""Tests for training with any number of features and scoring with saved models."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from slopewise.operators import descent, least_squares
from slopewise.operators.descent import AdaptiveDescent
from slopewise.operators.models import load_model, save_model
from slopewise.plans import pairs, point_descents, point_runs, points
from slopewise.plans.points_sql import LABELLED_POINTS
from slopewise.sources.files import from_records
from slopewise.sources.loading import read_quarantine
from slopewise.storage.folders import Folder
from tests.support import build_line_rows, assert_same_table, run_sql, write_tables


def reference_descent(x, y, step_size, max_steps, with_intercept):
    design_matrix = np.column_stack([x, np.full(len(y), with_intercept)])
    model = np.append(np.zeros(x.shape[1]), with_intercept)
    for step in range(1, max_steps + 1):
        update = (
            step_size
            / np.sqrt(step)
            * (design_matrix @ model - y)
            @ design_matrix
            / len(y)
        )
        model = model - update
        if np.abs(model).max() > 1e9:
            return ["diverged", step, None, None, None]
        converged = step > 1 and np.linalg.norm(update) < 0.001 * max(
            1, np.linalg.norm(model)
        )
        if converged or step == max_steps:
            fit_values = (
                model[:-1].tolist(),
                model[-1],
                np.mean((design_matrix @ model - y) ** 2),
            )
            return [
                "settled" if converged else "limit",
                step,
                *(approx(value, abs=1e-13) for value in fit_values),
            ]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_training_runs_match_reference_descent(
    spark, request, data, as_if_large, tmp_path
):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for count, group in (
        run_sql(LABELLED_POINTS, data_dir).to_pandas().groupby("feature_count")
    ):
        for run_no, run in enumerate(point_runs.TRAINING_RUNS, 1):
            expected[run_no, count] = [
                len(group),
                *reference_descent(
                    np.stack(group.features), group.label.to_numpy(), *run
                ),
            ]
    actual = point_runs.point_training_run(
        spark, data_dir, f"{tmp_path}/models"
    ).collect()
    assert {row[:2]: list(row[2:]) for row in actual} == expected

    saved_models = pq.read_table(tmp_path / "models").to_pylist()
    assert {
        row["model_name"]: (row["step_size"], row["max_steps"], row["with_intercept"])
        for row in saved_models
    } == {
        f"run{run_no}-{count}": point_runs.TRAINING_RUNS[run_no - 1]
        for (run_no, count), (_, outcome, *_) in expected.items()
        if outcome != "diverged"
    }


def test_scoring_applies_least_squares_and_descent_models(spark, sample_dir):
    scored_df = point_runs.point_scoring_run(spark, sample_dir).where(
        "label IS NOT NULL"
    )
    descent_df = scored_df.where("model_name = 'descent'").select(
        "line_id", "label", "prediction"
    )
    assert_same_table(
        descent_df, point_descents.point_descent_predictions(spark, sample_dir)
    )
    metrics = (
        scored_df.where("model_name = 'exact'")
        .selectExpr("count(*)", "avg(pow(label - prediction, 2))")
        .first()
    )
    assert metrics == approx(
        tuple(points.point_least_squares(spark, sample_dir).select("n", "mse").first())
    )


@pytest.mark.parametrize("kind", ["exact", "descent"])
def test_scoring_loads_saved_model_and_quarantines_invalid_lines(spark, tmp_path, kind):
    df = from_records(
        spark,
        [(a, b, 1 + 2 * a + 3 * b) for a in range(3) for b in range(4)],
        "a int, b int, y int",
    )
    fits = {
        "exact": least_squares.fit(df, "y", ["a", "b"]),
        "descent": descent.fit(df, "y", ["a", "b"], AdaptiveDescent()),
    }
    model_dir = Folder(spark, tmp_path / "models")
    save_model(fits[kind], model_dir)
    assert [
        row[0]
        for row in df.select(load_model(model_dir).predict("a", "b") - df.y).collect()
    ] == approx([0] * 12)

    data_dir = write_tables(
        tmp_path,
        point_lines=build_line_rows(
            {"new": ["9,1 1", ",10 0 ", "", "9,1", "?,1 1", ","]}
        ),
    )
    rows = (
        point_runs.point_scoring_run(spark, data_dir, f"{tmp_path}/out", model_dir.path)
        .orderBy("line_id")
        .collect()
    )
    assert [(row.label, row.prediction) for row in rows] == [
        (9, approx(6)),
        (None, approx(21)),
    ]
    assert sorted(
        row.line_no
        for row in read_quarantine(Folder(spark, tmp_path / "out")).collect()
    ) == [4, 5, 6]


def test_underdetermined_model_produces_no_predictions(spark, tmp_path, empty_dir):
    data_dir = write_tables(
        tmp_path, point_lines=build_line_rows({"one": ["1,0 0 0 0 0 0 0 1"]})
    )
    assert [
        row.model_name
        for row in point_runs.point_scoring_run(spark, data_dir).collect()
    ] == ["descent"]
    assert point_runs.point_scoring_run(spark, empty_dir).isEmpty()


def test_fitting_existing_export_matches_original_run(spark, odd_dir, tmp_path):
    expected = pairs.pair_export_descent(spark, odd_dir, f"{tmp_path}/export")
    assert_same_table(
        pairs.pair_export_descent(spark, f"{tmp_path}/export", is_export=True), expected
    )
