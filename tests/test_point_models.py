"""Compare labelled-point models that cannot be expressed in SQL against NumPy reference implementations."""

import logging
from typing import NamedTuple

import numpy as np
import pytest
from pytest import approx

from slopewise.operators.descent import AdaptiveDescent
from slopewise.plans import point_descents, points
from slopewise.plans.points_sql import POINTS
from slopewise.streaming.training import stream_point_descent
from tests.support import build_line_rows, assert_same_table, run_sql, write_tables

SYNTHETIC_CASES = [
    "degenerate",
    "nearly collinear",
    "faint signal",
    "badly scaled",
    "timestamp",
    "few",
    "one",
]
WEIGHTS = [f"w{number}" for number in range(1, 9)]


class Points(NamedTuple):
    data_dir: str
    line_id: np.ndarray
    file_name: np.ndarray
    x: np.ndarray
    y: np.ndarray


def read_points(data_dir):
    table = run_sql(f"SELECT * FROM {POINTS} ORDER BY line_id", data_dir).to_pydict()
    return Points(
        data_dir,
        *(
            np.array(table[name])
            for name in ("line_id", "file_name", "features", "label")
        ),
    )


def write_points(folder, x, y):
    lines = [
        f"{label!r},{' '.join(map(repr, features))}"
        for features, label in zip(x.tolist(), y.tolist())
    ]
    return read_points(
        write_tables(folder, point_lines=build_line_rows({"points.data": lines}))
    )


def generate_points(kind):
    rng = np.random.default_rng(3)
    x = rng.normal(size=({"one": 1, "few": 6}.get(kind, 400), 8))
    y = x @ np.arange(8) + 5 + rng.normal(size=len(x))
    if kind == "degenerate":
        x[:, 0], x[:, 1] = 0.1, 2 * x[:, 2] - x[:, 3]
    if kind == "nearly collinear":
        x[:, 1:6:2] = x[:, 0:6:2] + [1e-4, 3e-4, 9e-4] * x[:, 1:6:2]
        y = x @ np.arange(8) + rng.normal(size=len(x))
    if kind in ("faint signal", "signal near rounding"):
        x[:, 3] = x[:, 2] + (5e-7 if kind == "faint signal" else 1e-12) * x[:, 3]
    if kind == "timestamp":
        x[:, 7] = 1.7e9 + 10 * x[:, 7]
    if kind == "badly scaled":
        x[:, 5] = x[:, 4] + 1e-2 * x[:, 5]
        x = x * [1e-4, 1e4, 1, 1, 1, 1, 1, 1] + [0, 0, 5e6, 0, 0, 0, 0, 0]
    return x, y


@pytest.fixture(scope="module", params=["sample", "odd", *SYNTHETIC_CASES])
def data(request, spark, sample_dir, odd_dir, tmp_path_factory):
    if request.param in ("sample", "odd"):
        return read_points(sample_dir if request.param == "sample" else odd_dir)
    return write_points(
        tmp_path_factory.mktemp("points"), *generate_points(request.param)
    )


def fit_reference_model(x, y):
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    weights = (
        np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-10)[0]
        / scale
    )
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def error(model, x, y):
    return np.mean((x @ model[:-1] + model[-1] - y) ** 2)


def is_determined(x):
    return (
        len(x) > 8
        and np.ptp(x, axis=0).all()
        and np.linalg.det(np.corrcoef(x.T)) >= 1e-8
    )


def extract_coefficients(row):
    return [row[name] for name in (*WEIGHTS, "intercept")]


def check_reported_mse(row, data):
    assert row.n == len(data.y)
    assert row.mse == approx(
        error(np.array(extract_coefficients(row)), data.x, data.y), rel=1e-6, abs=1e-9
    )
    return error(fit_reference_model(data.x, data.y), data.x, data.y)


def test_least_squares(spark, data):
    (row,) = points.point_least_squares(spark, data.data_dir).collect()
    model = fit_reference_model(data.x, data.y)
    expected = (
        approx([*model, error(model, data.x, data.y)], rel=1e-6)
        if is_determined(data.x)
        else [None] * 10
    )
    assert (row.n, [*extract_coefficients(row), row.mse]) == (len(data.y), expected)


def test_collinearity(spark, data):
    rows = points.point_collinearity(spark, data.data_dir).orderBy("feature").collect()
    assert [row.feature for row in rows] == points.feature_names(8)
    for index, row in enumerate(rows):
        if not is_determined(data.x):
            assert row[1:] == (None, None, None)
            continue
        other_features = np.delete(data.x, index, axis=1)
        feature = data.x[:, index]
        unexplained_ratio = (
            error(fit_reference_model(other_features, feature), other_features, feature)
            / feature.var()
        )
        angle = np.degrees(np.arccos(np.sqrt(1 - unexplained_ratio)))
        assert row[1:] == approx(
            (1 - unexplained_ratio, 1 / unexplained_ratio, angle), rel=1e-6
        )


def test_cross_validation(spark, data):
    rows = points.point_cross_validation(spark, data.data_dir).orderBy("fold").collect()
    assert [row.fold for row in rows] == [0, 1, 2, 3, 4]
    for row in rows:
        is_test = data.line_id % 5 == row.fold
        assert (row.train_n, row.test_n) == ((~is_test).sum(), is_test.sum())
        expected = [None, None]
        if is_determined(data.x[~is_test]):
            model = fit_reference_model(data.x[~is_test], data.y[~is_test])
            expected = approx(
                [
                    error(model, data.x[mask], data.y[mask])
                    for mask in (~is_test, is_test)
                ],
                rel=1e-6,
            )
        assert [row.train_mse, row.test_mse] == expected


def test_descent_converges_to_optimum(spark, data, caplog):
    (row,) = point_descents.point_descent_to_optimum(spark, data.data_dir).collect()
    assert row.mse == approx(check_reported_mse(row, data), rel=1e-7, abs=1e-9)
    assert row.steps_run >= 1
    assert not caplog.records


def test_descent_warns_when_not_converged(spark, odd_dir, monkeypatch, caplog):
    monkeypatch.setattr(
        point_descents, "AdaptiveDescent", lambda: AdaptiveDescent(max_steps=2)
    )
    point_descents.point_descent_to_optimum(spark, odd_dir)
    assert [record.levelno for record in caplog.records] == [logging.WARNING]


def test_descent_warns_when_signal_is_near_rounding_error(spark, tmp_path, caplog):
    data = write_points(tmp_path, *generate_points("signal near rounding"))
    point_descents.point_descent_to_optimum(spark, data.data_dir)
    assert [record.levelno for record in caplog.records] == [logging.WARNING]


def test_least_squares_with_custom_feature_count(spark, tmp_path):
    x, y = generate_points("plain")
    data_dir = write_points(tmp_path, x[:, :3], y).data_dir
    (row,) = points.point_least_squares(spark, data_dir, feature_count=3).collect()
    assert (row.w1, row.w2, row.w3, row.intercept) == approx(
        fit_reference_model(x[:, :3], y)
    )


def test_sampled_fit(spark, data):
    (row,) = points.point_sampled_fit(spark, data.data_dir).collect()
    expected_size = min(row.n, max(row.n / 10, 1000))
    assert row.sample_size == approx(
        expected_size, abs=0 if row.n <= 1000 else 4 * expected_size**0.5
    )
    assert row.mse <= check_reported_mse(row, data) * (1 + 50 / row.sample_size) + 1e-9


def test_minibatch_descent(spark, data):
    (row,) = point_descents.point_minibatch_descent(spark, data.data_dir).collect()
    optimal_mse = check_reported_mse(row, data)
    assert row.n < 300 or row.mse <= 1.02 * optimal_mse


def test_tuned_model_predicts_held_out_points(spark, data):
    rows = (
        point_descents.point_tuned_model(spark, data.data_dir)
        .orderBy("line_id")
        .collect()
    )
    held_out = data.line_id % 5 == 0
    assert [(row.line_id, row.label) for row in rows] == list(
        zip(data.line_id[held_out], data.y[held_out])
    )
    residuals = np.array([row.prediction - row.label for row in rows])
    assert np.isfinite(residuals).all()
    if (~held_out).sum() >= 300:
        reference_model = fit_reference_model(data.x[~held_out], data.y[~held_out])
        assert np.mean(residuals**2) <= 1.05 * error(
            reference_model, data.x[held_out], data.y[held_out]
        )


def test_held_out_labels_do_not_leak_into_tuned_model(spark, tmp_path):
    clean = write_points(tmp_path / "honest", *generate_points("plain"))
    corrupted = write_points(
        tmp_path / "spoiled", clean.x, np.where(clean.line_id % 5 == 0, 1e6, clean.y)
    )
    clean_df, corrupted_df = (
        point_descents.point_tuned_model(spark, data.data_dir)
        for data in (clean, corrupted)
    )
    assert_same_table(clean_df.drop("label"), corrupted_df.drop("label"))


def test_spark_ml_predictions_match_least_squares(spark, data):
    rows = points.point_ml_model(spark, data.data_dir).orderBy("line_id").collect()
    predictions = [row.prediction for row in rows]
    model = fit_reference_model(data.x, data.y)
    assert len(predictions) == len(data.y) and np.isfinite(predictions).all()
    if is_determined(data.x):
        offsets = data.y - (data.x - data.x[0]) @ model[:-1]
        assert predictions == approx(
            (data.x - data.x[0]) @ model[:-1] + np.mean(offsets), abs=1e-7
        )


def check_online_descent(spark, data):
    rows = stream_point_descent(spark, data.data_dir).orderBy("step_no").collect()
    assert [row.file_name for row in rows] == sorted(set(data.file_name))
    model = np.append(np.zeros(8), 1)
    for step_no, row in enumerate(rows, 1):
        x, y = (values[data.file_name == row.file_name] for values in (data.x, data.y))
        design_matrix = np.column_stack([x, np.ones(len(y))])
        mse_before = error(model, x, y)
        model = model - 0.1 / np.sqrt(step_no) * (
            design_matrix @ model - y
        ) @ design_matrix / len(y)
        assert [
            row.step_no,
            row.n,
            row.mse_before,
            *extract_coefficients(row),
        ] == approx([step_no, len(y), mse_before, *model])


def test_online_descent(spark, sample_dir):
    check_online_descent(spark, read_points(sample_dir))


def test_online_descent_across_multiple_tasks(spark, odd_dir, as_if_large):
    check_online_descent(spark, read_points(odd_dir))


def test_overflowing_steps_are_null(spark, tmp_path):
    x, y = generate_points("plain")
    data_dir = write_points(tmp_path, x * 1e4, y).data_dir
    history = (
        point_descents.point_descent_resumable(spark, data_dir)
        .orderBy("step_no")
        .collect()
    )
    assert [row.step_no for row in history] == list(range(601))
    assert None not in history[1] and set(history[-1][1:]) == {None}


@pytest.mark.parametrize(
    "job, expected",
    [
        (points.point_least_squares, [(0, *[None] * 10)]),
        (
            points.point_cross_validation,
            [(fold, 0, 0, None, None) for fold in range(5)],
        ),
        (points.point_collinearity, []),
        (points.point_sampled_fit, []),
        (points.point_ml_model, []),
        (point_descents.point_descent_to_optimum, []),
        (point_descents.point_minibatch_descent, []),
        (point_descents.point_tuned_model, []),
        (stream_point_descent, []),
    ],
)
def test_empty_input(spark, empty_dir, job, expected):
    assert sorted(job(spark, empty_dir).collect()) == expected
