"""Test the approximate quantile, bootstrap and forecast jobs on observations against exact reference values."""

import math
from datetime import datetime

import numpy as np
import pytest
from pytest import approx

from slopewise.plans.study_errors import PERCENTS, approx_residual_quantiles
from slopewise.plans.study_errors_sql import LINE_RESIDUALS
from slopewise.plans.study_fits import slope_bootstrap_error, study_forecast_model
from slopewise.plans.study_fits_sql import LINE_ROWS
from tests import odd_rows
from tests.support import assert_same_table, run_sql, write_tables

CUTOFF = datetime(2025, 4, 1)
EARLY = datetime(2025, 2, 1)
LATE = datetime(2025, 4, 2)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def write_observations(output_dir, rows):
    records = [
        (obs_id, study_id, ts, ts, *map(float, values))
        for obs_id, (study_id, ts, *values) in enumerate(rows)
    ]
    return write_tables(output_dir, observations=records)


def test_residual_quantiles_are_within_rank_tolerance(spark, data_dir):
    residuals = np.sort(run_sql(LINE_RESIDUALS, data_dir)["residual"])
    rows = approx_residual_quantiles(spark, data_dir).orderBy("percent").collect()
    assert [(row.percent, row.n) for row in rows] == [
        (percent, len(residuals)) for percent in PERCENTS
    ]
    for row in rows:
        min_rank = math.floor((row.percent / 100 - 0.001) * row.n) - 1
        max_rank = math.ceil((row.percent / 100 + 0.001) * row.n)
        assert (
            residuals[max(min_rank, 0)] - 1e-9
            <= row.residual
            <= residuals[min(max_rank, row.n - 1)] + 1e-9
        )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bootstrap_matches_sandwich_estimator(spark, sample_dir, seed):
    x, y = (
        np.array(column)
        for column in run_sql(f"SELECT x1, y FROM {LINE_ROWS}", sample_dir)
    )
    x_centered = x - x.mean()
    slope = x_centered @ y / (x_centered @ x_centered)
    sandwich_se = np.linalg.norm(x_centered * (y - y.mean() - slope * x_centered)) / (
        x_centered @ x_centered
    )

    (row,) = slope_bootstrap_error(spark, sample_dir, seed).collect()
    assert (row.n, row.slope) == (len(x), approx(slope))
    assert row.standard_error == approx(sandwich_se, rel=0.2)
    assert (slope - row.low, row.high - slope) == approx(
        (1.96 * sandwich_se,) * 2, rel=0.35
    )


def test_bootstrap_handles_two_rows_and_constant_predictor(spark, tmp_path):
    two_rows_dir = write_observations(
        tmp_path / "two", [(1, EARLY, 0.1, 0, 0, 1), (1, EARLY, 0.3, 0, 0, 2)]
    )
    assert slope_bootstrap_error(spark, two_rows_dir).collect() == [
        approx((2, 5, 0, 5, 5))
    ]
    constant_dir = write_observations(
        tmp_path / "constant", [(1, EARLY, 0.1, 0, 0, y) for y in range(3000)]
    )
    assert slope_bootstrap_error(spark, constant_dir).isEmpty()


def forecast_errors(spark, data_dir):
    valid_rows_sql = "SELECT * FROM observations WHERE observed_at IS NOT NULL AND isfinite(x1 + x2 + x3)"
    pdf = run_sql(valid_rows_sql, data_dir).to_pandas()
    train_pdf = pdf[(pdf.observed_at < CUTOFF) & np.isfinite(pdf.y)]
    holdout_pdf = (
        pdf[pdf.observed_at >= CUTOFF]
        .drop_duplicates("obs_id")
        .sort_values("obs_id", ignore_index=True)
    )

    forecast_pdf = study_forecast_model(spark, data_dir).orderBy("obs_id").toPandas()
    assert forecast_pdf[["obs_id", "study_id"]].equals(
        holdout_pdf[["obs_id", "study_id"]]
    )
    assert np.isfinite(forecast_pdf.prediction).all()
    study_mean = holdout_pdf.study_id.map(
        train_pdf.groupby("study_id").y.mean()
    ).fillna(train_pdf.y.mean())
    has_label = np.isfinite(holdout_pdf.y)
    return [
        (holdout_pdf.y - prediction)[has_label].abs().median()
        for prediction in (forecast_pdf.prediction, study_mean)
    ]


def test_forecast_outperforms_study_mean_baseline(spark, data_dir):
    forecast_error, baseline_error = forecast_errors(spark, data_dir)
    assert forecast_error <= 0.7 * baseline_error


def test_holdout_labels_do_not_leak_into_forecast(spark, odd_dir, tmp_path):
    corrupted_rows = [
        (*row[:-1], 1e6) if row[2] and row[2] >= CUTOFF else row
        for row in odd_rows.TABLES["observations"]
    ]
    corrupted_dir = write_tables(tmp_path, observations=corrupted_rows)
    assert_same_table(
        study_forecast_model(spark, corrupted_dir), study_forecast_model(spark, odd_dir)
    )


def test_small_collinear_and_unseen_studies_use_pooled_slopes(spark, tmp_path):
    rng = np.random.default_rng(5)
    train_rows = [
        (study_id, *rng.normal(size=3)) for study_id in range(20) for _ in range(30)
    ]
    train_rows += [(100, 1, 1, 1), *((101, x, x, 0) for x in range(10))]
    holdout_rows = [(100, 2, 0, 1), (101, 3, 1, 1), (102, 0.1, 0, 0)]
    rows = [
        (study_id, ts, x1, x2, x3, 2 * x1 - x2 + 3 * x3)
        for ts, split in ((EARLY, train_rows), (LATE, holdout_rows))
        for study_id, x1, x2, x3 in split
    ]
    actual = (
        study_forecast_model(spark, write_observations(tmp_path, rows))
        .orderBy("study_id")
        .collect()
    )
    assert [row.prediction for row in actual] == approx([7, 8, 0.2], abs=0.2)


@pytest.mark.parametrize(
    "job", [approx_residual_quantiles, slope_bootstrap_error, study_forecast_model]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
