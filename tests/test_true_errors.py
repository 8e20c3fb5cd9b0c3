"""Tests that MSE stays numerically accurate when the data's spread is at least a million times the residuals."""

from datetime import datetime

import numpy as np
import pytest
from pytest import approx

from slopewise.operators import descent, least_squares
from slopewise.plans import (
    measurements,
    pairs,
    points,
    study_errors,
    study_fits,
    supplied_models,
    vector_cells,
)
from tests.support import build_line_rows, write_tables

GROUPS, ROWS = 6, 40
DAY = datetime(2025, 1, 1)
LATER_DAY = datetime(2025, 5, 1)


@pytest.fixture(
    scope="module", params=[0, 0.01], ids=["exactly linear", "off by a hundredth"]
)
def miss(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, miss):
    """Write point pairs offset by +/- `miss` from y = 2 * x1 - 20, so that line is the best fit over all predictors."""
    x = (
        np.random.default_rng(2)
        .normal(scale=1e6, size=(GROUPS, ROWS // 2, 8))
        .repeat(2, axis=1)
    )
    y = 2 * x[..., 0] - 20 + np.resize([miss, -miss], ROWS)
    groups = [list(zip(xs, ys)) for xs, ys in zip(x.tolist(), y.tolist())]

    def build_lines(formatter):
        return build_line_rows(
            {
                str(group): [formatter(*point) for point in rows]
                for group, rows in enumerate(groups)
            }
        )

    return write_tables(
        tmp_path_factory.mktemp("linear"),
        observations=[
            (0, group, DAY if row_index < 30 else LATER_DAY, DAY, *xs[:3], y)
            for group, rows in enumerate(groups)
            for row_index, (xs, y) in enumerate(rows)
        ],
        supplied_models=[
            (group, group, DAY, -19.8, 6, 0, 0, 0.1, 0, 0, 3, 1, 1)
            for group in range(GROUPS)
        ],
        vector_pairs=[
            (group, x[group, :, 0].tolist(), y[group].tolist())
            for group in range(GROUPS)
        ],
        multivar_lines=build_lines(lambda xs, y: f"id,{xs[0]},{xs[1]},{y}"),
        pair_lines=build_lines(lambda xs, y: f"{xs[0]} {y}"),
        point_lines=build_lines(lambda xs, y: f"{y},{' '.join(map(str, xs))}"),
    )


@pytest.mark.parametrize(
    "job",
    [
        study_fits.study_fit_one,
        study_fits.study_fit_two,
        study_fits.study_fit_three,
        study_errors.study_outlier_refit,
        measurements.multivar_csv_fit,
        pairs.pair_closed_form_report,
        pairs.pair_descent_converged,
        vector_cells.vector_pair_fit,
        supplied_models.model_errors,
    ],
)
def test_per_group_mse_is_accurate(spark, data_dir, miss, job):
    assert [row.mse for row in job(spark, data_dir).collect()] == approx(
        [miss**2] * GROUPS, abs=1e-10
    )


def test_candidate_line_and_point_fit_mse_is_accurate(spark, data_dir, miss):
    steep_df = study_errors.candidate_line_errors(spark, data_dir).where(
        "candidate = 'steep'"
    )
    assert [row.mse for row in steep_df.collect()] == approx(
        [miss**2] * GROUPS, abs=1e-10
    )
    assert points.point_least_squares(spark, data_dir).first().mse == approx(
        miss**2, abs=1e-10
    )


def test_ungrouped_fit_mse_is_accurate(spark, data_dir, miss):
    observations_df = spark.read.parquet(f"{data_dir}/observations.parquet")
    assert least_squares.fit(observations_df, "y", ["x1", "x2"]).first().mse == approx(
        miss**2, abs=1e-10
    )


def test_nested_holdout_and_screening_mse_is_accurate(spark, data_dir, miss):
    mse_dfs = [
        study_fits.study_nested_fits(spark, data_dir)
        .where("predictors > 0")
        .select("mse"),
        study_errors.study_holdout_errors(spark, data_dir).select(
            "train_mse", "test_mse"
        ),
        pairs.pair_descent_check(spark, data_dir).select("exact_mse"),
        points.point_feature_screening(spark, data_dir)
        .where("feature = 'f1'")
        .select("mse"),
    ]
    actual = [value for df in mse_dfs for row in df.collect() for value in row]
    assert actual == approx([miss**2] * (6 * GROUPS + 1), abs=1e-10)


def test_pooled_fit_mse_is_accurate_for_both_centering_methods(spark, data_dir, miss):
    mse_values = [
        row.mse for row in study_fits.within_study_fit(spark, data_dir).collect()
    ]
    assert mse_values == approx([miss**2] * 2, abs=1e-10)


def test_adaptive_descent_mse_is_accurate(spark, data_dir, miss):
    observations_df = spark.read.parquet(f"{data_dir}/observations.parquet")
    fits_df = descent.fit(
        observations_df, "y", ["x1", "x2"], descent.AdaptiveDescent(), ["study_id"]
    )
    assert [row.mse for row in fits_df.collect()] == approx(
        [miss**2] * GROUPS, abs=1e-10
    )


def test_refitting_optimal_model_does_not_improve_mse(
    spark, data_dir, miss, as_if_large
):
    rows = supplied_models.model_refit_gains(spark, data_dir).collect()
    assert [(row.mse, row.refit_mse) for row in rows] == [
        approx((miss**2, miss**2), abs=1e-10)
    ] * GROUPS
    assert all(0 <= row.gain <= 1e-4 * miss for row in rows)
