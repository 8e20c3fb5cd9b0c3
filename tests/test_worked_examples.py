"""Tests against two small textbook data sets with known statistics and regression coefficients."""

import math

import numpy as np
import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from pytest import approx

from slopewise.operators import descent, least_squares, summaries
from slopewise.operators.descent import AdaptiveDescent, GradientDescent
from slopewise.operators.scaling import Scaling
from slopewise.plans import measurements, pairs
from slopewise.sources.files import from_records
from tests.support import build_line_rows, write_tables

X = [1, 1, 3, 3, 4, 4, 5, 6, 6, 7]
LINEAR_Y = [4, 7, 9, 12, 11, 12, 17, 13, 18, 17]

PLANE_X1 = [2, 2, 4, 4, 5, 5, 5, 6, 7, 7, 8]
PLANE_X2 = [3, 5, 4, 7, 5, 8, 9, 8, 7, 10, 11]
PLANE_Y = [15, 16, 15, 10, 13, 9, 8, 7, 8, 5, 4]


def approx_tight(expected):
    return approx(expected, rel=1e-9, abs=1e-12)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    plane_lines = [
        f"d{i},{x1},{x2},{y}"
        for i, (x1, x2, y) in enumerate(zip(PLANE_X1, PLANE_X2, PLANE_Y))
    ]
    return write_tables(
        tmp_path_factory.mktemp("textbook"),
        pair_lines=build_line_rows(
            {"line.txt": [f"{x} {y}" for x, y in zip(X, LINEAR_Y)]}
        ),
        multivar_lines=build_line_rows({"plane.csv": [*plane_lines, ""]}),
    )


@pytest.fixture(scope="module")
def points(spark):
    return from_records(spark, zip(X, LINEAR_Y), "x int, y int")


def test_predictor_statistics(spark, data_dir):
    (row,) = measurements.multivar_csv_statistics(spark, data_dir).collect()
    assert row[1:] == approx_tight(
        (11, 5.0, 7.0, 6.164414002968976, 8.0, 0.8111071056538127)
    )


def test_angle_between_predictors(spark):
    (row,) = summaries.correlations(
        from_records(spark, zip(PLANE_X1, PLANE_X2), "a int, b int"), ["a", "b"]
    ).collect()
    assert row.angle_degrees == approx_tight(35.795759914707084)


def test_plane_has_two_negative_slopes(spark, data_dir):
    (row,) = measurements.multivar_csv_fit(spark, data_dir).collect()
    assert row[2:] == approx_tight(
        (
            21.442307692307693,
            -0.8076923076923082,
            -1.0576923076923073,
            0.8426573426573419,
        )
    )


def test_closed_form_fit_on_raw_and_unit_scaled_x(spark, data_dir):
    (row,) = pairs.pair_closed_form_report(spark, data_dir).collect()
    assert (row.max_x, row.mean_x, row.mean_y) == (7, 4, 12)
    assert (row.norm_x, row.correlation) == approx_tight(
        (14.071247279470288, 0.9039935293326326)
    )
    assert (row.intercept, row.slope, row.mse) == approx_tight((4, 2, 3.4))
    assert (row.unit_intercept, row.unit_slope, row.unit_mse) == approx_tight(
        (4, 28.142494558940577, 3.4)
    )


def test_unit_scaled_descent_stops_before_reaching_optimum(spark, data_dir):
    (row,) = pairs.pair_descent_unit_scaled(spark, data_dir).collect()
    assert (row.steps_run, row.stopped_early) == (246, True)
    assert (row.slope, row.intercept, row.mse) == approx_tight(
        (19.47322528598724, 6.508882762012921, 4.844371665850742)
    )


def test_unit_scaled_descent_predictions(spark, data_dir):
    rows = pairs.pair_descent_predictions(spark, data_dir).orderBy("line_id").collect()
    assert [row.label for row in rows] == LINEAR_Y
    assert (rows[0].prediction, rows[-1].prediction) == approx_tight(
        (7.892784622255143, 16.196195783708475)
    )


def test_standardized_responses_keep_their_signs(spark, data_dir):
    rows = pairs.pair_standardized_export(spark, data_dir).orderBy("line_id").collect()
    assert [row.y_standardized for row in rows] == approx_tight(
        [(y - 12) / math.sqrt(186 / 9) for y in LINEAR_Y]
    )


@pytest.mark.parametrize(
    "method",
    [
        GradientDescent(2.0, 100_000, Scaling.UNIT, tolerance=0),
        GradientDescent(1.0, 200, Scaling.STANDARDIZED, 0),
        AdaptiveDescent(),
    ],
    ids=["no stopping rule", "standardized", "adaptive"],
)
def test_descent_converges_to_closed_form_solution(points, method):
    (fit,) = descent.fit(points, "y", ["x"], method).collect()
    assert (fit.raw_intercept, *fit.raw_weights, fit.mse) == approx(
        (4, 2, 3.4), rel=1e-6
    )


def test_descent_overflow_is_flagged_as_diverged(points):
    (fit,) = descent.fit(points, "y", ["x"], GradientDescent(1000.0, 600)).collect()
    assert (fit.outcome, fit.intercept, fit.weights, fit.mse) == (
        "diverged",
        None,
        [None],
        None,
    )


@pytest.mark.filterwarnings("ignore::FutureWarning")
@pytest.mark.parametrize("with_intercept", [True, False])
def test_descent_matches_mllib_sgd(spark, points, with_intercept):
    labeled_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(y, [x]) for x, y in zip(X, LINEAR_Y)], 1
    )
    expected = LinearRegressionWithSGD.train(
        labeled_rdd, iterations=30, step=0.01, intercept=with_intercept
    )
    (fit,) = descent.fit(
        points, "y", ["x"], GradientDescent(0.01, 30, with_intercept=with_intercept)
    ).collect()
    assert (fit.intercept, *fit.weights) == approx_tight(
        (expected.intercept, *expected.weights)
    )


def test_plane_through_three_nearly_collinear_points_has_zero_mse(spark):
    df = from_records(
        spark,
        [(1.1, 2.2, 70), (2.3, 4.601, -31), (3.7, 7.4, 93)],
        "x1 double, x2 double, y double",
    )
    assert least_squares.fit(df, "y", ["x1", "x2"]).first().mse == 0


@pytest.mark.parametrize("count", [1, 2, 3, 5])
def test_least_squares_matches_numpy_across_predictor_counts(spark, count):
    rng = np.random.default_rng(count)
    values = rng.normal(size=(40, count + 1)) + [1e6, *[0] * count]
    predictors = [f"x{index}" for index in range(count)]
    records = [("full", *row) for row in values.tolist()] + [
        (None, *values[0]),
        ("void", *[None] * (count + 1)),
    ]
    df = from_records(
        spark,
        records,
        ", ".join(["name string", *(f"{name} double" for name in [*predictors, "y"])]),
    )

    fits = {
        row.name: row
        for row in least_squares.fit(df, "y", predictors, ["name"]).collect()
    }
    centered = values - values.mean(axis=0)
    weights, (sum_squared_errors,), *_ = np.linalg.lstsq(
        centered[:, :-1], centered[:, -1]
    )
    assert (*fits["full"].weights, fits["full"].mse) == approx(
        (*weights, sum_squared_errors / 40), rel=1e-7
    )
    assert fits[None][1:] == (1, None, [None] * count, None)
    assert fits["void"][1:] == (0, None, [None] * count, None)
