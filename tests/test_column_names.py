"""Test that operators return correct results regardless of column names and column count."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from slopewise.operators import descent, least_squares, summaries
from slopewise.operators.descent import AdaptiveDescent
from slopewise.operators.scaling import Scaling, rescale

NAMES = [
    "net",
    "net_unit",
    "unit_price",
    "price",
    "Sepal.Length",
    "n",
    "mean",
    "odd `name`",
]
KEYS = ["Iris.Species", "root"]
VALUES = np.random.default_rng(4).normal(size=(60, len(NAMES)))


@pytest.fixture(scope="module")
def rows(spark):
    columns = dict(zip(NAMES, VALUES.T)) | {
        KEYS[0]: ["a"] * 60,
        KEYS[1]: pa.array([None] * 60, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    "places", [[4], [0, 1, 2], [0, 1, 2, 3], [0, 1, 2, 3, 4, 5, 6]]
)
def test_fits_match_numpy(rows, places, as_if_large):
    predictors = [NAMES[index] for index in places]
    design_matrix = np.column_stack([VALUES[:, places], np.ones(60)])
    expected_coefs, (sse,), *_ = np.linalg.lstsq(design_matrix, VALUES[:, -1])

    (ols_fit,) = least_squares.fit(rows, NAMES[-1], predictors, KEYS).collect()
    assert [ols_fit[key] for key in KEYS] == ["a", None]
    assert (*ols_fit.weights, ols_fit.intercept, ols_fit.mse) == approx(
        (*expected_coefs, sse / 60)
    )
    (descent_fit,) = descent.fit(
        rows, NAMES[-1], predictors, AdaptiveDescent(), KEYS
    ).collect()
    assert (*descent_fit.raw_weights, descent_fit.raw_intercept) == approx(
        expected_coefs
    )
    residuals = (
        least_squares.with_residuals(rows, NAMES[-1], predictors, KEYS)
        .select("residual")
        .collect()
    )
    assert sorted(row.residual for row in residuals) == approx(
        sorted(VALUES[:, -1] - design_matrix @ expected_coefs)
    )


def test_summary_statistics_match_numpy(rows):
    products = {
        (row.column_a, row.column_b): row.dot
        for row in summaries.dot_products(rows, NAMES, KEYS).collect()
    }
    gram_matrix = VALUES.T @ VALUES
    assert products == approx(
        {
            (NAMES[i], NAMES[j]): gram_matrix[i, j]
            for i, j in zip(*np.triu_indices(len(NAMES)))
        }
    )
    means = {
        row.column_name: row.mean
        for row in summaries.describe(rows, NAMES, KEYS).collect()
    }
    assert means == approx(dict(zip(NAMES, VALUES.mean(axis=0))))
    (pair,) = summaries.correlations(rows, ["`Sepal.Length`", "n"], KEYS).collect()
    assert (pair.column_a, pair.correlation) == (
        "Sepal.Length",
        approx(np.corrcoef(VALUES.T)[4, 5]),
    )


@pytest.mark.parametrize("keys", [[], KEYS])
def test_rescale_handles_dotted_column_names(rows, keys):
    scaled_df = rescale(rows, {"z.score": (Scaling.CENTERED, "Sepal.Length")}, keys)
    assert scaled_df.columns == [*rows.columns, "z.score"]
    assert sorted(row["z.score"] for row in scaled_df.collect()) == approx(
        sorted(VALUES[:, 4] - VALUES[:, 4].mean())
    )


@pytest.mark.parametrize("count", [2, 6])
def test_narrow_and_wide_fits_require_more_rows_than_predictors(rows, count):
    def fit(row_count):
        return least_squares.fit(
            rows.limit(row_count), NAMES[-1], NAMES[:count]
        ).collect()

    assert fit(count + 1)[0].mse == 0
    assert fit(count) == [(count, None, [None] * count, None)]
    assert fit(0) == [(0, None, [None] * count, None)]
