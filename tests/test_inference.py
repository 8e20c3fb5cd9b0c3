"""Test coefficient significance and wide fits against NumPy, and the refit's outlier side output against SQL."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from slopewise.operators.significance import two_sided_p
from slopewise.plans.measurements import multivar_coefficient_tests
from slopewise.plans.measurements_sql import MEASUREMENTS
from slopewise.plans.study_errors import study_outlier_refit
from slopewise.plans.study_errors_sql import OUTLIERS
from slopewise.plans.vector_cells import embedding_wide_fit
from tests.support import build_line_rows, assert_same_table, run_sql, write_tables


def integrate_p_value(t, dof):
    """Compute a two-sided p-value by integrating the density of atan(t / sqrt(dof)), a scaled power of its cosine."""
    nodes, weights = np.polynomial.legendre.leggauss(200)
    angle = min(math.atan(abs(t) / math.sqrt(dof)), 12 / math.sqrt(dof))
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 1 - scale * angle * weights @ np.cos(angle * nodes) ** (dof - 1)


@pytest.mark.parametrize("freedom", [1, 2, 7, 300, 10**6])
def test_p_values_match_numerical_integration(freedom):
    t = np.array([0, 1e-4, -0.5, 1, 1.7, 1.75, -3, 40])
    assert two_sided_p(t, np.full(len(t), freedom)) == approx(
        [integrate_p_value(x, freedom) for x in t], abs=1e-8
    )


def test_p_values_match_normal_distribution_for_large_samples():
    assert two_sided_p(np.array([1.959963984540054]), np.array([1e12])) == approx(
        [0.05], abs=1e-7
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_coefficient_tests_match_numpy(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {}
    for file_name, group in (
        run_sql(MEASUREMENTS, data_dir).to_pandas().groupby("file_name")
    ):
        design_matrix = np.column_stack([group.x1, group.x2, np.ones(len(group))])
        n = len(group)
        if (
            n < 4
            or not np.ptp(design_matrix[:, :2], axis=0).all()
            or np.linalg.det(np.corrcoef(group.x1, group.x2)) < 1e-8
        ):
            continue
        pseudoinverse = np.linalg.pinv(design_matrix)
        estimates = pseudoinverse @ group.y
        std_errors = (
            np.linalg.norm(pseudoinverse, axis=1)
            * np.linalg.norm(design_matrix @ estimates - group.y)
            / math.sqrt(n - 3)
        )
        for term, estimate, std_error in zip(
            ["x1", "x2", "intercept"], estimates, std_errors
        ):
            stats = (
                n,
                estimate,
                std_error,
                estimate / std_error,
                integrate_p_value(estimate / std_error, n - 3),
            )
            expected[file_name, term] = approx(stats, rel=1e-6, abs=1e-7)
    assert {
        row[:2]: row[2:]
        for row in multivar_coefficient_tests(spark, data_dir).collect()
    } == expected


def test_perfect_fit_has_null_t_statistics_and_p_values(spark, tmp_path):
    lines = [f"id,{a},{a * a},{3 * a + 1}" for a in range(6)]
    rows = multivar_coefficient_tests(
        spark, write_tables(tmp_path, multivar_lines=build_line_rows({"a": lines}))
    ).collect()
    assert [row[4:] for row in rows] == [(0, None, None)] * 3


def test_wide_fits_match_numpy_per_embedding_dimension(
    spark, sample_dir, empty_dir, tmp_path, as_if_large
):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    x = np.array(embeddings["embedding"])
    y = np.array(embeddings["label"])
    vectors = [
        *x.tolist(),
        *x[:, :2].tolist(),
        *(x[:, :3] * [1, 1, 0]).tolist(),
        *x[:, [0, 1, 2, 0]].tolist(),
    ]
    invalid_rows = [([1.0] * 6, None), ([math.nan] * 7, 1), ([], 1), (None, 1)]
    rows = [*zip(vectors, y.tolist() * 4), (x[0, :5].tolist(), 1), *invalid_rows]
    data_dir = write_tables(
        tmp_path, embeddings=[(index, *row) for index, row in enumerate(rows)]
    )

    expected = {
        3: (len(y), None, None, None),
        4: (len(y), None, None, None),
        5: (1, None, None, None),
    }
    for dim in (2, x.shape[1]):
        coefs, (sse,), *_ = np.linalg.lstsq(
            np.column_stack([x[:, :dim], np.ones(len(y))]), y
        )
        expected[dim] = (
            len(y),
            approx(coefs[:-1].tolist()),
            approx(coefs[-1]),
            approx(sse / len(y)),
        )
    assert {
        row[0]: row[1:] for row in embedding_wide_fit(spark, data_dir).collect()
    } == expected
    assert embedding_wide_fit(spark, empty_dir).isEmpty()


def test_refit_writes_outliers_to_side_output(spark, sample_dir, tmp_path):
    study_outlier_refit(spark, sample_dir, f"{tmp_path}/outliers")
    assert_same_table(
        pq.read_table(tmp_path / "outliers"), run_sql(OUTLIERS, sample_dir)
    )
