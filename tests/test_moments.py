"""Test the numerical stability of each method of computing and merging moments against exact arithmetic."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array
from pytest import approx

from slopewise.operators.matrices import (
    MomentArrays,
    summarize_vectors,
    to_matrix_moments,
)
from slopewise.operators.moments import Moments, pool_moments, summarize
from slopewise.operators.validation import cross_validate
from slopewise.sources.files import from_records

MOMENTS = Moments("constant", "far", "plain")
GROUP_SIZES = {"large": 500, "single": 1, None: 30}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(11)
    return {
        key: rng.normal(size=(size, 3)) * [0, 1, 1] + [0.1, 5e6, 0]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups, as_if_large):
    records = [
        (key, index % 7, *row)
        for key, values in groups.items()
        for index, row in enumerate(values.tolist())
    ]
    records += [("large", 7, 0.2, None, 1.0), ("single", 0, 0.2, 1.0, np.nan)]
    return from_records(
        spark,
        records,
        "key string, part int, constant double, far double, plain double",
    ).coalesce(12)


def in_one_aggregation(rows):
    return to_matrix_moments(summarize(rows, ["key"], MOMENTS), MOMENTS)


def pooled_from_parts(rows):
    return to_matrix_moments(
        pool_moments(summarize(rows, ["key", "part"], MOMENTS), ["key"], MOMENTS),
        MOMENTS,
    )


def as_matrix_products(rows):
    return summarize_vectors(rows, array(*MOMENTS.variables), "key")


@pytest.mark.parametrize(
    "compute", [in_one_aggregation, pooled_from_parts, as_matrix_products]
)
def test_moments_are_exact_for_constants_and_stable_for_large_offsets(
    rows, groups, compute
):
    stats = compute(rows).toArrow()
    keys = stats["key"].to_pylist()
    actual = MomentArrays.from_arrow(stats)
    assert dict(zip(keys, actual.n)) == GROUP_SIZES
    for index, values in enumerate(map(groups.get, keys)):
        exact_values = np.vectorize(Fraction)(values)
        mean = exact_values.sum(axis=0) / len(values)
        scatter = (exact_values - mean).T @ (exact_values - mean)
        assert (actual.mean[index, 0], *actual.scatter[index, 0]) == (0.1, 0, 0, 0)
        assert actual.mean[index] == approx(mean.astype(float), rel=1e-14, abs=1e-14)
        assert actual.scatter[index] == approx(
            scatter.astype(float), abs=1e-9 * len(values)
        )


def test_cross_validate_raises_on_out_of_range_fold(rows):
    with pytest.raises(Exception, match="'part' must be a number from 0 to 4"):
        cross_validate(rows, array("far", "plain"), "part", 5).collect()
