"""Sufficient statistics for summaries, model fitting and error metrics: counts, means and centered dot products.

One aggregation reduces each group to a single row of moments. Partial aggregation before the shuffle keeps hot keys
from causing skew, and all downstream steps work on one row per group. Use this module for a few variables in any
number of groups, and `slopewise.operators.matrices` for many variables in large groups.
"""

import copy
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    max_by,
    regr_sxx,
    regr_sxy,
    sort_array,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from slopewise.functions import vectors
from slopewise.functions.columns import (
    ColumnOrName,
    with_optimizer_barrier,
    is_finite,
    alias_columns,
    quoted,
    unquoted,
)
from slopewise.functions.scalars import clamp_cosine


class Moments:
    """Moment columns for a set of variables, and the statistics derived from them.

    The columns are ``n``, ``_mean_<i>`` and ``_scatter_<i>_<j>``, each prefixed with `prefix`. A scatter is the sum of
    (a - mean of a) * (b - mean of b) for the variables at indices i and j. Naming columns by index allows arbitrary
    variable names. A row is included if all variables are finite and the optional boolean column `where` is true.
    If no rows qualify, n is 0 and all other moments are null. A constant variable has scatters of exactly zero. For
    regression, the last variable is the response and the others are the predictors.
    """

    def __init__(self, *variables: str, prefix: str = "", where: str | None = None):
        self.prefix, self.where = prefix, where
        self.count_name = f"{prefix}n"
        self._places = {a: index for index, a in enumerate(variables)}
        self._choose(variables)

    def _choose(self, variables: Sequence[str]) -> None:
        self.variables = variables
        self.predictors, self.response = variables[:-1], variables[-1]
        self.pairs = list(combinations_with_replacement(variables, 2))
        indices = self._places
        self.mean_names = {a: f"{self.prefix}_mean_{indices[a]}" for a in variables}
        self.scatter_names = {
            (a, b): f"{self.prefix}_scatter_{indices[a]}_{indices[b]}"
            for a, b in self.pairs
        }
        self.names = [
            self.count_name,
            *self.mean_names.values(),
            *self.scatter_names.values(),
        ]

    def only(self, *variables: str) -> "Moments":
        """Return the moments for a subset of the variables, which must be given in their original order."""
        subset = copy.copy(self)
        subset._choose(variables)
        return subset

    @property
    def n(self) -> Column:
        """The row count."""
        return col(self.count_name)

    def mean(self, a: str) -> Column:
        """Return the mean of a variable."""
        return col(self.mean_names[a])

    def named_means(self, *variables: str) -> list[Column]:
        """Return the means of the given variables, aliased as ``mean_<name>``."""
        return [self.mean(a).alias(f"mean_{a}") for a in variables]

    def scatter(self, a: str, b: str) -> Column:
        """Return the centered dot product of two variables."""
        return col(self.scatter_names.get((a, b)) or self.scatter_names[b, a])

    def varies(self, a: str) -> Column:
        """Return whether the variable has at least two distinct values."""
        return self.scatter(a, a) > 0

    def total(self, a: str) -> Column:
        """Return the sum of a variable."""
        return self.n * self.mean(a)

    def dot(self, a: str, b: str) -> Column:
        """Return the uncentered dot product of two variables."""
        return self.scatter(a, b) + self.total(a) * self.mean(b)

    def norm(self, a: str) -> Column:
        """Return the L2 norm of a variable."""
        return sqrt(self.dot(a, a))

    def centered_norm(self, a: str) -> Column:
        """Return the L2 norm of a variable after centering."""
        return sqrt(self.scatter_names[a, a])

    def sd(self, a: str) -> Column:
        """Return the sample standard deviation, or null for a single row."""
        return sqrt(try_divide(self.scatter_names[a, a], self.n - 1))

    def correlation(self, a: str, b: str) -> Column:
        """Return the Pearson correlation clamped to [-1, 1], or null if either variable is constant."""
        return clamp_cosine(
            try_divide(
                self.scatter(a, b), self.centered_norm(a) * self.centered_norm(b)
            )
        )

    def is_used(self) -> Column:
        """Return the predicate that selects the rows included in the moments."""
        all_finite = is_finite(*(col(quoted(a)).cast("double") for a in self.variables))
        return all_finite & col(self.where) if self.where else all_finite

    def aggregates(
        self, values: Mapping[str, ColumnOrName] | None = None
    ) -> list[Column]:
        """Build the moment aggregates. Inputs must be doubles that are either all finite or all null in each row.

        Spark updates the sums around each group's running mean, which preserves a small variance at a large offset.
        Merging partial aggregates can still add rounding error to a constant, so constants are detected by min == max.
        """
        values = values or {a: quoted(a) for a in self.variables}
        n = count(values[self.response])
        zero = lit(0.0)
        minimums = {a: F.min(value) for a, value in values.items()}
        is_constant = {a: minimums[a] == F.max(value) for a, value in values.items()}
        columns = {self.count_name: n}
        for a, name in self.mean_names.items():
            columns[name] = when(is_constant[a], minimums[a]).otherwise(
                try_divide(F.sum(values[a]), n)
            )
        for (a, b), name in self.scatter_names.items():
            if a == b:
                columns[name] = when(is_constant[a], zero).otherwise(
                    regr_sxx(values[a], values[a])
                )
            else:
                either_is_constant = is_constant[a] | is_constant[b]
                columns[name] = when(either_is_constant, zero).otherwise(
                    regr_sxy(values[a], values[b])
                )
        return alias_columns(columns)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    *moment_specs: Moments,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to one row per group with its keys, any `extra` aggregates and the requested moments.

    Groups with no valid rows are kept with n = 0. With no keys, the result has exactly one row. Supports streaming.
    """
    masked_cols, aggregates = {}, list(extra)
    for moments in moment_specs:
        double_cols = {a: col(quoted(a)).cast("double") for a in moments.variables}
        is_included = moments.is_used()
        masked_names = {a: f"{name}_of" for a, name in moments.mean_names.items()}
        masked_cols |= {
            masked_names[a]: when(is_included, value)
            for a, value in double_cols.items()
        }
        aggregates += moments.aggregates(masked_names)
    return df.withColumns(masked_cols).groupBy(*map(quoted, keys)).agg(*aggregates)


def pool_moments(
    partials: DataFrame,
    keys: Sequence[str],
    moments: Moments,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Merge partial moments, one row per batch or task, into the overall moments for each key.

    Columns in `summed` are aggregated by sum. Means are taken relative to the mean of the key's largest partial, which
    keeps the merge numerically stable at large offsets and the scatter of a constant at exactly zero.
    """
    n, window = moments.n, Window.partitionBy(*keys)
    ref_cols = {a: f"{name}_anchor" for a, name in moments.mean_names.items()}
    with_refs = partials.withColumns(
        {name: max_by(moments.mean(a), n).over(window) for a, name in ref_cols.items()}
    )

    delta = {a: moments.mean(a) - col(name) for a, name in ref_cols.items()}
    weighted_delta = {a: n * delta[a] for a in delta}
    mean_delta = {a: try_divide(F.sum(weighted_delta[a]), F.sum(n)) for a in delta}
    aggregates = {name: F.sum(name) for name in (*summed, moments.count_name)}
    for a, name in moments.mean_names.items():
        aggregates[name] = F.max(ref_cols[a]) + mean_delta[a]
    for (a, b), name in moments.scatter_names.items():
        aggregates[name] = (
            F.sum(name)
            + F.sum(weighted_delta[a] * delta[b])
            - F.sum(weighted_delta[a]) * mean_delta[b]
        )
    return with_refs.groupBy(*keys).agg(*alias_columns(aggregates))


def within_group_aggregates(moments: Moments) -> list[Column]:
    """Build aggregates for pooled within-group moments, treating each group as centered on its own means."""
    return alias_columns(
        {
            moments.count_name: coalesce(F.sum(moments.n), lit(0)),
            **{name: lit(0.0) for name in moments.mean_names.values()},
            **{name: F.sum(name) for name in moments.scatter_names.values()},
        }
    )


def summarize_arrays(df: DataFrame, moments: Moments) -> DataFrame:
    """Add per-row moments of ``array<double>`` columns, aligning the arrays by index.

    Arrays are truncated to the shortest length, n, which is null if any array is null. If the truncated arrays are
    empty or contain a non-finite element, all moments except n are null.
    """
    sizes = [array_size(quoted(a)) for a in moments.variables]
    # Sorting puts a null first, whereas `least` would skip it.
    sliced = df.withColumn(moments.count_name, get(sort_array(array(*sizes)), 0))
    sliced = sliced.withColumns(
        {unquoted(a): F.slice(quoted(a), 1, moments.n) for a in moments.variables}
    )
    sum_cols = {a: f"{name}_total" for a, name in moments.mean_names.items()}
    sliced = sliced.select(
        "*",
        with_optimizer_barrier(
            *(vectors.total(quoted(a)).alias(name) for a, name in sum_cols.items())
        ),
    )

    # A sum is finite only if all of its elements are.
    is_valid = (moments.n > 0) & is_finite(*sum_cols.values())
    means = {}
    for a, name in moments.mean_names.items():
        minimum = array_min(quoted(a))
        mean = when(minimum == array_max(quoted(a)), minimum).otherwise(
            try_divide(sum_cols[a], moments.n)
        )
        means[name] = when(is_valid, mean)
    scatters = {
        name: _array_scatter(moments, a, b)
        for (a, b), name in moments.scatter_names.items()
    }
    return (
        sliced.select("*", with_optimizer_barrier(*alias_columns(means)))
        .withColumns(scatters)
        .drop(*sum_cols.values())
    )


def _array_scatter(moments: Moments, a: str, b: str) -> Column:
    mean_a, mean_b = moments.mean(a), moments.mean(b)
    if a == b:
        scatter = aggregate(
            quoted(a), lit(0.0), lambda acc, x: acc + F.pow(x - mean_a, 2)
        )
    else:
        scatter = vectors.total(
            zip_with(quoted(a), quoted(b), lambda x, y: (x - mean_a) * (y - mean_b))
        )
    return when(isnotnull(mean_a), scatter)
