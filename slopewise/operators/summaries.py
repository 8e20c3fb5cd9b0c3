"""Descriptive column statistics, over the whole table or per group. Non-finite values are excluded."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, sequence, size

from slopewise.functions.columns import (
    stack_rows,
    finite_or_null,
    alias_columns,
    quoted,
    unquoted,
)
from slopewise.functions.scalars import angle_degrees
from slopewise.operators.matrices import scatter_cell, partial_moments
from slopewise.operators.moments import Moments, pool_moments, summarize

_ONE, _TWO = Moments("a"), Moments("a", "b")


def describe(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return n, missing, total, mean, maximum, norm and sd, with one row per group and column_name."""
    keys = list(map(quoted, keys))
    moments_by_column = {
        unquoted(name): Moments(name, prefix=f"_column{index}_")
        for index, name in enumerate(columns)
    }
    max_exprs = [
        F.max(finite_or_null(col(quoted(name)).cast("double"))).alias(
            f"{moments.prefix}max"
        )
        for name, moments in moments_by_column.items()
    ]
    stats_df = summarize(
        df,
        keys,
        *moments_by_column.values(),
        extra=[count("*").alias("_rows"), *max_exprs],
    )
    unpivot_expr = stack_rows(
        ["column_name", "maximum", *_ONE.names],
        (
            [lit(name), f"{moments.prefix}max", *moments.names]
            for name, moments in moments_by_column.items()
        ),
    )
    return stats_df.select(*keys, "_rows", unpivot_expr).select(
        *keys,
        "column_name",
        "n",
        (col("_rows") - _ONE.n).alias("missing"),
        _ONE.total("a").alias("total"),
        _ONE.mean("a").alias("mean"),
        "maximum",
        _ONE.norm("a").alias("norm"),
        _ONE.sd("a").alias("sd"),
    )


def dot_products(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute dot and centered_dot for each column pair, including self-pairs, on the n rows where all are finite."""
    keys = list(map(quoted, keys))
    moments = Moments(*map(unquoted, columns))
    unpivot_expr = stack_rows(
        ["column_a", "column_b", "n", "dot", "centered_dot"],
        (
            [lit(a), lit(b), "n", moments.dot(a, b), moments.scatter(a, b)]
            for a, b in moments.pairs
        ),
    )
    return summarize(df, keys, moments).select(*keys, unpivot_expr)


def correlations(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute correlation and angle_degrees for each column pair, on the n rows where both columns are finite."""
    keys, columns = list(map(quoted, keys)), map(unquoted, columns)
    moments_by_pair = {
        pair: Moments(*pair, prefix=f"_pair{index}_")
        for index, pair in enumerate(combinations(columns, 2))
    }
    unpivot_expr = stack_rows(
        ["column_a", "column_b", "n", *_TWO.scatter_names.values()],
        (
            [lit(a), lit(b), moments.count_name, *moments.scatter_names.values()]
            for (a, b), moments in moments_by_pair.items()
        ),
    )
    return (
        summarize(df, keys, *moments_by_pair.values())
        .select(*keys, unpivot_expr)
        .select(
            *keys,
            "column_a",
            "column_b",
            "n",
            _TWO.correlation("a", "b").alias("correlation"),
        )
        .withColumn("angle_degrees", angle_degrees("correlation"))
    )


def correlation_matrix(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Compute the correlation for each pair of 1-based dimensions dim_a < dim_b of an array column.

    Only the n vectors with exactly `width` elements, all finite, are included. Each task's scatter matrix is exploded
    into one row per cell, and the cells are merged in a distributed aggregation.
    """
    a, b = col("a"), col("b")

    def explode_index_pairs(input_df: DataFrame) -> DataFrame:
        exploded_df = input_df.withColumn(
            "b", explode(sequence(lit(1), lit(width - 1)))
        )
        return exploded_df.withColumn("a", explode(sequence(lit(0), b - 1)))

    if width < 2:
        raise ValueError("a correlation matrix needs vectors of at least two elements")
    partial_moments_df = partial_moments(
        df.where(size(vector_col) == width), vector_col
    ).where("n > 0")
    moment_exprs = [
        "n",
        get("mean", a),
        get("mean", b),
        scatter_cell(a, a),
        scatter_cell(a, b),
        scatter_cell(b, b),
    ]
    pair_moments_df = explode_index_pairs(partial_moments_df).select(
        a, b, *alias_columns(dict(zip(_TWO.names, moment_exprs, strict=True)))
    )
    zero_counts_df = explode_index_pairs(
        df.sparkSession.range(1, numPartitions=1)
    ).select(a, b, lit(0).alias("n"))
    return pool_moments(
        pair_moments_df.unionByName(zero_counts_df, allowMissingColumns=True),
        ["a", "b"],
        _TWO,
    ).select(
        (a + 1).alias("dim_a"),
        (b + 1).alias("dim_b"),
        "n",
        _TWO.correlation("a", "b").alias("correlation"),
    )
