"""Centering, standardization and L2 normalization for scalar and array columns."""

from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnotnull,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from slopewise.functions.columns import finite_or_null, alias_columns, quoted
from slopewise.operators.lookup import join_lookup
from slopewise.operators.matrices import scatter_cell, summarize_vectors
from slopewise.operators.moments import Moments, summarize, summarize_arrays


class Scaling(StrEnum):
    """A scaling method of the form (x - offset) / divisor."""

    RAW = "raw"
    CENTERED = "centered"
    STANDARDIZED = "standardized"
    UNIT = "unit"

    @property
    def subtracts_mean(self) -> bool:
        """Whether the offset is the mean rather than zero."""
        return self in (Scaling.CENTERED, Scaling.STANDARDIZED)


def rescale(
    df: DataFrame, outputs: Mapping[str, tuple[Scaling, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Add columns scaled by per-group statistics, specified as ``{output column: (scaling, input column)}``.

    Each column's statistics come from its own finite values. The output is null where the value is not finite or the
    divisor is zero. Statistics are aggregated and joined back, since a window would process each group in one task.
    """
    input_cols = dict.fromkeys(column for _, column in outputs.values())
    moments_by_col = {
        column: Moments(column, prefix=f"_column{index}_")
        for index, column in enumerate(input_cols)
    }
    params, scaled_cols = {}, {}
    for index, (name, (scaling, column)) in enumerate(outputs.items()):
        offset = f"_offset_{index}"
        divisor = f"_divisor_{index}"
        params[offset], params[divisor] = _offset_and_divisor(
            scaling, moments_by_col[column], column
        )
        scaled_cols[name] = try_divide(
            finite_or_null(col(quoted(column)).cast("double")) - col(offset), divisor
        )
    stats = summarize(
        df, keys, *moments_by_col.values(), extra=[count("*").alias("_rows")]
    )
    params_df = stats.select(*map(quoted, keys), "_rows", *alias_columns(params))
    return (
        join_lookup(df, params_df, keys, row_count="_rows")
        .withColumns(scaled_cols)
        .drop("_rows", *params)
    )


def rescale_arrays(
    df: DataFrame, vector_col: str, outputs: Mapping[str, Scaling]
) -> DataFrame:
    """Scale each array by its own statistics, adding the columns specified as ``{output column: scaling}``.

    The output is null if the array is empty, contains a non-finite value, or has a divisor of zero.
    """
    moments = Moments(vector_col, prefix="_")

    def scale_array(scaling: Scaling) -> Column:
        offset, divisor = _offset_and_divisor(scaling, moments, vector_col)
        is_defined = isnotnull(moments.mean(vector_col)) & (divisor > 0)
        return when(
            is_defined, transform(quoted(vector_col), lambda x: (x - offset) / divisor)
        )

    scaled_cols = {name: scale_array(scaling) for name, scaling in outputs.items()}
    return summarize_arrays(df, moments).withColumns(scaled_cols).drop(*moments.names)


def standardize_features(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Standardize each feature in an array column by its mean and sample standard deviation over all rows.

    Each array must have `size` finite elements. Constant features become 0, so the output can always be fitted.
    """
    stddevs = [sqrt(try_divide(scatter_cell(i, i), col("n") - 1)) for i in range(size)]
    stats = summarize_vectors(df, vector_col).select(
        col("mean").alias("_means"), array(*stddevs).alias("_sds")
    )
    scaled = [
        try_divide(get(vector_col, i) - get("_means", i), get("_sds", i))
        for i in range(size)
    ]
    return (
        join_lookup(df, stats, [])
        .withColumn(vector_col, array(*map(zeroifnull, scaled)))
        .drop("_means", "_sds")
    )


def _offset_and_divisor(
    scaling: Scaling, moments: Moments, variable: str
) -> tuple[Column, Column]:
    offset = moments.mean(variable) if scaling.subtracts_mean else lit(0.0)
    if scaling == Scaling.STANDARDIZED:
        return offset, moments.sd(variable)
    if scaling == Scaling.UNIT:
        return offset, moments.norm(variable)
    return offset, lit(1.0)
