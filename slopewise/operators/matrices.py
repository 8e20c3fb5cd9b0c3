"""Moments in matrix form, for wide data and for operations that need linear algebra or iteration.

A row of matrix moments holds ``n``, the array ``mean`` and the array ``root``: a row-major matrix R such that R'R is
the scatter matrix. Each task reduces its centered rows to this square-root factor by QR decomposition, so only small
partial aggregates are shuffled. Unlike the scatter matrix, the root preserves precision when the error is tiny
relative to the variance, and it never has more rows than the data.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.functions import vectors
from slopewise.functions.columns import ColumnOrName, as_column
from slopewise.operators.moments import Moments, summarize

MATRIX_SCHEMA = "n bigint, mean array<double>, root array<double>"
# Below this correlation matrix determinant, predictors are too collinear for their slopes to be meaningful.
MIN_DETERMINANT = 1e-8
# Generated code grows quadratically with the number of variables, so a matrix product is faster above this limit.
MAX_VARIABLES_AS_COLUMNS = 4
# Tolerances on the predictors' spread relative to their magnitude. Models ignore directions below the first so that
# predictions keep a few significant digits. Directions below the second contain only rounding error.
USABLE_SPREAD, ROUNDING_SPREAD = 1e-10, 1e-14

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class MomentArrays:
    """Moments of a batch of datasets, stored as NumPy arrays whose first axis indexes the dataset.

    The last variable is the response. Coefficients are the predictor weights followed by the intercept.
    """

    n: np.ndarray
    mean: np.ndarray
    root: np.ndarray

    @classmethod
    def of_runs(cls, rows: np.ndarray, run_lengths: np.ndarray) -> "MomentArrays":
        """Compute the moments of each run of consecutive rows, skipping rows with non-finite values."""
        row_moments = cls(
            np.isfinite(rows).all(axis=1).astype(int),
            rows,
            np.empty((len(rows), 0, rows.shape[1])),
        )
        return row_moments.merged_runs(run_lengths)

    @classmethod
    def from_scatter(
        cls, n: np.ndarray, mean: np.ndarray, scatter: np.ndarray
    ) -> "MomentArrays":
        """Build moments from row counts, means and scatter matrices."""
        norms = np.sqrt(np.maximum(np.diagonal(scatter, axis1=1, axis2=2), 0))[:, None]
        divisors = np.where(norms > 0, norms, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.nan_to_num(scatter / divisors / divisors.mT)
        )
        return cls(
            n,
            mean,
            np.sqrt(np.maximum(eigenvalues, 0))[..., None] * eigenvectors.mT * norms,
        )

    @classmethod
    def from_arrow(cls, stats: pa.RecordBatch | pa.Table) -> "MomentArrays":
        """Load one dataset per row of matrix moments or `to_matrix_moments` output."""
        n = np.asarray(stats["n"])
        mean = as_matrix(stats["mean"])
        num_datasets, width = mean.shape
        if "root" in stats.column_names:
            return cls(
                n, mean, as_matrix(stats["root"]).reshape(num_datasets, -1, width)
            )
        return cls.from_scatter(
            n, mean, as_matrix(stats["scatter"]).reshape(num_datasets, width, width)
        )

    def __getitem__(self, chosen: slice | np.ndarray) -> "MomentArrays":
        return MomentArrays(self.n[chosen], self.mean[chosen], self.root[chosen])

    @cached_property
    def scatter(self) -> np.ndarray:
        """Scatter matrices: the pairwise dot products of the centered variables."""
        return self.root.mT @ self.root

    def columns(self) -> Arrays:
        """Return the `MATRIX_SCHEMA` column values."""
        return {
            "n": self.n,
            "mean": self.mean,
            "root": self.root.reshape(len(self.n), -1),
        }

    def merged_runs(self, run_lengths: np.ndarray) -> "MomentArrays":
        """Merge the moments of each run of consecutive datasets (Chan, Golub and LeVeque, 1979).

        Shifting by the mean of a run's first dataset keeps the variance of a constant variable at exactly zero.
        """
        non_empty = self[self.n > 0]
        run_lengths = np.bincount(
            np.arange(len(run_lengths)).repeat(run_lengths)[self.n > 0],
            minlength=len(run_lengths),
        )
        width = self.mean.shape[1]
        has_rows = run_lengths > 0
        n = np.zeros(len(run_lengths), np.int64)
        mean = np.zeros((len(run_lengths), width))
        starts = (np.cumsum(run_lengths) - run_lengths)[has_rows]
        counts = non_empty.n[:, None]

        n[has_rows] = np.add.reduceat(non_empty.n, starts)
        deltas = non_empty.mean - non_empty.mean[starts].repeat(
            run_lengths[has_rows], axis=0
        )
        shift = np.add.reduceat(counts * deltas, starts) / n[has_rows, None]
        mean[has_rows] = non_empty.mean[starts] + shift
        between_group_root = np.sqrt(counts) * (
            deltas - shift.repeat(run_lengths[has_rows], axis=0)
        )
        stacked = np.concatenate([non_empty.root, between_group_root[:, None]], axis=1)
        return MomentArrays(
            n,
            mean,
            _gram_roots(stacked.reshape(-1, width), run_lengths * stacked.shape[1]),
        )

    def pooled(self, membership: np.ndarray | None = None) -> "MomentArrays":
        """Pool all datasets into one, or into one per row of a boolean membership matrix."""
        membership = (
            np.ones((1, len(self.n)), bool) if membership is None else membership
        )
        return self[np.nonzero(membership)[1]].merged_runs(membership.sum(axis=1))

    def scaled(self, offsets: np.ndarray, scales: np.ndarray) -> "MomentArrays":
        """Return the moments after transforming each predictor x to (x - offset) / scale."""
        ones = np.ones(len(self.n))
        offsets = np.column_stack([offsets, 0 * ones])
        scales = np.column_stack([scales, ones])
        return MomentArrays(
            self.n, (self.mean - offsets) / scales, self.root / scales[:, None]
        )

    def squares(self) -> np.ndarray:
        """Return each predictor's sum of squared deviations from its mean."""
        return (self.root[..., :-1] ** 2).sum(axis=1)

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each centered predictor, or 1 for a constant predictor to avoid division by zero."""
        return np.sqrt(np.where(self.squares() > 0, self.squares(), 1))

    def unit_root(self) -> np.ndarray:
        """Return the square-root factor of the predictors' correlation matrix, with zeros for constant predictors."""
        return np.nan_to_num(self.root[..., :-1] / self.lengths()[:, None])

    def correlations(self) -> np.ndarray:
        """Return the predictors' correlation matrix, with zeros for constant predictors."""
        return self.unit_root().mT @ self.unit_root()

    def least_spread(self, rtol: float = USABLE_SPREAD) -> np.ndarray:
        """Return the singular value cutoff: `rtol` times the predictors' largest magnitude-to-spread ratio, capped at 1e-6."""
        magnitudes = np.sqrt(
            1 + self.n[:, None] * (self.mean[:, :-1] / self.lengths()) ** 2
        )
        return np.fmin(
            rtol * np.max(magnitudes, axis=1, where=self.squares() > 0, initial=1), 1e-6
        )

    def is_determined(self) -> np.ndarray:
        """Return whether each dataset has a unique solution: enough rows and no constant or collinear predictors."""
        return (self.n >= self.mean.shape[1]) & (
            np.linalg.det(self.correlations()) >= MIN_DETERMINANT
        )

    def through_means(self, weights: np.ndarray) -> np.ndarray:
        """Append the optimal intercept to the given weights."""
        return np.column_stack(
            [weights, self.mean[:, -1] - (weights * self.mean[:, :-1]).sum(axis=1)]
        )

    def best_coefficients(self, rtol: float = USABLE_SPREAD) -> np.ndarray:
        """Return least-squares coefficients. If not unique, choose those with minimum-norm standardized weights."""
        u, singular_values, vh = np.linalg.svd(self.unit_root(), full_matrices=False)
        divisors = np.where(
            singular_values > self.least_spread(rtol)[:, None], singular_values, np.inf
        )
        standardized = vh.mT @ (u.mT @ self.root[..., -1:] / divisors[..., None])
        return self.through_means(
            (self.squares() > 0) * standardized[..., 0] / self.lengths()
        )

    def mse(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the MSE (variance plus squared bias) of each coefficient row on its own dataset, or on a single shared one."""
        factors = np.column_stack([coefficients[:, :-1], -np.ones(len(coefficients))])
        bias = (factors * self.mean).sum(axis=1) + coefficients[:, -1]
        return ((self.root @ factors[..., None]) ** 2).sum(axis=(1, 2)) / np.maximum(
            self.n, 1
        ) + bias**2

    def stand_in_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a compact design matrix A and responses b such that the MSE is the squared norm of ``A @ c - b``."""
        rows = np.concatenate(
            [
                self.root / np.sqrt(np.maximum(self.n, 1))[:, None, None],
                self.mean[:, None],
            ],
            axis=1,
        )
        responses = rows[..., -1].copy()
        rows[:, :-1, -1], rows[:, -1, -1] = 0, 1
        return rows, responses


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an array column to a matrix. Null elements become NaN, and shorter arrays are zero-padded."""
    values = np.asarray(pc.list_flatten(arrays).fill_null(np.nan), dtype=float)
    lengths = np.asarray(pc.list_value_length(arrays))
    if lengths.min() == lengths.max():
        return values.reshape(len(arrays), -1)
    matrix = np.zeros((len(arrays), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def to_record_batch(
    columns: Mapping[str, np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch from a vector per scalar column and a matrix per array column. Non-finite values become null."""

    def to_arrow_array(values: np.ndarray | pa.Array) -> pa.Array:
        if isinstance(values, pa.Array):
            return values
        if values.ndim == 2:
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(offsets, to_arrow_array(values.ravel()))
        return pa.array(
            values, mask=~np.isfinite(values) if values.dtype.kind == "f" else None
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name]).cast(field.type) for field in schema],
        schema=schema,
    )


def to_matrix_moments(stats: DataFrame, moments: Moments) -> DataFrame:
    """Replace the moment columns with ``n``, ``mean`` and ``scatter``, which is used in place of ``root``."""
    scatter_cols = [
        moments.scatter(a, b) for a in moments.variables for b in moments.variables
    ]
    return stats.select(
        *(name for name in stats.columns if name not in moments.names),
        moments.n.alias("n"),
        array(*moments.mean_names.values()).alias("mean"),
        array(*scatter_cols).alias("scatter"),
    )


def scatter_cell(i: Column | int, j: Column | int) -> Column:
    """Return the scatter matrix entry at the 0-based position (i, j) from a row of matrix moments."""
    products = transform(
        _root_row_starts(),
        lambda offset: get("root", offset + i) * get("root", offset + j),
    )
    return vectors.total(products)


def predictor_moments(stats: DataFrame) -> DataFrame:
    """Explode to one row per 0-based ``predictor`` index, with the matrix moments of that predictor and the response."""

    def select_pair(array_col: str, offset: Column) -> Column:
        return array(
            get(array_col, offset + col("predictor")),
            get(array_col, offset + size("mean") - 1),
        )

    exploded = stats.withColumn(
        "predictor", explode(sequence(lit(0), size("mean") - 2))
    )
    root = flatten(
        transform(_root_row_starts(), lambda offset: select_pair("root", offset))
    )
    return exploded.withColumn("root", root).withColumn(
        "mean", select_pair("mean", lit(0))
    )


def partial_moments(df: DataFrame, vector: ColumnOrName, *keys: str) -> DataFrame:
    """Aggregate matrix moments by key within each partition, without a shuffle.

    All vectors in a group must have the same length. Vectors with a non-finite element are skipped.
    """
    sorted_df = df.select(*keys, as_column(vector).alias("_vector"))
    sorted_df = sorted_df.sortWithinPartitions(*keys) if keys else sorted_df
    schema = StructType([*sorted_df.schema[:-1], *StructType.fromDDL(MATRIX_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_array_length(batches, "_vector"):
            groups, run_lengths = _run_length_encode_keys(batch, keys)
            yield to_record_batch(
                groups
                | MomentArrays.of_runs(
                    as_matrix(batch["_vector"]), run_lengths
                ).columns(),
                arrow_schema,
            )

    return sorted_df.mapInArrow(
        lambda batches: _merge_sorted(summarize_batches(batches), keys), schema
    )


def merge_moments(partials: DataFrame, *keys: str) -> DataFrame:
    """Merge partial matrix moments, such as per-task or per-batch aggregates, into one row per group."""
    partials = partials.select(*keys, "n", "mean", "root")
    shuffled = (
        partials.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else partials.repartition(1)
    )
    return shuffled.mapInArrow(
        lambda batches: _merge_sorted(_rebatch_by_array_length(batches, "mean"), keys),
        partials.schema,
    )


def summarize_vectors(df: DataFrame, vector: ColumnOrName, *keys: str) -> DataFrame:
    """Compute the matrix moments of an array column, per group or globally. Empty input produces no rows."""
    return merge_moments(partial_moments(df, vector, *keys), *keys)


def summarize_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the matrix moments of numeric columns. Like `summarize`, return exactly one row if there are no keys."""
    if len(columns) <= MAX_VARIABLES_AS_COLUMNS:
        return to_matrix_moments(
            summarize(df, keys, Moments(*columns)), Moments(*columns)
        )
    vector_df = df.select(
        *keys, array(*(col(name).cast("double") for name in columns)).alias("_vector")
    )
    if not keys:
        null_vector = array_repeat(lit(None).cast("double"), len(columns))
        vector_df = vector_df.union(
            df.sparkSession.range(1, numPartitions=1).select(null_vector)
        )
    return summarize_vectors(vector_df, "_vector", *keys)


def solve_per_group(
    stats: DataFrame,
    solver: Callable[[MomentArrays], Iterable[Arrays]],
    result_ddl: str,
) -> DataFrame:
    """Replace each row's mean and root (or scatter) with the `result_ddl` columns computed by `solver`.

    `solver` runs on the executors, on one batch of groups at a time. Each result it yields produces one row per group.
    """
    passthrough_schema = stats.drop("mean", "root", "scatter").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_array_length(batches, "mean"):
            with np.errstate(all="ignore"):
                results = list(solver(MomentArrays.from_arrow(batch)))
            for result in results:
                yield to_record_batch(
                    {**{name: batch[name] for name in passthrough_cols}, **result},
                    arrow_schema,
                )

    return stats.mapInArrow(solve_batches, schema)


def solve_across_parts(
    stats: DataFrame,
    part_col: str,
    num_parts: int,
    solver: Callable[[MomentArrays], Arrays],
    result_ddl: str,
) -> DataFrame:
    """Apply `solver` to the moments of a fixed number of parts, such as folds, returning rows with schema `result_ddl`.

    `part_col` holds the 0-based part index. A missing part has n = 0. If all parts are empty, the result is empty.
    """
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def solve_parts(table: pa.Table) -> pa.Table:
        part_ids = np.asarray(table[part_col])
        if not np.isin(part_ids, range(num_parts)).all():
            raise ValueError(f"'{part_col}' must be a number from 0 to {num_parts - 1}")
        with np.errstate(all="ignore"):
            part_moments = MomentArrays.from_arrow(table).pooled(
                np.arange(num_parts)[:, None] == part_ids
            )
            return pa.Table.from_batches(
                [to_record_batch(solver(part_moments), arrow_schema)]
            )

    return stats.where("n > 0").groupBy().applyInArrow(solve_parts, schema)


def _root_row_starts() -> Column:
    return sequence(lit(0), size("root") - 1, size("mean"))


def _gram_roots(rows: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Reduce each run of rows to a matrix with the same Gram matrix and no more rows than columns."""
    width = rows.shape[1]
    starts = np.cumsum(run_lengths) - run_lengths
    roots = np.zeros((len(run_lengths), np.clip(run_lengths.max(), 1, width), width))
    # Bucket runs by length and zero-pad them so that each bucket is decomposed in one batched call.
    buckets = np.frexp(run_lengths)[1]
    for bucket in np.unique(buckets):
        run_ids = np.flatnonzero(buckets == bucket)
        offsets = np.arange(run_lengths[run_ids].max())
        in_bounds = offsets < run_lengths[run_ids, None]
        padded = np.zeros((*in_bounds.shape, width))
        padded[in_bounds] = rows[(starts[run_ids, None] + offsets)[in_bounds]]
        roots[run_ids, : len(offsets)] = (
            np.linalg.qr(padded, mode="r") if len(offsets) > width else padded
        )
    return roots


def _run_ends(values: pa.Array) -> np.ndarray:
    return pc.run_end_encode(values).run_ends.to_numpy()


def _rebatch_by_array_length(
    batches: Iterable[pa.RecordBatch], array_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the array length in `array_col` changes."""
    for batch in batches:
        ends = _run_ends(pc.list_value_length(batch[array_col])).tolist()
        yield from (batch[start:end] for start, end in zip([0, *ends], ends))


def _run_length_encode_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the key values and length of each run of consecutive rows with equal keys."""
    ends = np.unique(
        np.concatenate([[batch.num_rows], *(_run_ends(batch[key]) for key in keys)])
    )
    return {key: batch[key].take(ends - 1) for key in keys}, np.diff(ends, prepend=0)


def _merge_sorted(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge rows of matrix moments that are sorted by key, keeping at most one batch in memory."""
    pending = []
    for batch in batches:
        if pending and len(pending[0]["mean"][0]) != len(batch["mean"][0]):
            yield pending.pop()
        batch = pa.concat_batches([*pending, batch])
        groups, run_lengths = _run_length_encode_keys(batch, keys)
        merged = to_record_batch(
            groups | MomentArrays.from_arrow(batch).merged_runs(run_lengths).columns(),
            batch.schema,
        )
        pending = [merged[-1:]]
        yield merged[:-1]
    yield from pending
