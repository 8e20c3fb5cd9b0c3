"""Linear model prediction, evaluation, conversion to raw units, and persistence."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from slopewise.functions import vectors
from slopewise.functions.columns import (
    ColumnOrName,
    as_column,
    finite_or_null,
    is_finite,
    quoted,
)
from slopewise.operators.lookup import join_lookup
from slopewise.operators.moments import Moments
from slopewise.storage.folders import Folder, checkpoint

_SAVED_MODEL_SCHEMA = "intercept double, weights array<double>, offsets array<double>, scales array<double>"
_NAMED_MODEL_SCHEMA = f"model_name string, raw_intercept double, raw_weights array<double>, {_SAVED_MODEL_SCHEMA}"
# An MSE computed from moments is reliable if its estimated rounding error is at most this fraction of 1 + MSE.
_MIN_RELIABLE_ERROR_RATIO = 1e-7
_ROUNDING_TOLERANCE = 4e-16


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model of the form ``intercept + sum of weight * (x - offset) / scale``.

    Parameters are column expressions, so the class can represent either one fixed model or a different model per row.
    A model without offsets and scales is in raw units.
    """

    intercept: Column
    weights: Sequence[Column]
    offsets: Sequence[Column] = ()
    scales: Sequence[Column] = ()

    @classmethod
    def in_columns(cls, predictor_count: int, prefix: str = "") -> "LinearModel":
        """Build a per-row model from the prefixed ``intercept`` and ``weights`` columns."""
        return cls(
            col(f"{prefix}intercept"),
            [get(f"{prefix}weights", i) for i in range(predictor_count)],
        )

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        """Build a fixed model from a collected row's intercept, weights, and optional offsets and scales."""

        def to_literals(values: Sequence[float | None]) -> list[Column]:
            return [lit(value).cast("double") for value in values]

        scaling = (
            to_literals(row.asDict().get(name) or ()) for name in ("offsets", "scales")
        )
        return cls(*to_literals([row.intercept]), to_literals(row.weights), *scaling)

    def is_usable(self) -> Column:
        """Return whether all parameters are finite and all scales are nonzero."""
        is_valid = is_finite(self.intercept, *self.weights, *self.offsets, *self.scales)
        for scale in self.scales:
            is_valid &= scale != 0
        return is_valid

    def predict(self, *features: ColumnOrName) -> Column:
        """Return the prediction for the feature columns, or null if any feature is not finite."""
        values = [as_column(feature).cast("double") for feature in features]
        return when(is_finite(*values), self._value_at(values))

    def predict_vector(self, features: ColumnOrName) -> Column:
        """Return the prediction for an array column of features."""
        return self._value_at(
            [get(features, index) for index in range(len(self.weights))]
        )

    def in_raw_units(self) -> "LinearModel":
        """Return an equivalent model without offsets and scales."""
        if not self.scales:
            return self
        weights = [
            try_divide(weight, scale)
            for weight, scale in zip(self.weights, self.scales, strict=True)
        ]
        return LinearModel(self._value_at([lit(0.0)] * len(weights)), weights)

    def bias(self, moments: Moments) -> Column:
        """Compute the mean error (prediction minus response) from the moments."""
        return self._value_at(
            [moments.mean(x) for x in moments.predictors]
        ) - moments.mean(moments.response)

    def mse(self, moments: Moments) -> Column:
        """Compute the mean squared error from the moments, as the residual variance plus the squared bias.

        This allows any number of models to be evaluated on a group without joining them to its source rows.
        """
        coefs = dict(
            zip(
                moments.variables,
                [*self.in_raw_units().weights, lit(-1.0)],
                strict=True,
            )
        )
        terms = {
            (a, b): coefs[a] * coefs[b] * moments.scatter(a, b)
            for a, b in moments.pairs
        }
        residual_scatter = sum(
            term if a == b else 2 * term for (a, b), term in terms.items()
        )
        return try_divide(greatest(residual_scatter, lit(0.0)), moments.n) + F.pow(
            self.bias(moments), 2
        )

    def mse_rounding(self, moments: Moments) -> Column:
        """Estimate the rounding error in `mse`, which subtracts large sums and is prone to cancellation."""
        abs_coefs = dict(
            zip(
                moments.variables,
                [*map(F.abs, self.in_raw_units().weights), lit(1.0)],
                strict=True,
            )
        )
        centered_norm_bound = sum(
            coef * moments.centered_norm(a) for a, coef in abs_coefs.items()
        )
        norm_bound = sum(coef * moments.norm(a) for a, coef in abs_coefs.items())
        return try_divide(
            _ROUNDING_TOLERANCE * centered_norm_bound * norm_bound, moments.n
        )

    def _value_at(self, features: Sequence[Column]) -> Column:
        if self.scales:
            scaling = zip(features, self.offsets, self.scales, strict=True)
            features = [try_divide(x - offset, scale) for x, offset, scale in scaling]
        return sum(
            (weight * x for weight, x in zip(self.weights, features, strict=True)),
            self.intercept,
        )


def mean_squared_error(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the mean squared error, which is null on overflow."""
    return finite_or_null(avg(F.pow(as_column(label) - as_column(prediction), 2)))


def recompute_unreliable_mse(
    scores: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    moments: Moments,
    model: LinearModel,
    mse_col: str = "mse",
) -> DataFrame:
    """Recompute from the source rows any MSE that is too small relative to its moments to be numerically reliable.

    Each row of `scores` holds a group's keys and moments, a model, and its moment-based MSE in `mse_col`.
    Unreliable values are rare, and `df` is rescanned only if there is at least one.
    """
    keys = list(map(quoted, keys))
    is_unreliable = model.mse_rounding(moments) > _MIN_RELIABLE_ERROR_RATIO * (
        1 + col(mse_col)
    )
    scores = checkpoint(
        scores.withColumn("_unsure", when(is_unreliable, monotonically_increasing_id()))
    )
    unreliable = scores.where(isnotnull("_unsure"))
    if unreliable.isEmpty():
        return scores.drop("_unsure")

    # Center on the group means to keep the terms small and limit rounding error.
    params = [
        model.bias(moments),
        *model.in_raw_units().weights,
        *map(moments.mean, moments.variables),
    ]
    model_struct = struct("_unsure", array(*params).alias("_parts"))
    models_by_group = unreliable.groupBy(*keys).agg(
        collect_list(model_struct).alias("_models")
    )
    values = array(*(col(quoted(a)).cast("double") for a in moments.variables)).alias(
        "_values"
    )
    joined = join_lookup(
        df.where(moments.is_used()).select(*keys, values),
        models_by_group,
        keys,
        "inner",
    )

    predictor_count = len(moments.predictors)
    centered = [
        get("_values", i) - get("_parts", 1 + predictor_count + i)
        for i in range(predictor_count + 1)
    ]
    prediction = sum(
        (get("_parts", 1 + i) * centered[i] for i in range(predictor_count)),
        get("_parts", 0),
    )
    by_model = joined.select("_values", inline("_models")).groupBy("_unsure")
    recomputed = by_model.agg(
        mean_squared_error(centered[-1], prediction).alias("_measured")
    )
    corrected = (
        unreliable.join(recomputed, "_unsure", "left")
        .withColumn(mse_col, col("_measured"))
        .drop("_measured")
    )
    return scores.where(isnull("_unsure")).unionByName(corrected).drop("_unsure")


def save_model(model_df: DataFrame, folder: Folder) -> None:
    """Write a closed-form or gradient descent model to a new folder, with any scaling and its training metrics."""
    folder.publish(model_df)


def load_model(folder: Folder) -> LinearModel | None:
    """Load the model written by `save_model`, or return None if there was no data to fit."""
    rows = folder.read(_SAVED_MODEL_SCHEMA).take(2)
    if len(rows) > 1:
        raise ValueError(f"{folder.path} holds more than one model")
    return LinearModel.from_row(rows[0]) if rows else None


def load_models(folder: Folder) -> DataFrame:
    """Load all models with finite coefficients, of any type or size, as model_name and raw intercept and weights."""
    coefs = [
        coalesce(f"raw_{name}", name).alias(name) for name in ("intercept", "weights")
    ]
    df = folder.read(_NAMED_MODEL_SCHEMA).select(
        coalesce("model_name", lit("model")).alias("model_name"), *coefs
    )
    return df.where(is_finite("intercept", vectors.total("weights")))


def predict_with_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Score each row with every model that has a matching feature count, adding ``model_name`` and ``prediction``.

    A row with no matching model is returned once, with nulls in both columns.
    """
    model = struct(
        "model_name",
        col("intercept").alias("_intercept"),
        col("weights").alias("_weights"),
    )
    models_by_size = models.groupBy(array_size("weights").alias("_size")).agg(
        collect_list(model).alias("_models")
    )
    joined = join_lookup(
        df.withColumn("_size", array_size("features")), models_by_size, ["_size"]
    )
    prediction = finite_or_null(
        col("_intercept") + vectors.dot("_weights", "features")
    ).alias("prediction")
    return joined.select("*", inline_outer("_models")).select(
        *map(quoted, df.columns), "model_name", prediction
    )
