"""Per-group regression with shrinkage toward a shared prior, to handle small, collinear and unseen groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from slopewise.functions.columns import finite_or_null, alias_columns
from slopewise.operators import least_squares
from slopewise.operators.lookup import join_lookup
from slopewise.operators.models import LinearModel
from slopewise.operators.moments import Moments, summarize
from slopewise.storage.folders import checkpoint

# Fraction of a predictor's scatter added to its penalty, so even very large collinear groups have a unique solution.
_RELATIVE_PENALTY = 1e-3


def forecast(
    training_df: DataFrame,
    scoring_df: DataFrame,
    response: str,
    predictors: Sequence[str],
    keys: Sequence[str],
    prior_weight: float = 1.0,
) -> DataFrame:
    """Add a finite ``prediction`` of the response to `scoring_df`. Return no rows if there is no valid training data.

    Fit a ridge regression per group, shrinking its slopes toward the median slopes across groups with a strength
    equivalent to `prior_weight` typical rows. The prior dominates when a group has few rows or a predictor is
    constant or collinear. Predictions for unseen groups use the median slopes centered on the median means, and are
    clipped to the range of the per-group mean responses.
    """
    moments = Moments(*predictors, response)
    stats = checkpoint(summarize(training_df, keys, moments).where(moments.n > 0))
    prior = _estimate_prior(stats, moments)
    if prior.lowest is None:
        return scoring_df.limit(0).withColumn("prediction", lit(0.0))

    penalized = {moments.count_name: moments.n + len(predictors)}
    for x in predictors:
        sxx = moments.scatter(x, x)
        penalty = _RELATIVE_PENALTY * sxx + prior_weight * (
            prior[f"variance_{x}"] or 1.0
        )
        penalized[moments.scatter_names[x, x]] = sxx + penalty
        penalized[moments.scatter_names[x, response]] = (
            moments.scatter(x, response) + penalty * prior[f"slope_{x}"]
        )
    models = least_squares.solve(stats.withColumns(penalized), moments, prefix="_own_")

    group_model = LinearModel.in_columns(len(predictors), prefix="_own_")
    baseline = lit(prior[f"mean_{response}"])
    prior_prediction = sum(
        (prior[f"slope_{x}"] * (col(x) - prior[f"mean_{x}"]) for x in predictors),
        baseline,
    )
    fallback = coalesce(finite_or_null(prior_prediction), baseline)
    prediction = coalesce(
        finite_or_null(group_model.predict(*predictors)),
        greatest(least(fallback, lit(prior.highest)), lit(prior.lowest)),
    )
    with_models = join_lookup(
        scoring_df, models.select(*keys, "_own_intercept", "_own_weights"), keys
    )
    return with_models.select(*scoring_df.columns, prediction.alias("prediction"))


def _estimate_prior(stats: DataFrame, moments: Moments) -> Row:
    """Estimate the prior from medians across groups, so that no large or outlying group dominates it."""

    def approx_median(value: Column) -> Column:
        return coalesce(percentile_approx(finite_or_null(value), 0.5), lit(0.0))

    mean_response = finite_or_null(moments.mean(moments.response))
    aggregates = {"lowest": F.min(mean_response), "highest": F.max(mean_response)}
    aggregates |= {
        f"mean_{a}": approx_median(moments.mean(a)) for a in moments.variables
    }
    for index, x in enumerate(moments.predictors):
        aggregates[f"slope_{x}"] = approx_median(get("weights", index))
        aggregates[f"variance_{x}"] = approx_median(
            when(moments.varies(x), F.pow(moments.sd(x), 2))
        )
    return least_squares.solve(stats, moments).agg(*alias_columns(aggregates)).first()
