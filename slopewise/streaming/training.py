"""Streaming jobs that train regression models incrementally."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from slopewise.functions.columns import array_to_columns, is_finite
from slopewise.operators import least_squares
from slopewise.operators.descent import GradientDescent
from slopewise.operators.matrices import MATRIX_SCHEMA, merge_moments, partial_moments
from slopewise.operators.moments import Moments, pool_moments
from slopewise.operators.selection import get_latest_records
from slopewise.operators.stepwise import (
    ONLINE_SCHEMA,
    DescentState,
    get_latest_state,
    learn_online,
)
from slopewise.plans.points import FEATURE_COUNT, features_and_label, weight_columns
from slopewise.registry import job
from slopewise.sources.formats import filter_valid_records, parse_points
from slopewise.storage.batch_log import BatchLog
from slopewise.storage.folders import checkpoint, output_folder
from slopewise.storage.keyed_table import KeyedTable
from slopewise.streaming.arrivals import (
    run_foreach_batch,
    read_line_stream,
    splitting_hot_partitions,
    read_table_stream,
)

log = logging.getLogger(__name__)

_PLANE_MOMENTS = Moments("x1", "x2", "y")
# A task's partial aggregate for one study holds about thirty numbers, roughly the size of this many observations.
_ROWS_PER_PARTIAL = 5


@job
def stream_study_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally fit each study's least-squares regression of y on x1 and x2, deduplicating observations by id.

    After each batch, the updated moments and models of studies with new observations are upserted into the ``models``
    table. Duplicates can arrive at any time, so the state store retains every id on disk. A batch shuffles only its
    own rows and the stored moments of the studies it affects.

    Deduplication spreads each study across all partitions. Rows are repartitioned by study before aggregation, unless
    the previous batch showed that this shuffles more bytes than it saves.
    """
    folder = output_folder(spark, output_dir, "study-planes")
    observations = (
        read_table_stream(spark, data_dir, "observations", folder)
        .where(is_finite(*_PLANE_MOMENTS.variables))
        .select("obs_id", "study_id", *_PLANE_MOMENTS.variables)
        .dropDuplicates(["obs_id"])
    )
    models = KeyedTable(
        folder / "models",
        _with_model(_compute_study_moments(observations)).schema,
        _get_latest_models,
    )
    needs_repartition = True

    def update_models(batch: DataFrame, batch_id: int) -> None:
        nonlocal needs_repartition
        # A replayed batch must also be fully consumed, since that is what adds its ids to the state store.
        with splitting_hot_partitions(batch):
            new_stats = checkpoint(
                _compute_study_moments(
                    _repartition_by_study(batch) if needs_repartition else batch
                )
            )
        needs_repartition = _should_repartition(new_stats)
        stored_stats = models.read(among=new_stats.select("study_id")).select(
            *new_stats.columns
        )
        # Stored moments that are already partitioned by study are not shuffled again.
        partials = new_stats.repartition("study_id").union(
            stored_stats.repartition("study_id")
        )
        models.upsert(
            _with_model(pool_moments(partials, ["study_id"], _PLANE_MOMENTS)),
            batch_id,
            is_merged=True,
        )

    run_foreach_batch(observations, update_models, folder)
    return models.read().select("study_id", "n", "intercept", "b1", "b2", "mse")


@job
def stream_point_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
    step_size: float = 0.1,
    files_per_save: int = 100_000,
) -> DataFrame:
    """Train a model online with one gradient step per incoming file, evaluating it on each file before the step.

    The stream stages only the moments of each input file. Files not yet in the ``steps`` table are then used for
    training in file name order. The latest row of that table is the saved model, so the model and its training history
    always stay consistent. A file whose name sorts before an already processed file is processed next, and a file that
    changes after training is not reprocessed; both cases log a warning.
    """
    folder = output_folder(spark, output_dir, "online-descent")
    lines, source_label = read_line_stream(spark, data_dir, "point_lines")
    staged_moments = BatchLog(
        folder / source_label / "moments", f"file_name string, {MATRIX_SCHEMA}"
    )
    steps = BatchLog(folder / "steps", f"file_name string, {ONLINE_SCHEMA}")

    def stage_batch(points: DataFrame, batch_id: int) -> None:
        staged_moments.append(
            partial_moments(points, features_and_label(), "file_name"), batch_id
        )

    run_foreach_batch(
        filter_valid_records(parse_points(lines, feature_count)),
        stage_batch,
        folder / source_label,
    )

    optimizer = GradientDescent(step_size)
    state = get_latest_state(steps)
    pending = staged_moments.read()
    if state:
        _log_file_anomalies(pending, steps.read())
        pending = pending.join(steps.read(), "file_name", "left_anti")
    while (
        batch_files := pending.select("file_name")
        .distinct()
        .orderBy("file_name")
        .take(files_per_save)
    ):
        state = get_latest_state(steps) or DescentState(
            0, optimizer.start(feature_count + 1)
        )
        in_batch = col("file_name") <= batch_files[-1].file_name
        stats = merge_moments(pending.where(in_batch), "file_name")
        steps.append(learn_online(stats, "file_name", optimizer, state), state.step_no)
        pending = pending.where(~in_batch)
    return steps.read().select(
        "file_name",
        "step_no",
        "n",
        "mse_before",
        *weight_columns(feature_count),
        "intercept",
    )


def _log_file_anomalies(staged_moments: DataFrame, steps: DataFrame) -> None:
    point_counts = (
        staged_moments.groupBy("file_name")
        .agg(F.sum("n").alias("points"))
        .join(steps, "file_name", "left")
    )
    last_processed = steps.agg(F.max("file_name")).scalar()
    anomaly_checks = {
        "arrived out of name order and are learned now": isnull("n")
        & (col("file_name") < last_processed),
        "changed after they were learned and are not learned again": col("n")
        != col("points"),
    }
    for description, condition in anomaly_checks.items():
        count, example = (
            point_counts.where(condition).agg(F.count("*"), F.min("file_name")).first()
        )
        if count:
            log.warning("%d files, such as %r, %s", count, example, description)


def _repartition_by_study(observations: DataFrame) -> DataFrame:
    """Rebalance on a copy of ``study_id``. Using the grouping key itself would prevent splitting a skewed study."""
    return observations.select(col("study_id").alias("_route"), "*").hint(
        "rebalance", "_route"
    )


def _should_repartition(stats: DataFrame) -> bool:
    """Return whether the input rows of `stats` are smaller than the partial aggregates that repartitioning avoids."""
    num_partitions = int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_per_study = num_partitions * (
        1 - F.pow(1 - 1 / num_partitions, _PLANE_MOMENTS.n)
    )
    (rows_saved,) = stats.agg(
        F.sum((partitions_per_study - 1) * _ROWS_PER_PARTIAL - _PLANE_MOMENTS.n)
    ).first()
    return rows_saved is None or rows_saved > 0


def _compute_study_moments(observations: DataFrame) -> DataFrame:
    return observations.groupBy("study_id").agg(*_PLANE_MOMENTS.aggregates())


def _with_model(stats: DataFrame) -> DataFrame:
    return (
        least_squares.solve(stats, _PLANE_MOMENTS)
        .select("*", *array_to_columns("weights", ["b1", "b2"]))
        .drop("weights")
    )


def _get_latest_models(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, ["study_id"], ["n"])
