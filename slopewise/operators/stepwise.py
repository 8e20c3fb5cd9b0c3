"""Gradient descent that records every step and can resume from the last recorded one."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopewise.operators.descent import GradientDescent
from slopewise.operators.matrices import MATRIX_SCHEMA, MomentArrays, to_record_batch
from slopewise.storage.batch_log import BatchLog
from slopewise.storage.folders import Folder, checkpoint

CURVE_SCHEMA = "step_no int, weights array<double>, intercept double, mse double"
ONLINE_SCHEMA = (
    "step_no int, n bigint, mse_before double, weights array<double>, intercept double"
)


class DescentState(NamedTuple):
    """The number of completed steps and the current coefficients (weights followed by the intercept)."""

    step_no: int
    coefficients: np.ndarray


def get_latest_state(step_log: BatchLog) -> DescentState | None:
    """Return the latest state from a log with step_no, weights and intercept columns, or None if it is empty."""
    for batch_df in step_log.newest_first():
        if latest_row := batch_df.orderBy(desc("step_no")).first():
            return DescentState(
                latest_row.step_no,
                np.array([*latest_row.weights, latest_row.intercept], dtype=float),
            )
    return None


@np.errstate(all="ignore")
def loss_curve(
    stats: DataFrame, method: GradientDescent, folder: Folder, steps_per_save: int
) -> DataFrame:
    """Compute the loss curve from the unscaled matrix moments of a single dataset.

    Returns one `CURVE_SCHEMA` row per step, from 0 to `method.max_steps`. The moments and each batch of steps are
    saved in `folder`, so a rerun with the same folder resumes from the last saved step without rereading the data.
    """
    moments_folder = folder / "moments"
    if not moments_folder.exists():
        moments_folder.publish(stats)
    schema = StructType.fromDDL(CURVE_SCHEMA)
    curve_log = BatchLog(folder / "curve", schema)
    moments_table = moments_folder.read(MATRIX_SCHEMA).toArrow()
    if not moments_table.num_rows:
        return curve_log.read()

    moments = MomentArrays.from_arrow(moments_table)
    (hessian,), (target,) = method.gradient_terms(moments)
    last_step, coefficients = get_latest_state(curve_log) or DescentState(
        -1, method.start(len(target))
    )
    while last_step < method.max_steps:
        steps = np.arange(
            last_step + 1, min(max(last_step, 0) + steps_per_save, method.max_steps) + 1
        )
        history = np.empty((len(steps), len(target)))
        for index, step in enumerate(steps):
            if step:
                coefficients = coefficients - method.rate(step) * (
                    hessian @ coefficients - target
                )
            history[index] = coefficients
        columns = {
            "step_no": steps,
            "weights": history[:, :-1],
            "intercept": history[:, -1],
            "mse": moments.mse(history),
        }
        steps_table = pa.Table.from_batches(
            [to_record_batch(columns, to_arrow_schema(schema))]
        )
        last_step = int(steps[-1])
        curve_log.append(
            stats.sparkSession.createDataFrame(steps_table, schema).coalesce(1),
            last_step,
        )
    return curve_log.read()


def learn_online(
    stats: DataFrame, key: str, method: GradientDescent, progress: DescentState
) -> DataFrame:
    """Run online gradient descent, taking one step on each group's unscaled matrix moments in `key` order.

    Returns the key and the `ONLINE_SCHEMA` columns. Each step depends on the previous one, but the groups never need
    to be collected into one task. A step is an affine transform of the coefficients, so each task first composes the
    steps in its range partition into a single transform. Chaining these gives each partition's initial state.
    """
    partitioned_df = stats.repartitionByRange(key).sortWithinPartitions(key)
    ordered = checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
    start_states = _range_start_states(ordered, method, progress)
    schema = StructType([stats.schema[key], *StructType.fromDDL(ONLINE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            step_no, coefficients = state or start_states[batch["_range"][0].as_py()]
            moments = MomentArrays.from_arrow(batch)
            history = np.ones((len(batch) + 1, len(coefficients) + 1))
            history[0, :-1] = coefficients
            with np.errstate(all="ignore"):
                for index, transition in enumerate(
                    _step_transition_matrices(moments, method, step_no)
                ):
                    history[index + 1, :-1] = transition[:-1] @ history[index]
                mse_before = moments.mse(history[:-1, :-1])
            state = DescentState(step_no + len(batch), history[-1, :-1])
            model = {"weights": history[1:, :-2], "intercept": history[1:, -2]}
            metrics = {
                "step_no": step_no + 1 + np.arange(len(batch)),
                "n": moments.n,
                "mse_before": mse_before,
            }
            yield to_record_batch({key: batch[key], **metrics, **model}, arrow_schema)

    return ordered.mapInArrow(train_partition, schema)


@np.errstate(all="ignore")
def _range_start_states(
    ordered: DataFrame, method: GradientDescent, progress: DescentState
) -> dict[int, DescentState]:
    """Compute each range partition's initial state, collecting only one count and one matrix per partition."""
    row_counts = dict(sorted(ordered.groupBy("_range").count().collect()))
    step_offsets = dict(
        zip(row_counts, progress.step_no + np.cumsum([0, *row_counts.values()]))
    )
    width = len(progress.coefficients) + 1

    def compose_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = None
        step_count = 0
        product = np.eye(width)
        for batch in batches:
            partition_id = batch["_range"][0].as_py()
            with np.errstate(all="ignore"):
                for transition in _step_transition_matrices(
                    MomentArrays.from_arrow(batch),
                    method,
                    step_offsets[partition_id] + step_count,
                ):
                    product = transition @ product
            step_count += len(batch)
        if step_count:
            yield pa.record_batch(
                {"number": [partition_id], "product": [product.ravel()]}
            )

    if len(row_counts) <= 1:
        return dict.fromkeys(row_counts, progress)
    start_states = {}
    state_vector = np.append(progress.coefficients, 1)
    for partition_id, product in sorted(
        ordered.mapInArrow(
            compose_transitions, "number long, product array<double>"
        ).collect()
    ):
        start_states[partition_id] = DescentState(
            step_offsets[partition_id], state_vector[:-1]
        )
        state_vector = np.reshape(product, (width, width)) @ state_vector
    return start_states


def _step_transition_matrices(
    moments: MomentArrays, method: GradientDescent, step_offset: int
) -> np.ndarray:
    """Build one matrix per dataset, in order, that applies its gradient step to the vector (coefficients, 1)."""
    hessian, target = method.gradient_terms(moments)
    step_count, width = target.shape
    learning_rates = method.rate(step_offset + 1 + np.arange(step_count))
    transitions = np.tile(np.eye(width + 1), (step_count, 1, 1))
    transitions[:, :-1, :-1] -= learning_rates[:, None, None] * hessian
    transitions[:, :-1, -1] = learning_rates[:, None] * target
    return transitions
