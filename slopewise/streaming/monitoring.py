"""Streaming jobs that maintain hourly, daily or weekly metrics in a table.

Late data is always counted, so windows can never be closed by a watermark. Each batch is therefore reduced to
mergeable partial aggregates, which are upserted into the table instead of being held in streaming state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, window

from slopewise.functions.columns import is_finite
from slopewise.operators.lookup import GroupLookup
from slopewise.operators.moments import Moments, pool_moments, summarize
from slopewise.plans.observations import MEASURE_COLUMNS, PREDICTORS
from slopewise.plans.supplied_models import current_models, supplied_model
from slopewise.registry import job
from slopewise.sources.tables import read_table
from slopewise.storage.batch_log import BatchLog
from slopewise.storage.folders import output_folder
from slopewise.storage.keyed_table import KeyedTable
from slopewise.streaming.arrivals import run_foreach_batch, read_table_stream

ALLOWED_LATENESS = timedelta(hours=24)

_HOURLY_COUNTS_SCHEMA = "hour_start timestamp_ntz, action_code int, actions bigint"
_DAILY_ERRORS_SCHEMA = "day timestamp_ntz, n bigint, squared_error double"
_ON_TIME_MOMENTS = Moments("x1", "y", where="is_on_time")


@job
def stream_action_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming user actions per UTC hour and action code, updating the table after each batch."""
    folder = output_folder(spark, output_dir, "action-counts")
    actions = (
        read_table_stream(spark, data_dir, "user_actions", folder)
        .where(isnotnull("acted_at"))
        .select(
            window("acted_at", "1 hour").start.alias("hour_start"),
            "action_code",
            lit(1).alias("actions"),
        )
    )
    counts = KeyedTable(folder / "counts", _HOURLY_COUNTS_SCHEMA, _merge_action_counts)
    run_foreach_batch(actions, counts.upsert, folder)
    return counts.read()


@job
def stream_daily_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily means and correlation of x1 and y, and write rows more than a day late to ``late_rows``.

    Lateness is ``received_at`` minus ``observed_at``, so it is independent of processing time and batch boundaries.
    """
    folder = output_folder(spark, output_dir, "daily-correlation")
    observations = (
        read_table_stream(spark, data_dir, "observations", folder)
        .where(isnotnull("observed_at") & is_finite("x1", "y"))
        .withColumn("observed_day", col("observed_at").cast("date"))
        .withColumn(
            "is_on_time",
            col("received_at") - col("observed_at") <= lit(ALLOWED_LATENESS),
        )
    )
    late_rows = BatchLog(folder / "late_rows", observations.drop("is_on_time").schema)
    table = KeyedTable(
        folder / "days",
        _compute_daily_moments(observations).schema,
        _merge_daily_moments,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        late_rows.append(batch.where("NOT is_on_time").drop("is_on_time"), batch_id)
        table.upsert(_compute_daily_moments(batch), batch_id, is_merged=True)

    run_foreach_batch(observations, process_batch, folder)
    correlation = _ON_TIME_MOMENTS.correlation("x1", "y").alias("correlation")
    return table.read().select(
        "observed_day",
        "late_rows",
        "n",
        *_ON_TIME_MOMENTS.named_means("x1", "y"),
        correlation
    )


@job
def stream_model_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming observations with their study's current model, and return the MSE per seven-day sliding window.

    The table stores daily sums. Only these are expanded into their seven windows, never the raw observations.
    """
    folder = output_folder(spark, output_dir, "model-errors")
    models = GroupLookup(
        current_models(read_table(spark, data_dir, "supplied_models")), ["study_id"]
    )
    observations = (
        read_table_stream(spark, data_dir, "observations", folder)
        .where(isnotnull("observed_at") & is_finite(*MEASURE_COLUMNS))
        .select(
            "study_id",
            window("observed_at", "1 day").start.alias("day"),
            *MEASURE_COLUMNS
        )
    )
    table = KeyedTable(folder / "days", _DAILY_ERRORS_SCHEMA, _merge_daily_errors)
    squared_error = F.pow(col("y") - supplied_model().predict(*PREDICTORS), 2).alias(
        "squared_error"
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            models.attach_to(batch, "inner").select(
                "day", lit(1).alias("n"), squared_error
            ),
            batch_id,
        )

    run_foreach_batch(observations, score_batch, folder)
    return (
        table.read()
        .groupBy(window("day", "7 days", "1 day"))
        .agg(F.sum("n").alias("n"), (F.sum("squared_error") / F.sum("n")).alias("mse"))
        .select(col("window.start").cast("date").alias("window_start"), "n", "mse")
    )


def _merge_action_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "action_code").agg(
        F.sum("actions").alias("actions")
    )


def _compute_daily_moments(observations: DataFrame) -> DataFrame:
    late_count = count_if(~col("is_on_time")).alias("late_rows")
    return summarize(
        observations, ["observed_day"], _ON_TIME_MOMENTS, extra=[late_count]
    )


def _merge_daily_moments(parts: DataFrame) -> DataFrame:
    return pool_moments(parts, ["observed_day"], _ON_TIME_MOMENTS, summed=["late_rows"])


def _merge_daily_errors(errors: DataFrame) -> DataFrame:
    return errors.groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("squared_error").alias("squared_error")
    )
