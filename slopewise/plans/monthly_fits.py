"""Incrementally update each study's linear regression from monthly loads of ``observations``."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, make_date, year

from slopewise.functions.columns import is_finite
from slopewise.operators import least_squares
from slopewise.operators.moments import Moments, pool_moments
from slopewise.plans.observations import read_observations
from slopewise.registry import job
from slopewise.storage.folders import checkpoint, output_folder
from slopewise.storage.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_LINE_MOMENTS = Moments("x1", "y")
_STATE_COLUMNS = ["study_id", "loads", *_LINE_MOMENTS.names]


class _LoadExtent(NamedTuple):
    """A monthly load's month index, row count and earliest timestamp, encoded as the digits DDhhmmssffffff."""

    month: int
    rows: int
    start: int

    def folder_name(self) -> str:
        """Return a name that sorts by month and then by row count, so the current load sorts last."""
        return f"{self.month:06d}-{self.rows:018d}-{self.start:014d}"


@job
def study_fit_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    open_month: date | None = None,
) -> DataFrame:
    """Merge each calendar month of received rows into persisted per-study state and fit regressions from that state.

    The state stores moments, so closed months are never reread and a restart resumes from the first missing month.
    Rows may still arrive for the latest month, so its load is stored separately and replaced on each run until a
    later month closes it. Pass a date as `open_month` to exclude its month and all later months.
    """
    observations_df = read_observations(spark, data_dir).where(
        is_finite(*_LINE_MOMENTS.variables)
    )
    state_dir = output_folder(spark, output_dir, "study-lines")
    schema = _monthly_loads(observations_df).select(_STATE_COLUMNS).schema
    closed_table = KeyedTable(state_dir / "closed", schema, _merge)
    open_dir = state_dir / "open"

    if (last_closed_month := closed_table.last_batch()) >= 0:
        observations_df = observations_df.where(
            col("received_at") >= _month_start(last_closed_month + 1)
        )
    if open_month:
        observations_df = observations_df.where(
            col("received_at")
            < _month_start(open_month.year * 12 + open_month.month - 1)
        )
    # Aggregate all pending months in a single pass, then merge and commit them one at a time.
    pending_df = checkpoint(_monthly_loads(observations_df))
    month_stats = pending_df.groupBy("month").agg(F.sum("n"), F.min("start")).collect()
    extents = {
        month: _LoadExtent(month, count, int(f"{start:%d%H%M%S%f}"))
        for month, count, start in month_stats
    }
    loads = {
        month: pending_df.where(col("month") == month).select(_STATE_COLUMNS)
        for month in extents
    }
    for name in open_dir.names()[-1:]:
        stored = _LoadExtent(*map(int, name.split("-")))
        current = extents.setdefault(stored.month, stored)
        if current.rows < stored.rows or current.start > stored.start:
            raise ValueError(
                f"{_format_month(stored.month)} had rows that the input now lacks; give that month whole"
            )
        if stored.month > last_closed_month:
            loads.setdefault(stored.month, (open_dir / name).read(schema))

    latest_load_df = pending_df.select(_STATE_COLUMNS).limit(0)
    for month in sorted(loads)[:-1]:
        closed_table.upsert(loads[month], month, is_merged=True)
        log.info("Closed %s", _format_month(month))
    if loads:
        latest_load_dir = open_dir / extents[max(loads)].folder_name()
        if not latest_load_dir.exists():
            latest_load_dir.publish(loads[max(loads)])
        latest_load_df = latest_load_dir.read(schema)

    return least_squares.solve(
        _merge(closed_table.read().unionByName(latest_load_df)), _LINE_MOMENTS
    ).select(
        "study_id",
        "n",
        col("loads").cast("int"),
        *_LINE_MOMENTS.named_means("x1", "y"),
        "intercept",
        get("weights", 0).alias("slope"),
        "mse",
    )


def _monthly_loads(observations_df: DataFrame) -> DataFrame:
    """Aggregate moments by month and study. Months are indexed from January of year 0."""
    month = (year("received_at") * 12 + F.month("received_at") - 1).alias("month")
    start = F.min("received_at").alias("start")
    load_count = lit(1).cast("bigint").alias("loads")
    return observations_df.groupBy(month, "study_id").agg(
        start, load_count, *_LINE_MOMENTS.aggregates()
    )


def _format_month(month: int) -> str:
    return f"{month // 12}-{month % 12 + 1:02d}"


def _month_start(month: int) -> Column:
    return make_date(lit(month // 12), lit(month % 12 + 1), lit(1)).cast(
        "timestamp_ntz"
    )


def _merge(parts: DataFrame) -> DataFrame:
    return pool_moments(parts, ["study_id"], _LINE_MOMENTS, summed=["loads"])
