"""Deduplication by key and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from slopewise.functions.columns import ColumnOrName

_OVERFETCH_FACTOR = 10


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the highest `order_by` values for each key, with nulls sorting lowest.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of the number of versions.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def top_distinct(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` distinct rows in the given order.

    Deduplicating first would shuffle every row, so the top rows are overfetched by `_OVERFETCH_FACTOR` without a
    shuffle. The full table is deduplicated only if those candidates contain too few distinct rows.
    """
    fetch_limit = limit * _OVERFETCH_FACTOR
    candidates = df.orderBy(*order_by).limit(fetch_limit).toArrow()
    distinct_count = candidates.group_by(candidates.column_names).aggregate([]).num_rows
    if distinct_count >= limit or candidates.num_rows < fetch_limit:
        df = df.sparkSession.createDataFrame(candidates, df.schema)
    return df.distinct().orderBy(*order_by).limit(limit)
