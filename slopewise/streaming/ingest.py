"""Streaming ingestion jobs that keep a table up to date, with exactly-once semantics across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from slopewise.functions.columns import is_finite
from slopewise.functions.scalars import datetime_text
from slopewise.operators.selection import get_latest_records
from slopewise.plans.purchases import VERSION_ORDER
from slopewise.plans.supplied_models import current_models
from slopewise.registry import job
from slopewise.sources.formats import BAD, GOOD, parse_measurements
from slopewise.sources.loading import prepare_load_rows
from slopewise.storage.folders import output_folder
from slopewise.storage.keyed_table import KeyedTable
from slopewise.streaming.arrivals import (
    run_available_now,
    run_foreach_batch,
    read_table_stream,
)


@job
def stream_multivar_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming measurement lines to a typed table, quarantine invalid ones, and return totals per file.

    A single file sink commits ``measurements/status=good`` and ``measurements/status=bad`` together.
    """
    folder = output_folder(spark, output_dir, "measurement-ingest")
    table = folder / "measurements"
    records = prepare_load_rows(
        parse_measurements(read_table_stream(spark, data_dir, "multivar_lines", folder))
    )
    run_available_now(
        records.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table.path),
        folder,
    )
    by_file = table.read(records.schema).groupBy("file_name")
    return by_file.agg(
        *(
            count_if(col("status") == status).alias(f"{status}_lines")
            for status in (GOOD, BAD)
        ),
        *(F.sum(name).alias(f"total_{name}") for name in ("x1", "x2", "y")),
    )


@job
def stream_purchase_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming purchases and corrections into a table holding the latest version of each purchase.

    Precedence follows version order, not arrival order, so a late-arriving older version never overwrites a newer one.
    """
    folder = output_folder(spark, output_dir, "current-purchases")
    datetime_col = datetime_text("date_text", "time_text", "tz").alias("datetime_text")
    versions = (
        read_table_stream(spark, data_dir, "purchases", folder)
        .where(is_finite("amount"))
        .select("purchase_id", "customer_id", datetime_col, "amount", "received_at")
    )
    table = KeyedTable(folder / "purchases", versions.schema, _get_latest_purchases)
    run_foreach_batch(versions, table.upsert, folder)
    return table.read()


@job
def model_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert supplied models into a store holding the current model for each study, regardless of arrival order."""
    folder = output_folder(spark, output_dir, "model-store")
    models = read_table_stream(spark, data_dir, "supplied_models", folder)
    store = KeyedTable(folder / "models", models.schema, current_models)
    run_foreach_batch(models, store.upsert, folder)
    return store.read()


def _get_latest_purchases(versions: DataFrame) -> DataFrame:
    return get_latest_records(
        versions, ["purchase_id"], [*VERSION_ORDER, "datetime_text"]
    )
