"""Jobs over ``purchases``, which may contain duplicates and late-arriving corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions.columns import is_finite
from slopewise.functions.scalars import datetime_text, register_sql_functions
from slopewise.operators.moments import Moments
from slopewise.operators.selection import get_latest_records
from slopewise.registry import job
from slopewise.sources.records import PURCHASE, conform_to_schema
from slopewise.sources.tables import read_table, read_raw_table

# Deduplication order: the version of a purchase that sorts highest on these columns is the current one.
VERSION_ORDER = ["received_at", "amount", "customer_id"]


@job
def purchase_preview(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Return a few arbitrary purchases, scanning as little of the table as possible."""
    return read_table(spark, data_dir, "purchases").select(*PURCHASE.names).limit(rows)


@job
def purchase_datetime_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate date, time and time zone using the ``datetime_text`` SQL function on the ``purchases`` view."""
    read_table(spark, data_dir, "purchases").createOrReplaceTempView("purchases")
    register_sql_functions(spark)
    return spark.sql(
        "SELECT purchase_id, datetime_text(date_text, time_text, tz) AS datetime_text FROM purchases"
    )


@job
def purchase_datetime_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table against the purchase schema and return each row's customer, datetime string and amount."""
    purchases = conform_to_schema(
        read_raw_table(spark, data_dir, "purchases"), PURCHASE
    )
    datetime_col = datetime_text("date_text", "time_text", "tz")
    return purchases.select(
        "customer_id", datetime_col.alias("datetime_text"), "amount"
    )


@job
def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, maximum and standard deviation of current purchase amounts per customer.

    Guest purchases (null customer_id) are aggregated into one row.
    """
    moments = Moments("amount")
    by_customer = current_purchases(spark, data_dir).groupBy("customer_id")
    return by_customer.agg(
        F.max("amount").alias("maximum"), *moments.aggregates()
    ).select(
        "customer_id",
        moments.n.alias("purchase_count"),
        moments.total("amount").alias("total"),
        moments.mean("amount").alias("mean"),
        "maximum",
        moments.sd("amount").alias("sd"),
    )


def current_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases by purchase_id, keeping the latest version with a finite amount."""
    versions = read_table(spark, data_dir, "purchases").where(is_finite("amount"))
    return get_latest_records(
        versions.select("purchase_id", *VERSION_ORDER), ["purchase_id"], VERSION_ORDER
    )
