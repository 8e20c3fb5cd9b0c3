"""Jobs over ``user_profiles`` and user activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from slopewise.functions.columns import array_to_columns
from slopewise.functions.scalars import utf16_length
from slopewise.operators import least_squares
from slopewise.plans.purchases import current_purchases
from slopewise.registry import job
from slopewise.sources.formats import BAD, GOOD
from slopewise.sources.records import ACTION, USER, conform_to_schema, missing_fields
from slopewise.sources.tables import read_table, read_raw_table
from slopewise.storage.folders import output_folder


@job
def user_records_conform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write complete user profiles as a typed table, and quarantine the rest with a list of their missing fields.

    The output is partitioned into ``status=good`` and ``status=bad``. If a column is missing or cannot be cast
    losslessly to the schema's type, the job fails before reading any rows.
    """
    validated = (
        conform_to_schema(read_raw_table(spark, data_dir, "user_profiles"), USER)
        .withColumn("missing_fields", missing_fields(USER))
        .withColumn("status", when(col("missing_fields") == "", GOOD).otherwise(BAD))
    )
    folder = output_folder(spark, output_dir, "users")
    folder.publish(validated, partition_by=["status"])
    return folder.read(validated.schema).select(
        "uid", (col("status") == GOOD).alias("conforms"), "missing_fields"
    )


@job
def user_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name lengths in UTF-16 code units and Unicode code points, which differ for emoji and rare scripts."""
    return read_table(spark, data_dir, "user_profiles").select(
        "uid",
        "full_name",
        utf16_length("full_name").alias("utf16_length"),
        length("full_name").alias("code_points"),
    )


@job
def user_spend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress total user spend on age and action count, separately for subscribers and non-subscribers.

    Actions and purchases are aggregated to one row per user before the joins to avoid skew from very active users.
    """
    users = read_table(spark, data_dir, "user_profiles").dropna(
        subset=["age", "subscribed"]
    )
    actions = conform_to_schema(read_table(spark, data_dir, "user_actions"), ACTION)
    action_counts = actions.groupBy("uid").agg(count("*").alias("actions"))
    purchases = current_purchases(spark, data_dir).withColumnRenamed(
        "customer_id", "uid"
    )
    spending = purchases.groupBy("uid").agg(F.sum("amount").alias("spend"))
    features = (
        users.join(action_counts, "uid", "left")
        .join(spending, "uid", "left")
        .fillna(0, ["actions", "spend"])
    )
    fits = least_squares.fit(features, "spend", ["age", "actions"], ["subscribed"])
    return fits.select(
        "subscribed",
        "n",
        "intercept",
        *array_to_columns("weights", ["b_age", "b_actions"]),
        "mse"
    )
