"""Assign reliable join keys to documents and join results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from slopewise.operators.lookup import join_lookup


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column cast to string, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def count_words(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("bigint")


class Corpus:
    """Documents with non-null 64-bit keys, each identifying a single text.

    The key is the ``doc_id``, or a hash of id and text if the id is null or duplicated. Different texts with the same
    id therefore get distinct keys, while rows with the same id and text share one.

    Attributes:
        rows: One row per input row, with ``key``, ``doc_id``, ``text`` and the original ``row`` as a struct.
        texts: One row per key, with ``key``, ``text`` and ``copies``, the number of rows that share the key.
    """

    def __init__(self, documents: DataFrame):
        rows = documents.select(
            document_id(), document_text(), struct("*").alias("row")
        )
        unique_id_columns = [
            col("doc_id").alias("key"),
            "text",
            lit(1).cast("bigint").alias("copies"),
        ]
        id_counts = rows.groupBy("doc_id").agg(count("*").alias("uses"))
        null_or_duplicate_ids = id_counts.where("uses > 1 OR doc_id IS NULL")
        self._keys_are_ids = null_or_duplicate_ids.isEmpty()
        if self._keys_are_ids:
            self.rows = rows.withColumn("key", col("doc_id"))
            self.texts = rows.select(*unique_id_columns)
            return

        needs_surrogate_key = isnotnull("uses")
        key = when(needs_surrogate_key, xxhash64("doc_id", "text")).otherwise(
            col("doc_id")
        )
        rows = join_lookup(
            rows, null_or_duplicate_ids, ["doc_id"], row_count="uses"
        ).withColumn("key", key)
        deduplicated = (
            rows.where(needs_surrogate_key)
            .groupBy("key", "text")
            .agg(count("*").alias("copies"))
        )
        self.rows = rows.drop("uses")
        self.texts = (
            rows.where(~needs_surrogate_key)
            .select(*unique_id_columns)
            .union(deduplicated)
        )

    def report(self, results: DataFrame, *columns: Column | str) -> DataFrame:
        """Return ``doc_id`` and `columns` for every input row, left-joined to `results` by key."""
        return self._joined(self.rows.select("key", "doc_id", *columns), results).drop(
            "key"
        )

    def without(self, keys: DataFrame, once: bool = False) -> DataFrame:
        """Return input rows whose ``key`` is not in `keys`, which must be distinct. If `once`, deduplicate by key."""
        flagged = self._joined(
            self.rows.select("key", "row"),
            keys.select("key", lit(True).alias("listed")),
        )
        unmatched = flagged.where("listed IS NULL")
        return (
            unmatched.dropDuplicates(["key"])
            if once and not self._keys_are_ids
            else unmatched
        ).select("row.*")

    def _joined(self, rows: DataFrame, results: DataFrame) -> DataFrame:
        """Left-join `results`, always shuffling because they grow with the corpus. Only duplicate rows can cause skew."""
        if self._keys_are_ids:
            return rows.join(results.hint("shuffle_hash"), "key", "left")
        return join_lookup(rows, results, ["key"])
