"""Tests for folders, keyed tables, and batch logs on shared storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from slopewise.storage.batch_log import BatchLog
from slopewise.storage.folders import Folder, output_folder, shared_root
from slopewise.storage.keyed_table import KeyedTable


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def test_failed_write_publishes_no_partial_output(spark, tmp_path):
    parent = Folder(spark, tmp_path)
    with pytest.raises(Exception, match="made to fail"):
        (parent / "table").publish(
            spark.range(8).where(assert_true(col("id") < 7, "made to fail").isNull())
        )
    assert parent.names() == []
    (parent / "table").publish(spark.range(8))
    assert (parent / "table").read("id bigint").count() == 8


def test_default_output_folder_is_under_checkpoint_dir(spark):
    assert Path(output_folder(spark, None, "label").path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(spark)


def test_small_batches_do_not_rewrite_a_large_keyed_table(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    table = KeyedTable(folder, "id bigint, amount bigint", add_up)
    for batch_id, size in [
        (0, 20_000),
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 15_000),
        (4, 1),
        (0, 9),
    ]:
        table.upsert(spark.range(size).withColumn("amount", lit(1)), batch_id)
    assert [name.partition("-")[2] for name in folder.names()] == [
        "snapshot",
        *["changes"] * 3,
        "snapshot",
    ]
    assert len(table.superseded()) == 4
    assert table.read().where("id IN (0, 1, 2, 3, 19999)").orderBy("id").select(
        "amount"
    ).collect() == [(amount,) for amount in (5, 4, 3, 2, 1)]


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(Folder(spark, tmp_path), "id bigint")
    assert log.read().isEmpty()
    for batch_id, size in [(2, 1), (10, 2), (2, 5)]:
        log.append(spark.range(size), batch_id)
    assert [batch.count() for batch in log.newest_first()] == [2, 1]


def test_keyed_table_reads_only_requested_keys(spark, tmp_path):
    table = KeyedTable(Folder(spark, tmp_path), "id bigint, amount bigint", add_up)
    for batch_id, size in enumerate([5000, 2]):
        table.upsert(spark.range(size).withColumn("amount", lit(1)), batch_id)
    assert sorted(table.read(among=spark.range(1, 3)).collect()) == [(1, 2), (2, 1)]
