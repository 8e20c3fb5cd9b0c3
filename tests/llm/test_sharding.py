"""Test shard round trips and check the shard directory against extendible hashing invariants."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from slopewise.llm.jobs import document_shards
from slopewise.llm.sharding import document_bytes, write_shards
from tests.llm.texts import (
    documents,
    sort_rows,
    create_numbered_documents,
    read_document_rows,
)

TEXTS = ["x" * (2900 if i % 23 == 0 else i % 50) for i in range(600)]


def test_shards_respect_size_limit_and_only_oversized_buckets_are_split(
    spark, as_if_large, tmp_path
):
    df = create_numbered_documents(spark, TEXTS)
    shards = write_shards(df, f"{tmp_path}/out", 3000)
    assert sort_rows(shards.documents().drop("shard")) == sort_rows(df)
    shard_stats_df = (
        shards.documents().groupBy("shard").agg(count("*"), F.sum(document_bytes()))
    )
    assert sort_rows(shard_stats_df) == sort_rows(
        shards.directory.select("shard", "n_documents", "n_bytes")
    )

    sizes = dict(shards.directory.select("prefix", "n_bytes").collect())
    assert (
        max(sizes.values()) <= 3000 and max(map(len, sizes)) - min(map(len, sizes)) > 2
    )
    for prefix in sizes:
        assert [other for other in sizes if other.startswith(prefix)] == [prefix]
        assert (
            sum(size for other, size in sizes.items() if other.startswith(prefix[:-1]))
            > 3000
        )

    matched_df = shards.find(46)
    assert [row.text for row in matched_df.collect()] == [TEXTS[46]] and len(
        matched_df.inputFiles()
    ) == 1


def test_adding_documents_only_splits_existing_shards(spark, tmp_path):
    before, after = (
        {row.doc_id: row.shard for row in shards.documents().collect()}
        for shards in (
            write_shards(
                create_numbered_documents(spark, TEXTS[:n]), f"{tmp_path}/{n}", 15_000
            )
            for n in (400, 600)
        )
    )
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard:b}")
        for doc_id, shard in before.items()
    )
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_heavily_duplicated_rows_are_split_into_shards_within_size_limit(
    spark, as_if_large, tmp_path
):
    rows = (
        [(7, "x" * 92, "a")] * 500
        + [(None, None, None)] * 900
        + [(i, "y" * 50, "a") for i in range(10, 400)]
    )
    shards = write_shards(documents(spark, rows), f"{tmp_path}/out", 3000)
    assert sort_rows(shards.documents().drop("shard")) == sort_rows(rows)
    assert (
        max(
            size
            for _, size in shards.documents()
            .groupBy("shard")
            .agg(F.sum(document_bytes()))
            .collect()
        )
        <= 3000
    )
    matched_df = shards.find(7)
    assert matched_df.count() == 500 and len(matched_df.inputFiles()) <= 32


def test_edge_case_rows_round_trip_and_only_single_document_shards_are_oversized(
    odd_documents, tmp_path
):
    shards = write_shards(
        odd_documents.withColumn("shard", lit("stale")), f"{tmp_path}/out", 1200
    )
    assert sort_rows(shards.documents().drop("shard")) == sort_rows(odd_documents)
    oversized_df = shards.documents().join(shards.directory.where("oversized"), "shard")
    assert sorted(row.doc_id for row in oversized_df.collect()) == [-(2**63), 6]
    assert shards.find(8).select("shard").distinct().count() == 2


def test_sample_documents_are_listed_exactly_once(spark, sample_dir):
    result_df = (
        document_shards(spark, sample_dir)
        .where("NOT oversized")
        .select("doc_id", "n_bytes")
    )
    assert sort_rows(result_df) == sort_rows(
        (row[0], len(row[1].encode()) + 8) for row in read_document_rows(sample_dir)
    )


def test_empty_input_writes_no_shards(no_documents, tmp_path):
    shards = write_shards(no_documents, f"{tmp_path}/out")
    assert (
        shards.documents().count()
        == shards.directory.count()
        == shards.find(1).count()
        == 0
    )
    with pytest.raises(ValueError, match="positive"):
        write_shards(no_documents, f"{tmp_path}/other", 0)
