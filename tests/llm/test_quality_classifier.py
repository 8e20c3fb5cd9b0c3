"""Test the attention classifier on held-out documents and check its gradients against finite differences."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from slopewise.llm.attention import GatedAttention, TrainingConfig
from slopewise.llm.jobs import quality_scores
from slopewise.llm.quality_classifier import QualityClassifier, train_quality_classifier
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    sort_rows,
    junk,
    create_numbered_documents,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_by_id = dict(labels_df.select("doc_id", "quality").collect())
    scores = quality_scores(spark, sample_dir).orderBy("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scores
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect() == scores


def test_attention_locates_single_corrupted_passage_in_long_text(spark):
    def generate_text(seed: int) -> str:
        generators = [junk if seed % 2 and i == seed % 7 else prose for i in range(7)]
        return " ".join(
            generate(seed * 5 // 2 + 1000 * i, 48)
            for i, generate in enumerate(generators)
        )

    df = create_numbered_documents(spark, map(generate_text, range(260)))
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    scores = (
        train_quality_classifier(df, labels_df)
        .score(df)
        .where("doc_id >= 200")
        .collect()
    )
    assert all((row.score < 0.5) == row.doc_id % 2 for row in scores)
    assert (
        np.mean(
            [
                abs(row.top_passage - row.doc_id % 7) <= 1
                for row in scores
                if row.doc_id % 2
            ]
        )
        > 0.9
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 0.5])
    model = GatedAttention.fit(
        instances, sizes, labels, TrainingConfig(3, 2, steps=5, learning_rate=0.3)
    )

    def compute_loss() -> float:
        scores, _ = model.predict(instances, sizes)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weights, gradient in zip(model, model.gradients(instances, sizes, labels)):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_edge_case_scores_are_unchanged_after_save_and_load(
    spark, odd_documents, as_if_large, tmp_path
):
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 0), (5, None), (6, 1), (7, 1), (8, 1), (None, 0)],
        LABELS_SCHEMA,
    )
    classifier = train_quality_classifier(
        odd_documents, labels_df, training=TrainingConfig(steps=50)
    )
    scores = classifier.score(odd_documents).collect()
    assert sort_rows([row.doc_id] for row in scores) == sort_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scores)
    rows_by_id = {row.doc_id: row for row in scores}
    assert (
        rows_by_id[2].score == pytest.approx(rows_by_id[3].score)
        and rows_by_id[6].n_passages == 1250
    )

    classifier.save(spark, f"{tmp_path}/model")
    assert (
        QualityClassifier.load(spark, f"{tmp_path}/model")
        .score(odd_documents)
        .collect()
        == scores
    )


def test_oversized_text_is_excluded_from_training_sample_but_scored(spark):
    df = create_numbered_documents(spark, [prose(0, 5000)])
    labels_df = spark.createDataFrame([(0, 1)], LABELS_SCHEMA)
    classifier = train_quality_classifier(df, labels_df, max_sample_bytes=10_000)
    assert classifier.score(df).select("score", "n_passages").collect() == [(0.5, 105)]


def test_scores_default_to_one_half_without_labels(spark, odd_documents, no_documents):
    classifier = train_quality_classifier(
        no_documents, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {row.score for row in classifier.score(odd_documents).collect()} == {0.5}
    assert classifier.score(no_documents).count() == 0
