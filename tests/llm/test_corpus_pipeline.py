"""End-to-end tests for the corpus pipeline: per-stage filtering, edge cases, empty input and resuming."""

from collections import Counter

import pytest

import corpus_pipeline
from slopewise.llm.token_store import TokenStore
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    junk,
    prose,
)


def write_inputs(spark, folder, rows) -> str:
    documents(spark, rows, clashing=True).write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(0, prose(999, 30))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def not_to_be_run(*arguments):
    pytest.fail("a finished stage was run again")


def test_each_stage_removes_expected_rows_and_rerun_resumes(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (doc_id, prose(doc_id, 300), f"s{doc_id % 3}") for doc_id in range(100, 160)
    ]
    rejected_by_stage = {
        "quality_rules": [
            (200, junk(0), "s0"),
            (201, junk(1), "s1"),
            (202, prose(202, 40), "s2"),
        ],
        "near_duplicates": [
            (210, prose(100, 300), "s0"),
            (211, replace_words(prose(101, 300), 0), "s1"),
        ],
        "decontamination": [(220, f"{prose(220)} {prose(999, 20)}", "s0")],
    }
    remaining_rows = [
        *clean_rows,
        *(row for rows in rejected_by_stage.values() for row in rows),
    ]
    data_dir = write_inputs(spark, tmp_path / "in", [*EDGE_CASE_ROWS, *remaining_rows])
    output_dir = f"{tmp_path}/out"
    result = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    for stage, rejected_rows in rejected_by_stage.items():
        stage_df = spark.read.parquet(f"{output_dir}/{stage}")
        remaining_rows = [row for row in remaining_rows if row not in rejected_rows]
        assert (
            stage_df.schema
            == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        )
        synthetic_df = stage_df.where("doc_id BETWEEN 100 AND 999").select(
            "doc_id", "text", "source"
        )
        assert sort_rows(synthetic_df) == sort_rows(remaining_rows)
    mix_counts = Counter(
        row.doc_id for row in spark.read.parquet(f"{output_dir}/source_mix").collect()
    )
    assert Counter(row.doc_id for row in result) == mix_counts
    assert max(mix_counts[doc_id] for doc_id, _, _ in clean_rows) == 2
    end_offsets = [row.start + row.n_tokens - 1 for row in result]
    assert set(
        TokenStore(spark, f"{output_dir}/token_store").tokens_at(end_offsets)
    ) == {2}

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, not_to_be_run) for name, _ in corpus_pipeline.STAGES],
    )
    assert sort_rows(corpus_pipeline.run(spark, data_dir, output_dir)) == sort_rows(
        result
    )

    documents(spark, [(300, prose(300), "s0")], clashing=True).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    with pytest.raises(ValueError, match="of documents has changed"):
        corpus_pipeline.run(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("name", "distinct_rows"),
    [("quality_rules", 8), ("near_duplicates", 12), ("decontamination", 15)],
)
def test_each_filter_handles_edge_cases_in_isolation(
    spark, odd_documents, tmp_path, name, distinct_rows
):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, odd_documents, write_inputs(spark, tmp_path, [])
    ).collect()
    assert (
        Counter(result) <= Counter(odd_documents.collect())
        and len(set(result)) == distinct_rows
    )


def test_mixing_and_tokenization_handle_edge_cases_in_isolation(
    spark, odd_documents, tmp_path
):
    mixed = corpus_pipeline.mix_to_weights(
        spark, odd_documents, str(tmp_path)
    ).collect()
    assert mixed and Counter(mixed) <= Counter(odd_documents.collect() * 2)
    assert corpus_pipeline.write_token_files(
        spark, odd_documents, str(tmp_path)
    ).count() == len(EDGE_CASE_ROWS)


def test_pipeline_handles_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.count() == 0
    )
