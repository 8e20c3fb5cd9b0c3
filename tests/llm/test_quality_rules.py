"""Test quality rules against pure Python, the label model against known accuracies, and verdicts against labels."""

import re
from collections import Counter

import numpy as np
import pytest

from slopewise.llm.jobs import quality_verdicts
from slopewise.llm.label_model import LabelModel
from slopewise.llm.quality_rules import RULES, evaluate_quality
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    sort_rows,
    junk,
    create_numbered_documents,
    prose,
    read_document_rows,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_signals(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sample_signals_match_reference_and_verdicts_match_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    expected = [base_signals(*row[:2]) for row in read_document_rows(sample_dir)]
    assert sort_rows(verdicts_df.select(BASE_COLUMNS)) == sort_rows(expected)

    labelled_rows = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert not any(row.kept for row in labelled_rows if row.base_failed)
    for quality in (0, 1):
        eligible_rows = [
            row
            for row in labelled_rows
            if row.quality == quality and not row.base_failed
        ]
        assert np.mean([row.kept == quality for row in eligible_rows]) > 0.97


def test_edge_case_signals_match_reference_and_filter_preserves_columns(
    odd_documents, as_if_large
):
    verdicts = evaluate_quality(odd_documents)
    assert sort_rows(verdicts.report().select(BASE_COLUMNS)) == sort_rows(
        base_signals(*row[:2]) for row in EDGE_CASE_ROWS
    )
    expected = [
        row
        for row in odd_documents.collect()
        if not base_signals(row.doc_id, row.text)[-1]
    ]
    assert sort_rows(verdicts.kept_documents()) == sort_rows(expected)


def test_trigrams_and_lines_do_not_cross_document_boundaries(spark):
    texts = ["a b", "c a b c", "a b c", "a a a a", "x\n \nx\n \nx\r\ny", "x"]
    report_df = evaluate_quality(
        create_numbered_documents(spark, texts).coalesce(1)
    ).report()
    assert sort_rows(report_df.select(BASE_COLUMNS)) == sort_rows(
        base_signals(*row) for row in enumerate(texts)
    )


def test_single_negative_vote_does_not_reject_document(spark):
    without_periods = prose(1000).replace(".", "")
    texts = [without_periods, *map(prose, range(80)), *map(junk, range(20))]
    report = (
        evaluate_quality(create_numbered_documents(spark, texts))
        .report()
        .orderBy("doc_id")
        .collect()
    )
    assert report[0].votes.count(-1) == 1
    assert [row.kept for row in report] == [True] * 81 + [False] * 20


@pytest.mark.parametrize(("make", "kept"), [(prose, 40), (junk, 0)])
def test_single_class_corpus_gets_uniform_verdicts(spark, make, kept):
    assert (
        evaluate_quality(create_numbered_documents(spark, map(make, range(40))))
        .kept_documents()
        .count()
        == kept
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = rng.choice([-1, 1], size=(50_000, 1), p=[0.3, 0.7])
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 5)) < 0.7
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.01)
    assert model.good_share == pytest.approx(0.7, abs=0.01)


def test_empty_input_returns_no_verdicts(no_documents):
    verdicts = evaluate_quality(no_documents)
    assert verdicts.report().count() == verdicts.kept_documents().count() == 0


def test_rejects_too_many_rules(no_documents):
    with pytest.raises(ValueError, match="rules"):
        evaluate_quality(no_documents, RULES * 2)
