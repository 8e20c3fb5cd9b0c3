"""Test the prefix-filtered join against a brute-force scan of every benchmark window over every document."""

import re

import pytest

from slopewise.llm.decontamination import find_contamination
from slopewise.llm.jobs import benchmark_overlap
from slopewise.llm.jobs_sql import BENCHMARK_OVERLAP
from tests.llm.texts import EDGE_CASE_ROWS, documents, replace_words, sort_rows, prose
from tests.support import assert_same_table, run_sql

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (9, prose(1, 30)),
    (10, prose(1, 20).upper()),
    (10, prose(7, 10)),
    (11, "ONE"),
    (12, "ẞ, 😀\u00a0x"),
    (13, "so so so so"),
    (13, "so so so so"),
    (14, "É"),
    (15, prose(20, 40)),
    (None, prose(10, 20)),
    (16, None),
    (17, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, "so so so, so-so so one two é", "a"),
    (21, replace_words(prose(20, 40), 0, 3), "a"),
    (22, " ".join(prose(20, 40).split()[1:10]), "a"),
    (23, " ".join(reversed(prose(20, 40).split())), "a"),
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_overlap(
    text: str | None, min_containment: float
) -> tuple[int, int, list[str]]:
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        for window in (
            item[item_start : item_start + 10]
            for item_start in range(max(len(item) - 9, bool(item)))
        ):
            ngram_size = min(len(window), 3)
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                matches = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if matches >= min_containment * len(offsets):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def test_sample_overlap_matches_sql(spark, sample_dir):
    assert_same_table(
        benchmark_overlap(spark, sample_dir), run_sql(BENCHMARK_OVERLAP, sample_dir)
    )


@pytest.mark.parametrize(
    ("min_containment", "max_block_bytes"), [(1.0, 8000), (0.6, 1 << 20)]
)
def test_edge_cases_match_reference(
    spark, as_if_large, min_containment, max_block_bytes
):
    rows = [row for row in ROWS if row[0] != 6]
    df = documents(spark, rows, clashing=True)
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    result = find_contamination(
        df, benchmark, min_containment=min_containment, max_block_bytes=max_block_bytes
    )
    expected = {text: reference_overlap(text, min_containment) for _, text, _ in rows}
    assert sort_rows(result.report().drop("spans")) == sort_rows(
        (row[0], *expected[row[1]]) for row in rows
    )
    clean_rows = [row for row in df.collect() if not expected[row.text][1]]
    assert sort_rows(result.clean_documents()) == sort_rows(clean_rows)


def test_finds_spans_at_both_ends_of_long_document(spark):
    df = documents(
        spark, [(1, f"{prose(20, 40)} {prose(6, 200_000)} {prose(20, 20)}", "a")]
    )
    (row,) = (
        find_contamination(df, spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
        .report()
        .collect()
    )
    assert row.spans == [(0, 40), (200_040, 200_060)]


def test_shared_instructions_do_not_repeat_item_ids_per_window(spark):
    instructions = prose(30, 30)
    items = [(item_id, f"{instructions} question{item_id}") for item_id in range(2000)]
    df = documents(
        spark, [(1, f"{instructions} {instructions}", "a"), (2, prose(2), "a")]
    )
    result = find_contamination(df, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    assert dict(result.report().select("doc_id", "items").collect()) == {
        1: sorted(map(str, range(2000))),
        2: [],
    }
    assert (
        max(len(repr(occurrence)) for occurrence in result.occurrences.collect()) < 100
    )


def test_empty_tables_have_no_overlap(spark, odd_documents, no_documents):
    assert (
        find_contamination(
            no_documents, spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        )
        .report()
        .count()
        == 0
    )
    clean_df = find_contamination(
        odd_documents, spark.createDataFrame([], BENCHMARK_SCHEMA)
    ).clean_documents()
    assert sort_rows(clean_df) == sort_rows(odd_documents)
