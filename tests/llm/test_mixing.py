"""Test source mixing against pure-Python target sizes, and its sampling against a full sort by rank."""

import re
from collections import Counter
from itertools import cycle, groupby

import pytest

from slopewise.llm.jobs import mix_with_cyclic_weights, source_mix
from slopewise.llm.mixing import mix_sources
from tests.llm.texts import EDGE_CASE_ROWS, documents, sort_rows, read_document_rows
from tests.support import get_physical_plan

WEIGHTS_SCHEMA = "source string, weight double"


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sizes.total()
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sample_source_sizes_approximate_targets(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    input_rows = read_document_rows(sample_dir)
    rows, sampled_words = mix_df.collect(), Counter()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (row[0], count_words(row[1])) for row in input_rows
    )
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(input_rows)
    )
    for row in rows:
        sampled_words[row.source] += row.taken
        assert abs(row.copies - row.target / row.source_size) < 1
    assert sampled_words == pytest.approx(reference_targets(input_rows), rel=0.03)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mix_df))


def test_samples_lowest_ranks_per_stratum_regardless_of_partitioning(
    spark, as_if_large
):
    df = documents(
        spark,
        [
            (i, "w " * (1 + i * 7919 % 97), "hot" if i % 3 else f"s{i % 2}")
            for i in range(3000)
        ],
    )
    weights_df = spark.createDataFrame(
        [("hot", 1.0), ("s0", 0.6), ("s1", 0.1)], WEIGHTS_SCHEMA
    )
    rows = (
        mix_sources(df, weights_df, 0.7)
        .rows.drop("row")
        .orderBy("source", "length_class")
        .collect()
    )

    def pareto_rank(row) -> float:
        p = row.sample_size * row.size / row.words
        return (row.u / (1 - row.u)) / (p / (1 - p)) if 0 < p < 1 else 0

    for _, stratum in groupby(rows, lambda row: (row.source, row.length_class)):
        ranked = sorted(stratum, key=pareto_rank)
        sampled = [row for row in ranked if row.copies > row.whole_copies]
        assert (
            sampled == ranked[: ranked[0].sample_size]
            and len(sampled) == ranked[0].sample_size
        )

    rerun_df = mix_sources(df.repartition(3), weights_df, 0.7).report()
    assert sort_rows(rerun_df.select("doc_id", "copies")) == sort_rows(
        (row.doc_id, row.copies) for row in rows
    )


def test_sampling_within_stratum_is_proportional_to_length(spark):
    df = documents(
        spark, [(i, "w " * (31 if i % 2 else 44), "a") for i in range(40_000)]
    )
    report_df = mix_sources(
        df, spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA), 0.4
    ).report()
    copies_by_size = dict(report_df.groupBy("size").sum("copies").collect())
    assert copies_by_size[44] / copies_by_size[31] == pytest.approx(44 / 31, rel=0.04)


def test_heavily_duplicated_rows_do_not_exceed_sample_size(spark, as_if_large):
    rows = [(7, "two words", "a")] * 900 + [
        (i, "two words", "ab"[i % 2]) for i in range(100, 300)
    ]
    df = spark.createDataFrame(
        [(*row, {"n": n}) for n, row in enumerate(rows)],
        ["doc_id", "text", "source", "tag"],
    )
    weights_df = spark.createDataFrame([("a", 10.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    mixed_rows = mix_sources(df, weights_df, 0.5).documents().collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 500, "b": 50}
    assert sort_rows(
        mix_sources(df.repartition(3), weights_df, 0.5).documents()
    ) == sort_rows(mixed_rows)


def test_edge_case_rows_match_targets_and_are_replicated_intact(odd_documents):
    mix = mix_with_cyclic_weights(odd_documents)
    rows = mix.rows.collect()
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(EDGE_CASE_ROWS)
    )
    assert sort_rows(row.row for row in rows) == sort_rows(odd_documents)
    assert sort_rows(mix.documents()) == sort_rows(
        row.row for row in rows for _ in range(row.copies)
    )
    assert len({row.copies for row in rows if row.doc_id == 7}) == 1


def test_excludes_zero_or_missing_weight_sources_and_caps_copies(spark):
    df = documents(
        spark,
        [(i, "two words", source) for i, source in enumerate(["a", "b", "c", None])],
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", 0.0), (None, 1.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    report_df = mix_sources(df, weights_df, total_ratio=10, max_copies=3).report()
    assert dict(report_df.select("source", "copies").collect()) == {
        "a": 3,
        "b": 0,
        "c": 0,
        None: 3,
    }


def test_empty_input_returns_empty_mix(no_documents):
    assert mix_with_cyclic_weights(no_documents).documents().count() == 0
