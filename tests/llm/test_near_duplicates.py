"""Test near-duplicate clusters against the connected components of an exact all-pairs comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from slopewise.llm.components import connected_components
from slopewise.llm.jobs import near_duplicate_classes
from slopewise.llm.near_duplicates import find_near_duplicates
from slopewise.llm.shingle_weights import shared_shingle_vectors
from slopewise.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_words,
    sort_rows,
    create_numbered_documents,
    prose,
    read_document_rows,
)


def build_weighted_shingles(texts: dict[int, str]) -> dict[int, dict[tuple, float]]:
    words_by_doc = {
        key: re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        for key, text in texts.items()
    }
    term_freqs = {
        key: Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for key, words in words_by_doc.items()
    }
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    return {
        key: {
            shingle: n * (1 + math.log(len(texts) / doc_freqs[shingle], len(texts)))
            for shingle, n in counts.items()
        }
        for key, counts in term_freqs.items()
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            roots
            if low == high
            else {node: low if root == high else root for node, root in roots.items()}
        )
    return roots


def find_exact_clusters(texts: dict[int, str]) -> dict[int, int]:
    vectors = build_weighted_shingles(texts)
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for key, vector in vectors.items():
        for shingle, weight in vector.items():
            inverted_index[shingle].append((key, weight))
    for (a, weight_a), (b, weight_b) in (
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ):
        overlaps[a, b] += min(weight_a, weight_b)
    totals = {key: sum(vector.values()) for key, vector in vectors.items()}
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8 - 1e-9
    ]
    return find_connected_components(texts, edges)


def test_sample_clusters_match_all_pairs_reference(spark, sample_dir):
    expected = find_exact_clusters(
        {doc_id: text for doc_id, text, _ in read_document_rows(sample_dir)}
    )
    clusters_df = near_duplicate_classes(spark, sample_dir)
    assert sort_rows(clusters_df) == sort_rows(
        (key, root, key == root) for key, root in expected.items()
    )


@pytest.mark.parametrize("cell_shingles", [1500, 400_000])
def test_dense_clusters_chains_and_borderline_pairs_match_reference(
    spark, as_if_large, cell_shingles
):
    chain = [prose(1, 200)]
    for step in range(30):
        chain.append(replace_words(chain[-1], step, 3))
    dense_cluster = [
        replace_words(prose(2, 200), seed, 1 + seed % 4) for seed in range(100, 220)
    ]
    texts = [
        *chain,
        *dense_cluster,
        *[prose(3)] * 40,
        replace_words(prose(3), 0),
        *map(prose, range(10, 60)),
    ]
    random.Random(0).shuffle(texts)
    report_df = find_near_duplicates(
        create_numbered_documents(spark, texts), cell_shingles=cell_shingles
    ).report()
    assert dict(
        report_df.select("doc_id", "class_id").collect()
    ) == find_exact_clusters(dict(enumerate(texts)))


def test_weights_use_document_frequency_across_blocks_and_buckets(spark, as_if_large):
    texts = {
        key: f"{prose(key % 7, 30)} {prose(0, 10)} {prose(0, 10)} {prose(100 + key, 8)}"
        for key in range(60)
    }
    df = spark.createDataFrame(texts.items(), "key bigint, text string")
    vectors = shared_shingle_vectors(
        df, len(texts), n_bytes=1 << 28, shingle_words=5, min_shared=0
    ).collect()
    expected = build_weighted_shingles(texts)
    assert len(vectors) == len(texts)
    for row in vectors:
        expected_weights = sorted(expected[row.key].values())
        unshared_weights = [2.0] * round(row.private_weight / 2)
        assert sorted(
            [*np.frombuffer(row.weights, np.float32), *unshared_weights]
        ) == pytest.approx(expected_weights)


@pytest.mark.parametrize("spread", [0.1, 0.5, 1.5])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    elements = np.arange(600, dtype=np.uint64)
    a = rng.lognormal(size=600)
    b = a * rng.lognormal(sigma=spread, size=600)
    sampler = WeightedMinHashSampler(1000, 5)
    collision_rate = np.mean(
        sampler.samples(elements, a) == sampler.samples(elements[::-1], b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert sort_rows(components_df) == sort_rows(
        pair
        for pair in find_connected_components(range(500), edges).items()
        if pair[0] != pair[1]
    )


def test_many_iterations_do_not_slow_down_query_planning(spark):
    components_df = connected_components(
        spark.range(70_000).selectExpr("id", "id + 1 AS next")
    )
    assert components_df.groupBy("root").count().collect() == [(0, 70_000)]


def test_deduplicates_edge_case_rows_by_text(odd_documents):
    result = find_near_duplicates(odd_documents)
    report = result.report().collect()
    deduplicated_df = result.kept_documents()
    assert len(report) == len(EDGE_CASE_ROWS) and (2**63 - 1, 1, False) in report
    assert deduplicated_df.columns == odd_documents.columns
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {text or "" for _, text, _ in EDGE_CASE_ROWS}
    )


def test_empty_input_and_blank_texts_have_no_near_duplicates(spark, no_documents):
    assert find_near_duplicates(no_documents).report().count() == 0
    report_df = find_near_duplicates(
        create_numbered_documents(spark, [None, "", " "])
    ).report()
    assert sort_rows(report_df) == [(0, 0, True), (1, 0, False), (2, 2, True)]
