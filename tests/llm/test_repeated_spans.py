"""Test repeated-span removal against brute-force window counts, and suffix sorting against Python's built-in sort."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest

from slopewise.llm import suffix_sort
from slopewise.llm.jobs import repeat_removal
from slopewise.llm.repeated_spans import AnchorSegmenter, remove_repeated_spans
from slopewise.llm.suffix_sort import (
    HashCollision,
    Suffixes,
    hash_base,
    repeats_around_anchors,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_words,
    sort_rows,
    create_numbered_documents,
    prose,
    read_document_rows,
)


def reference_removal(rows: list[tuple], length: int) -> list[tuple]:
    """Return the ID, size in bytes, removed spans, removed byte count and remaining bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    window_hashes = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    results = []
    for row, text, hashes in zip(rows, texts, window_hashes):
        keep_mask = bytearray([1] * len(text))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append(
            (
                row[0],
                len(text),
                spans,
                keep_mask.count(0),
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def collect_removal(result_df) -> list[tuple]:
    rows = result_df.collect()
    return sort_rows(
        (*row[:2], list(map(tuple, row.spans)), row.n_removed, bytes(row.kept))
        for row in rows
    )


def test_sample_removal_matches_reference(spark, sample_dir):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, spans, n_removed, kept_bytes in reference_removal(
            read_document_rows(sample_dir), 400
        )
    ]
    assert sort_rows(repeat_removal(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdefghé"), (12, "ab"), (25, "aaaab")]
)
def test_removes_overlapping_repeats_in_small_alphabet_texts(spark, length, alphabet):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(4 * length))) for _ in range(150)
    ] + ["z"]
    result_df = remove_repeated_spans(create_numbered_documents(spark, texts), length)
    assert collect_removal(result_df) == sort_rows(
        reference_removal(list(enumerate(texts)), length)
    )


@pytest.mark.parametrize("max_group_segments", [2, 5000])
def test_splitting_skewed_anchor_groups_preserves_result(
    spark, as_if_large, max_group_segments
):
    passage = prose(0, 90).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{prose(seed, 30)} {passage} {prose(seed + 100, 30)}"
            for seed in range(1, 40)
        ),
        *(replace_words(prose(200, 300), seed, 2) for seed in range(40)),
        *(
            f"{marker}{passage[::-1][:size]}{marker}"
            for marker, size in (("<", 399), (">", 399))
        ),
        *(f"{marker}{passage.upper()[:400]}{marker}" for marker in "<>"),
        "q" * 400,
        "r" * 401,
        f"{prose(400)}{'word ' * 30_000}{prose(401)}{'w' * 70_000}.",
        prose(300, 12_000) + prose(301, 100) + prose(300, 11_000),
    ]
    result_df = remove_repeated_spans(
        create_numbered_documents(spark, texts), max_group_segments=max_group_segments
    )
    assert collect_removal(result_df) == sort_rows(
        reference_removal(list(enumerate(texts)), 400)
    )


def test_single_repeated_byte_produces_few_segments():
    assert (
        sum(
            len(digests)
            for _, digests in AnchorSegmenter(400, 100).segments(b"x" * 500_000)
        )
        < 50
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert collect_removal(remove_repeated_spans(odd_documents)) == sort_rows(
        reference_removal(EDGE_CASE_ROWS, 400)
    )
    assert remove_repeated_spans(no_documents).count() == 0


def test_suffix_sort_returns_order_and_common_prefix_lengths_per_group():
    text = bytes(random.Random(0).choices([0, 1, 255], [5, 1, 1], k=700))
    starts = np.arange(700)
    lengths = np.minimum(700 - starts, 9)
    groups = np.repeat([5, 3, 8, 1], [1, 2, 600, 97])
    order, lcp = Suffixes(
        np.frombuffer(text, np.uint8), starts, lengths, hash_base(0)
    ).sort(groups)
    for group in set(groups):
        expected = sorted(
            starts[groups == group], key=lambda start: text[start : start + 9]
        )
        expected_lcp = [
            len(os.path.commonprefix([text[a : a + 9], text[b : b + 9]]))
            for a, b in zip(expected, expected[1:])
        ]
        assert order[groups == group].tolist() == expected
        assert lcp[groups == group].tolist() == [-1, *expected_lcp]


def test_detects_hash_collision_and_retries_with_new_base(monkeypatch):
    # With a base of 1, the hash of a prefix does not depend on the order of its bytes.
    data = np.frombuffer(b"xabcdefgxbacdefg", np.uint8)
    offsets = np.array([0, 8, 16])
    groups = np.zeros(2)
    with pytest.raises(HashCollision):
        Suffixes(data, offsets[:-1], np.diff(offsets), 1).sort(groups)
    monkeypatch.setattr(
        suffix_sort, "hash_base", lambda attempt: hash_base(attempt) if attempt else 1
    )
    assert not np.any(repeats_around_anchors(data, offsets, offsets[:-1], groups, 8))
