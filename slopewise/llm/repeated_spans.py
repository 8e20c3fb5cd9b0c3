"""Exact substring deduplication: remove long repeated byte strings using a distributed sparse suffix sort.

Each minimum-length window has an anchor (minimizer): its fixed-length substring with the smallest hash. Identical
windows have identical anchors at the same offsets, so only suffixes that start at anchors need sorting, and only within
each anchor group. Adjacent windows usually share an anchor and are combined into one segment.

1. Split the texts into segments and shuffle only their hashes. Segments with a unique anchor need no further work.
2. Mark segments with the same digest as exact duplicates, and keep one representative for the remaining steps.
3. Fetch the text of each anchor's distinct segments and run `suffix_sort` on it.
4. If an anchor has too many segments for one task, split them again with longer anchors. In the final pass the anchor
   is the full window, so step 2 resolves it. This bounds the size of every group without missing any repeats.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    zeroifnull,
)

from slopewise.llm.batches import (
    Batches,
    run_starts,
    splitmix64,
    rebatch_by_text_size,
    unpack_binary,
    rebatch_by_group,
)
from slopewise.llm.corpus import Corpus
from slopewise.llm.spans import merge_spans
from slopewise.llm.suffix_sort import hash_base, repeats_around_anchors
from slopewise.operators.lookup import join_lookup
from slopewise.storage.folders import checkpoint

# A chunk is a slice of a text starting at byte `origin`. A segment's `start` and `anchor_at` are relative to `origin`.
_CHUNK_KEYS = ["key", "origin"]
_POSITION_COLUMNS = [*_CHUNK_KEYS, "start", "length", "anchor_at"]
_SEGMENT_SCHEMA = "key bigint, origin bigint, start bigint, length bigint, anchor_at bigint, anchor bigint, digest binary"
_SEGMENT_TEXT_SCHEMA = "key bigint, origin bigint, anchor_at bigint, anchor bigint, crowded boolean, text binary"
_SPAN_SCHEMA = "key bigint, start bigint, end bigint"
_WINDOWS_PER_STEP = 1 << 16
_SEGMENTS_PER_SORT = 2000
_DIGEST_BYTES = 16


def remove_repeated_spans(
    documents: DataFrame, min_length: int = 400, max_group_segments: int = 5000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Returns, per row: ``doc_id``, ``n_bytes``, the removed byte ranges as ``spans``, their total length ``n_removed``,
    and the remaining bytes as ``kept``. Span boundaries may split a UTF-8 character. Substrings never cross document
    boundaries. Repeats are detected on the original input, and all occurrences are removed, including those that
    overlap, are in the same document or come from duplicate rows. Texts shorter than `min_length` are always kept,
    null texts are treated as empty, and long texts are not truncated. Ids may be null, other columns are ignored, and
    empty input returns no rows.

    `max_group_segments` limits how much data a task sorts at once and does not affect the result.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be positive, not {min_length}")
    corpus = Corpus(documents)
    origin = lit(0).cast("bigint")
    texts = corpus.texts.withColumn("text", col("text").cast("binary")).where(
        F.length("text") >= min_length
    )
    spans = [
        texts.where("copies > 1").select(
            "key", origin.alias("start"), F.length("text").alias("end")
        )
    ]

    chunks = texts.select("key", origin.alias("origin"), "text")
    for anchor_length in sorted(
        {max(min_length // 4, 1), min_length - min_length // 25, min_length}
    ):
        limit = max_group_segments if anchor_length < min_length else None
        new_spans, chunks = _find_repeated_spans(
            chunks, min_length, anchor_length, limit
        )
        spans.append(new_spans)
        if chunks.isEmpty():
            break

    report_df = corpus.report(
        merge_spans(reduce(DataFrame.union, spans)), col("text").cast("binary")
    )
    report_df = report_df.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        zeroifnull("covered").alias("n_removed"),
        "text",
    )
    return report_df.mapInArrow(_remove_spans, report_df.schema).withColumnRenamed(
        "text", "kept"
    )


def _find_repeated_spans(
    chunks: DataFrame, min_length: int, anchor_length: int, limit: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans resolved at this anchor length, and the segments of oversized groups as new chunks."""
    segments = checkpoint(
        chunks.mapInArrow(
            partial(_split_into_segments, min_length, anchor_length), _SEGMENT_SCHEMA
        )
    )
    shared_anchors = (
        segments.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1")
    )
    segments = checkpoint(
        join_lookup(
            segments, shared_anchors, ["anchor"], "inner", row_count="uses"
        ).drop("uses")
    )

    representative = F.min(struct(*_POSITION_COLUMNS)).alias("one")
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("uses"), representative
    )
    distinct_segments = checkpoint(
        distinct_segments.select("anchor", "digest", "uses", "one.*")
    )
    duplicates = distinct_segments.where("uses > 1").select("anchor", "digest", "uses")
    start = col("origin") + col("start")
    full_matches = join_lookup(
        segments, duplicates, ["anchor", "digest"], "inner", row_count="uses"
    )
    full_matches = full_matches.select(
        "key", start.alias("start"), (start + col("length")).alias("end")
    )

    groups = (
        distinct_segments.groupBy("anchor")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    candidates = join_lookup(
        distinct_segments.select("anchor", *_POSITION_COLUMNS),
        groups,
        ["anchor"],
        "inner",
        row_count="members",
    )
    is_oversized = lit(False) if limit is None else col("members") > limit
    segment_texts = checkpoint(
        _fetch_segment_text(candidates.withColumn("crowded", is_oversized), chunks)
    )
    by_anchor = (
        segment_texts.where("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    partial_matches = by_anchor.mapInArrow(
        partial(_find_spans_by_suffix_sort, min_length), _SPAN_SCHEMA
    )
    return checkpoint(full_matches.union(partial_matches)), checkpoint(
        segment_texts.where("crowded").select(*_CHUNK_KEYS, "text")
    )


def _fetch_segment_text(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each segment as a new chunk with its anchor. Each text is joined once for all of its segments."""
    segment_list = collect_list(
        struct("start", "length", "anchor_at", "anchor", "crowded")
    ).alias("cuts")
    segments_by_chunk = segments.groupBy(*_CHUNK_KEYS).agg(segment_list)

    def extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            data, offsets = unpack_binary(batch["text"], np.uint8)
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["cuts"].value_lengths().to_numpy()
            )
            start, length, anchor_at, anchor, is_oversized = map(
                np.asarray, batch["cuts"].flatten().flatten()
            )
            texts = [
                data[offset : offset + size].tobytes()
                for offset, size in zip(offsets[row_indices] + start, length)
            ]
            keys, origins = (
                batch[name].to_numpy()[row_indices] for name in _CHUNK_KEYS
            )
            columns = [
                keys,
                origins + start,
                anchor_at - start,
                anchor,
                is_oversized,
                pa.array(texts, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*_CHUNK_KEYS, "anchor_at", "anchor", "crowded", "text"]
            )

    return chunks.join(segments_by_chunk.hint("shuffle_hash"), _CHUNK_KEYS).mapInArrow(
        extract_segments, _SEGMENT_TEXT_SCHEMA
    )


def _split_into_segments(
    min_length: int, anchor_length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    segmenter = AnchorSegmenter(min_length, anchor_length)
    for batch in rebatch_by_text_size(batches):
        row_indices, segment_arrays, digests = [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            for segments, segment_digests in segmenter.segments(text):
                row_indices.append(np.full(len(segment_digests), row))
                segment_arrays.append(segments)
                digests += segment_digests
        chunk_keys = batch.select(_CHUNK_KEYS).take(np.concatenate(row_indices))
        columns = [
            *chunk_keys,
            *np.hstack(segment_arrays),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, [*_POSITION_COLUMNS, "anchor", "digest"])


class AnchorSegmenter:
    """Splits a text into segments of consecutive windows that share an anchor."""

    def __init__(self, min_length: int, anchor_length: int):
        self._min_length = min_length
        self._anchor_length = anchor_length
        base = hash_base(0)
        size = _WINDOWS_PER_STEP + min_length
        self._powers = np.cumprod(np.full(size, base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(base, -1, 1 << 64), np.uint64)
        )

    def segments(self, text: bytes) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Yield batches of segments and digests. The array rows are start, length, anchor start and anchor hash."""
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - self._min_length + 1, _WINDOWS_PER_STEP):
            hashes = self._substring_hashes(
                data[offset : offset + _WINDOWS_PER_STEP + self._min_length - 1]
            )
            anchors = _leftmost_minima(
                hashes, self._min_length - self._anchor_length + 1
            )
            starts = run_starts(anchors)
            lengths = np.diff(starts, append=len(anchors)) + self._min_length - 1
            anchors = anchors[starts]
            segments = np.array(
                [
                    offset + starts,
                    lengths,
                    offset + anchors,
                    hashes[anchors].view(np.int64),
                ]
            )
            digests = [
                hashlib.sha256(text[start : start + length]).digest()[:_DIGEST_BYTES]
                for start, length in zip(*segments[:2].tolist())
            ]
            yield (
                (segments, digests)
                if len(set(digests)) == len(digests)
                else _merge_repeated_segments(segments, digests)
            )

    def _substring_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        sums = prefix_sums[self._anchor_length :] - prefix_sums[: -self._anchor_length]
        return splitmix64(sums * self._inverse_powers[: len(sums)])


def _merge_repeated_segments(
    segments: np.ndarray, digests: list[bytes]
) -> tuple[np.ndarray, list[bytes]]:
    """Merge consecutive segments that have each already occurred twice, since one repeated word can produce thousands.

    A merged run keeps its first segment's digest, so it is removed in full. An earlier segment represents that digest.
    """
    counters = defaultdict(count)
    is_redundant = np.array([next(counters[digest]) >= 2 for digest in digests])
    start_indices = np.flatnonzero(~(is_redundant & np.roll(is_redundant, 1)))
    merged = segments[:, start_indices]
    merged[1] = (
        np.maximum.reduceat(segments[0] + segments[1], start_indices) - merged[0]
    )
    return merged, [digests[index] for index in start_indices]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes, by their upper 32 bits."""
    minima = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)


def _find_spans_by_suffix_sort(
    min_length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "anchor", _SEGMENTS_PER_SORT):
        data, offsets = unpack_binary(batch["text"], np.uint8)
        keys, origins, anchor_at, groups = (
            batch[name].to_numpy() for name in (*_CHUNK_KEYS, "anchor_at", "anchor")
        )
        before, after = repeats_around_anchors(
            data, offsets, offsets[:-1] + anchor_at, groups, min_length
        )
        spans = [keys, origins + anchor_at - before, origins + anchor_at + after]
        yield pa.record_batch(spans, ["key", "start", "end"]).filter(after > 0)


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            starts, ends = [0, *(span["end"] for span in spans)], [
                *(span["start"] for span in spans),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in zip(starts, ends))
            )
        yield batch.drop_columns("text").append_column(
            "text", pa.array(cleaned_texts, pa.binary())
        )
