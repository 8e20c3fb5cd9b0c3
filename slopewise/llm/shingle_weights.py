"""TF-IDF weights of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many distinct shingles as words, so they are shuffled in packed arrays instead of one per row:

1. Each block of texts pre-aggregates its shingles and emits one partial count per distinct shingle to its hash bucket.
2. Each bucket sums the partial counts and sends the totals back to the blocks for shingles in more than one text.
3. Each block assembles the results into one weighted set per text.

Even a shingle shared by a third of all texts thus adds only one entry per block to its bucket, and no text is shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from slopewise.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_starts,
    splitmix64,
    rebatch_by_text_size,
    unpack_binary,
    rebatch_by_group,
)
from slopewise.llm.words import Words

# An entry holds a text's index in its block (`owner`) and a shingle's term frequency (`uses`) and document frequency
# (`texts`). The upper 48 bits of the hash identify the shingle, while the full hash determines the bucket.
_ENTRY_DTYPES = {
    "high": np.uint32,
    "low": np.uint16,
    "owner": np.uint16,
    "uses": np.uint32,
    "texts": np.float32,
}
_PACKED_ENTRIES_SCHEMA = (
    "bucket bigint, block bigint, keys binary, totals binary, "
    + ", ".join(f"{name} binary" for name in _ENTRY_DTYPES)
)
_VECTOR_SCHEMA = "key bigint, shingles binary, weights binary, private_weight double"
_BLOCK_BYTES = 3 << 20
_BUCKET_TEXT_BYTES = 6 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Entries = dict[str, np.ndarray]


def inverse_document_frequency(
    document_frequency: np.ndarray | int, n_texts: int
) -> np.ndarray:
    """Return 1 + log(n / df) in base n: 2 for a shingle found in one text, 1 for a shingle found in every text.

    Base n makes the range independent of corpus size. With an unbounded range, a large cluster of near-duplicates
    would down-weight their shared text so much that they would no longer count as near-duplicates.
    """
    return 2 - np.log(document_frequency) / math.log(max(n_texts, 2))


def shared_shingle_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, shingle_words: int, min_shared: float
) -> DataFrame:
    """Return weighted shingle vectors for texts that share at least `min_shared` of their weight with other texts.

    `texts` has a unique ``key`` and ``text``; `n_texts` and `n_bytes` give its size. The result has ``key``, the shared
    ``shingles`` (packed 64-bit integers), their ``weights`` (packed 32-bit floats), and ``private_weight``, the total
    weight of the shingles unique to the text. Words are lowercased for comparison, and a text with fewer than
    `shingle_words` words forms a single shingle.
    """
    buckets = n_bytes // _BUCKET_TEXT_BYTES + 1
    # Sort so that a retried task produces identical blocks.
    sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
    partial_counts = sorted_texts.mapInArrow(
        partial(_emit_partial_counts, shingle_words, buckets), _PACKED_ENTRIES_SCHEMA
    )
    # Buckets are few and equally sized, so assign them round-robin. Hash partitioning would cause skew.
    n_partitions = min(
        buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_bucket = partial_counts.repartitionById(
        n_partitions, pmod("bucket", lit(n_partitions)).cast("int")
    )
    merged_counts = by_bucket.sortWithinPartitions("bucket").mapInArrow(
        _merge_partial_counts, _PACKED_ENTRIES_SCHEMA
    )
    by_block = merged_counts.repartition("block").sortWithinPartitions("block")
    return by_block.mapInArrow(
        partial(_assemble_vectors, n_texts, min_shared), _VECTOR_SCHEMA
    )


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts in order, and the shingle count per text."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    # Pad each text with trailing zeros so that no shingle crosses into the next text.
    padded = np.zeros(len(words.ids) + size * len(counts), np.uint64)
    padded[np.arange(len(words.ids)) + size * words.owners] = words.hashes()
    window_hashes = padded[: len(padded) - size + 1].copy()
    for offset in range(1, size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]
    return (
        splitmix64(
            window_hashes[
                concat_ranges(lengths_to_offsets(words.counts + size)[:-1], counts)
            ]
        ),
        counts,
    )


def _emit_partial_counts(
    shingle_words: int, buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(
        batches, _BLOCK_BYTES, max_rows=np.iinfo(_ENTRY_DTYPES["owner"]).max
    ):
        hashes, shingle_counts = shingle_hashes(Words.of(batch["text"]), shingle_words)
        text_idx = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), shingle_counts)
        sort_keys = hashes >> 16 << 16 | text_idx
        order = np.argsort(sort_keys)
        entry_starts = run_starts(sort_keys[order])
        hashes = hashes[order[entry_starts]]
        text_idx = text_idx[order[entry_starts]]
        hash_starts = run_starts(hashes)
        doc_freqs = np.zeros(len(hashes), np.uint64)
        doc_freqs[hash_starts] = np.diff(hash_starts, append=len(hashes))
        values = [
            hashes >> 32,
            hashes >> 16,
            text_idx,
            np.diff(entry_starts, append=len(order)),
            doc_freqs,
        ]
        entries = {
            name: column.astype(dtype)
            for (name, dtype), column in zip(_ENTRY_DTYPES.items(), values)
        }

        keys = batch["key"].to_numpy()
        bucket_ids = (hashes[hash_starts] % buckets).astype(np.int64)
        # Keep each text's entries contiguous so that the shuffle data compresses well.
        order = np.argsort(bucket_ids << 16 | entries["owner"][hash_starts])
        bucket_ids = bucket_ids[order]
        starts = run_starts(bucket_ids)
        yield _pack_entries(
            _take_entries(entries, hash_starts[order]),
            starts,
            bucket_ids[starts],
            np.full(len(starts), keys[0]),
        )
        # The block's other entries for a shingle are already counted. They skip aggregation via a separate bucket id.
        bypass_bucket = ~(splitmix64(keys[:1].view(np.uint64)) >> 1).view(np.int64)
        yield _pack_entries(
            _take_entries(entries, doc_freqs == 0),
            np.zeros(1, np.int64),
            bypass_bucket,
            keys[:1],
            keys,
            shingle_counts,
        )


def _merge_partial_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "bucket"):
        if batch["bucket"][0].as_py() < 0:
            yield batch
            continue
        entries, offsets = _unpack_entries(batch)
        entries["texts"] = _sum_per_shingle(entries)
        shared_idx = np.flatnonzero(entries["texts"] > 1)
        bounds = np.searchsorted(shared_idx, offsets)
        merged_counts = _pack_entries(
            _take_entries(entries, shared_idx),
            bounds[:-1],
            batch["bucket"],
            batch["block"],
        )
        yield merged_counts.filter(np.diff(bounds) > 0)


def _assemble_vectors(
    n_texts: int, min_shared: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "block"):
        keys, shingle_counts = (
            unpack_binary(batch[name], np.int64)[0] for name in ("keys", "totals")
        )
        entries, _ = _unpack_entries(batch)
        text_idx = entries["owner"]
        shingles = _entry_hashes(entries)
        weights = (
            entries["uses"]
            * inverse_document_frequency(_sum_per_shingle(entries), n_texts)
        ).astype(np.float32)
        shared_weight = np.bincount(text_idx, weights, len(keys))
        private_weight = (
            shingle_counts - np.bincount(text_idx, entries["uses"], len(keys))
        ) * inverse_document_frequency(1, n_texts)
        is_candidate = (shared_weight > 0) & (
            shared_weight >= min_shared * (shared_weight + private_weight)
        )

        entry_idx = np.flatnonzero(is_candidate[text_idx])
        entry_idx = entry_idx[
            np.argsort(
                text_idx[entry_idx].astype(np.uint64) << 48 | shingles[entry_idx]
            )
        ]
        offsets = lengths_to_offsets(
            np.bincount(text_idx, minlength=len(keys))[is_candidate]
        )
        columns = [
            keys[is_candidate],
            pack_binary(shingles[entry_idx], offsets),
            pack_binary(weights[entry_idx], offsets),
            private_weight[is_candidate],
        ]
        yield pa.record_batch(columns, ["key", "shingles", "weights", "private_weight"])


def _sum_per_shingle(entries: Entries) -> np.ndarray:
    """Return, for each entry, the sum of ``texts`` over all entries with the same shingle."""
    shingles = _entry_hashes(entries)
    order = np.argsort(shingles)
    hash_starts = run_starts(shingles[order])
    totals = np.add.reduceat(entries["texts"][order], hash_starts, dtype=np.float64)
    sums = np.empty(len(order), _ENTRY_DTYPES["texts"])
    sums[order] = np.repeat(
        totals.astype(sums.dtype), np.diff(hash_starts, append=len(order))
    )
    return sums


def _entry_hashes(entries: Entries) -> np.ndarray:
    return entries["high"].astype(np.uint64) << 16 | entries["low"]


def _take_entries(entries: Entries, selection: np.ndarray) -> Entries:
    return {name: column[selection] for name, column in entries.items()}


def _unpack_entries(batch: pa.RecordBatch) -> tuple[Entries, np.ndarray]:
    """Return all entries in a packed batch, and the offset at which each row's entries start."""
    entries = {
        name: unpack_binary(batch[name], dtype)[0]
        for name, dtype in _ENTRY_DTYPES.items()
    }
    return entries, unpack_binary(batch["owner"], _ENTRY_DTYPES["owner"])[1]


def _pack_entries(
    entries: Entries,
    starts: np.ndarray,
    buckets: np.ndarray | pa.Array,
    blocks: np.ndarray | pa.Array,
    keys: np.ndarray | None = None,
    shingle_counts: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Pack each slice of entries into a row. One row per block also carries its text keys and shingle counts."""
    offsets = np.append(starts, len(entries["owner"]))
    block_metadata = {
        name: pa.repeat(b"" if values is None else values.tobytes(), len(starts))
        for name, values in (("keys", keys), ("totals", shingle_counts))
    }
    packed = {name: pack_binary(column, offsets) for name, column in entries.items()}
    return pa.record_batch(
        {"bucket": buckets, "block": blocks, **block_metadata, **packed}
    )
