"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, with LSH banding and exact verification.

Two texts share an edge if they match in an LSH band and their exact weighted Jaccard similarity meets the threshold.
A cluster is a connected component of this graph. The candidate pairs in an LSH bucket are never materialized:

1. Exclude exact duplicates, and texts whose total overlap with the rest of the corpus is too small to form an edge.
2. Compare each remaining text within one bounded-size cell, built around a pivot text that shares a bucket with it.
   This connects almost all clusters, regardless of size, and shuffles each text once. If a poor pivot leaves a large
   bucket fragmented, repeat with different pivots.
3. Split each bucket that still spans multiple clusters into tiles, and compare every tile pair that could add an
   edge. As a result, every pair that shares a band is either in the same cluster or verified to be dissimilar.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from slopewise.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
    rebatch_by_group,
)
from slopewise.llm.components import connected_components
from slopewise.llm.corpus import Corpus
from slopewise.llm.shingle_weights import shared_shingle_vectors
from slopewise.llm.weighted_minhash import WeightedMinHashSampler
from slopewise.operators.lookup import join_lookup
from slopewise.storage.folders import checkpoint

_SIGNATURE_SCHEMA = "key bigint, shingles binary, weights binary, private_weight double, bands array<bigint>"
_ANY_BAND = -1
# Per-text overhead, in shingles, counted toward a cell's size. This also bounds the number of texts per cell.
_BASE_LOAD = 200
_ROUNDING_TOLERANCE = 1e-6
# Maximum pivot selection rounds, and the tile count outside its main cluster that a bucket must exceed to retry.
_MAX_GATHERINGS, _FEW_TILES = 4, 4


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate cluster assignments for a corpus."""

    corpus: Corpus
    followers: DataFrame
    """``key`` and ``class_id`` of every document other than its cluster's representative."""

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum id) and ``kept`` (true for that id)."""
        report_df = self.corpus.report(self.followers, col("key").alias("own"))
        is_kept = isnull("class_id").alias("kept")
        return report_df.select(
            "doc_id", coalesce("class_id", "own").alias("class_id"), is_kept
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated input, with one row per cluster."""
        return self.corpus.without(self.followers, once=True)


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    samples_per_band: int = 5,
    cell_shingles: int = 400_000,
) -> NearDuplicates:
    """Group documents into clusters of exact and near duplicates.

    With the default banding, a pair exactly at the threshold shares a band with 99.99% probability. Texts without
    words, including nulls, only match identical texts. Duplicate rows count as one document: they are reported
    identically, and at most one is kept. For a null or duplicate id, the `Corpus` key is used as the ``class_id``
    instead. Long texts are not truncated, other columns are passed through, and empty input produces no clusters.

    `cell_shingles` limits how much data a task compares at once and does not affect the result.
    """
    corpus = Corpus(documents)
    digest = unhex(sha2("text", 256)).alias("digest")
    fingerprints = checkpoint(
        corpus.texts.select("key", digest, octet_length("text").alias("bytes"))
    )
    n_texts, n_bytes = fingerprints.agg(
        F.count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    canonical = (
        fingerprints.groupBy("digest")
        .agg(F.min("key").alias("node"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    duplicates = (
        join_lookup(fingerprints, canonical, ["digest"], "inner", row_count="uses")
        .where("key <> node")
        .select("key", "node")
    )
    duplicates = checkpoint(duplicates)

    threshold -= _ROUNDING_TOLERANCE
    vectors = shared_shingle_vectors(
        corpus.texts, n_texts, n_bytes, shingle_words, threshold
    )
    vectors = vectors.join(duplicates.hint("shuffle_hash"), "key", "left_anti")
    vectors = checkpoint(
        vectors.mapInArrow(
            partial(_add_lsh_bands, WeightedMinHashSampler(bands, samples_per_band)),
            _SIGNATURE_SCHEMA,
        )
    )
    roots = _cluster_duplicates(vectors, threshold, cell_shingles)

    duplicates = join_lookup(duplicates, roots, ["node"]).select(
        "key", coalesce("root", "node").alias("class_id")
    )
    return NearDuplicates(corpus, checkpoint(duplicates.union(roots)))


def _cluster_duplicates(
    vectors: DataFrame, threshold: float, cell_shingles: int
) -> DataFrame:
    """Return ``node`` and ``root`` for each text connected to a text with a smaller key."""

    def find_edges(cells: DataFrame) -> DataFrame:
        cell_vectors = vectors.join(
            cells.select("key", "cell", "label", "band").hint("shuffle_hash"), "key"
        )
        by_cell = cell_vectors.repartition("cell").sortWithinPartitions("cell", "key")
        return by_cell.mapInArrow(
            partial(_compute_verified_edges, threshold), "a bigint, b bigint"
        )

    load = (length("shingles") / 8 + _BASE_LOAD).alias("load")
    members = checkpoint(
        vectors.select("key", load, posexplode("bands").alias("band", "bucket"))
    )
    roots = vectors.select(col("key").alias("node"), col("key").alias("root")).limit(0)
    for iteration in range(_MAX_GATHERINGS):
        assignments, pivots = _assign_cells(members, iteration, cell_shingles)
        cells = (
            assignments.union(pivots)
            .distinct()
            .withColumns({"label": col("key"), "band": lit(_ANY_BAND)})
        )
        roots = connected_components(roots.union(find_edges(cells)))

        labels = assignments.join(roots.withColumnRenamed("node", "key"), "key", "left")
        labels = labels.select("key", "cell", coalesce("root", "key").alias("label"))
        members = checkpoint(
            members.select("key", "load", "band", "bucket").join(labels, "key")
        )
        unresolved = checkpoint(_find_unresolved_buckets(members, cell_shingles))
        max_tiles = unresolved.agg(F.max("other_tiles")).first()[0]
        if max_tiles is None:
            return roots
        members = join_lookup(
            members, unresolved, ["bucket"], "inner", row_count="size"
        ).drop("size")
        if max_tiles <= _FEW_TILES:
            break

    members = checkpoint(_merge_large_buckets(members))
    members = join_lookup(
        members,
        _find_unresolved_buckets(members, cell_shingles),
        ["bucket"],
        "inner",
        row_count="size",
    )
    return connected_components(roots.union(find_edges(_tile_pairs(members))))


def _assign_cells(
    members: DataFrame, seed: int, cell_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``cell`` for each text that shares a bucket, and for each pivot in all of its cells.

    Texts are ordered randomly, and each is assigned to a pivot (``host``): the first text in any of its buckets.
    """
    bucket_pivot = F.min(struct(xxhash64("key", lit(seed)), "key")).alias("first")
    buckets = (
        members.groupBy("bucket")
        .agg(bucket_pivot, F.count("*").alias("size"))
        .where("size > 1")
    )
    candidates = join_lookup(members, buckets, ["bucket"], "inner", row_count="size")
    assignments = checkpoint(
        candidates.groupBy("key", "load").agg(F.min("first")["key"].alias("host"))
    )
    n_slices = ceil(F.sum("load") / cell_shingles).alias("slices")
    pivot_stats = assignments.groupBy("host").agg(n_slices, F.count("*").alias("size"))
    assignments = join_lookup(
        assignments, pivot_stats, ["host"], "inner", row_count="size"
    ).withColumn("slice", _hash_slice(col("slices")))
    pivots = pivot_stats.withColumn("key", col("host")).withColumn(
        "slice", explode(_index_range(col("slices")))
    )
    cell = xxhash64("host", "slice").alias("cell")
    return assignments.select("key", cell), pivots.select("key", cell)


def _find_unresolved_buckets(members: DataFrame, cell_shingles: int) -> DataFrame:
    """Return buckets spanning multiple clusters and cells, with their main (highest-load) cluster and tile counts."""
    cell_bounds = [F.min("cell").alias("first"), F.max("cell").alias("last")]
    clusters = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), F.count("*").alias("size"), *cell_bounds
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.max("load") / cell_shingles).alias("main_tiles"),
        ceil((F.sum("load") - F.max("load")) / cell_shingles).alias("other_tiles"),
        F.sum("size").alias("size"),
        (F.min("first") < F.max("last")).alias("scattered"),
    )
    return buckets.where("other_tiles > 0 AND scattered").drop("scattered")


def _merge_large_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets dominated by the same large cluster to avoid shuffling its texts once per band."""
    is_large = col("main_tiles") > 1
    bucket = when(is_large, xxhash64("main")).otherwise(col("bucket")).alias("bucket")
    band = when(is_large, _ANY_BAND).otherwise(col("band")).alias("band")
    return members.select("key", "load", "cell", "label", bucket, band).distinct()


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Assign a cell to each tile pair in a bucket, skipping pairs within the already connected main cluster."""
    in_main = col("label") == col("main")
    main_tiles = col("main_tiles")
    other_tiles = col("other_tiles")
    tile = when(in_main, other_tiles + _hash_slice(main_tiles)).otherwise(
        _hash_slice(other_tiles)
    )
    partner_tiles = _index_range(
        when(in_main, other_tiles).otherwise(other_tiles + main_tiles)
    )
    paired = (
        members.withColumn("tile", tile)
        .withColumn("partner", explode(partner_tiles))
        .where("tile <> partner")
    )
    return paired.withColumn(
        "cell",
        xxhash64("bucket", least("tile", "partner"), greatest("tile", "partner")),
    )


def _hash_slice(n_slices: Column) -> Column:
    return pmod(xxhash64("key"), n_slices)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("bigint"), count - 1)


def _add_lsh_bands(
    sampler: WeightedMinHashSampler, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, offsets = unpack_binary(batch["shingles"], np.uint64)
        weights, _ = unpack_binary(batch["weights"], np.float32)
        # Shingles unique to a text are sampled as one synthetic element, which leaves all similarities unchanged.
        private_elements = zip(
            ~batch["key"].to_numpy().view(np.uint64), batch["private_weight"].to_numpy()
        )
        bands = []
        for start, end, (element, weight) in zip(
            offsets, offsets[1:], private_elements
        ):
            vector = shingles[start:end], weights[start:end]
            bands.append(
                sampler.band_hashes(
                    *(map(np.append, vector, (element, weight)) if weight else vector)
                )
            )
        yield batch.append_column("bands", pa.array(bands, pa.list_(pa.int64())))


def _compute_verified_edges(
    threshold: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    edges = [
        edge
        for cell in rebatch_by_group(batches, "cell")
        for edge in _find_edges_in_cell(cell, threshold)
    ]
    yield pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_edges_in_cell(
    cell: pa.RecordBatch, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between labels that connects all similar texts sharing a band."""
    labels = cell["label"].to_numpy().copy()
    band = cell["band"][0].as_py()
    bands = cell["bands"].flatten().to_numpy().reshape(cell.num_rows, -1)
    weights, offsets = unpack_binary(cell["weights"], np.float32)
    vocabulary, shingle_ids = np.unique(
        unpack_binary(cell["shingles"], np.uint64)[0], return_inverse=True
    )
    shared_weights = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
    total_weights = shared_weights + cell["private_weight"].to_numpy()
    sizes = np.diff(offsets)
    dense_weights = np.zeros(len(vocabulary), np.float32)

    for row in range(cell.num_rows - 1):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        min_overlap = (
            threshold
            / (1 + threshold)
            * (total_weights[row] + total_weights[candidates])
        )
        band_matches = bands[candidates] == bands[row]
        # When comparing tiles, verify a pair only in its first matching band.
        should_verify = (
            band_matches.any(axis=1)
            if band == _ANY_BAND
            else band_matches.argmax(axis=1) == band
        )
        should_verify &= (
            np.minimum(shared_weights[row], shared_weights[candidates]) >= min_overlap
        )
        candidates = candidates[should_verify]
        min_overlap = min_overlap[should_verify]
        if not len(candidates):
            continue

        row_slice = slice(offsets[row], offsets[row + 1])
        candidate_indices = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[shingle_ids[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense_weights[shingle_ids[candidate_indices]], weights[candidate_indices]
        )
        dense_weights[shingle_ids[row_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        matched_labels = np.unique(labels[candidates[overlap >= min_overlap]])
        yield from ((labels[row], label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[row]
