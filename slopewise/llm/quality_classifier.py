"""A multiple-instance quality classifier that treats each document as a bag of passages.

Each passage is encoded, the encodings are pooled with gated attention, and the weighted sum is scored. Training needs
only document-level labels, and one low-quality passage can determine a long text's score instead of being averaged out.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from slopewise.llm.attention import GatedAttention, TrainingConfig
from slopewise.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack_binary,
    rebatch_by_text_size,
    unpack_binary,
)
from slopewise.llm.corpus import Corpus, document_id, document_text
from slopewise.llm.words import SHAPES, Words
from slopewise.sources.literals import literal_table
from slopewise.storage.folders import Folder

_WORD_BUCKETS = 128
_NUM_STYLE_FEATURES = len(SHAPES) + 5
_NUM_FEATURES = _NUM_STYLE_FEATURES + _WORD_BUCKETS
_MODEL_SCHEMA = (
    "passage_words int, name string, shape array<int>, weights array<double>"
)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network and the passage length used to train it."""

    network: GatedAttention
    passage_words: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row in a single scan, without a shuffle. The score depends only on the text.

        Returns ``doc_id``, ``score`` (0 to 1), ``n_passages``, and the zero-based index and weight of the passage with
        the highest attention, as ``top_passage`` and ``top_attention``. Ties resolve to the first passage. Null texts
        and texts without words count as one empty passage, and long texts are not truncated. Rows are scored
        independently, even with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
        """

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                features, bag_sizes = extract_passage_features(
                    batch["text"], self.passage_words
                )
                scores, attention = self.network.predict(features, bag_sizes)
                starts = lengths_to_offsets(bag_sizes)[:-1]
                top_indices = np.lexsort((-attention, np.repeat(starts, bag_sizes)))[
                    starts
                ]
                columns = [
                    batch["doc_id"],
                    scores,
                    bag_sizes,
                    top_indices - starts,
                    attention[top_indices],
                ]
                yield pa.record_batch(
                    columns,
                    ["doc_id", "score", "n_passages", "top_passage", "top_attention"],
                )

        schema = "doc_id bigint, score double, n_passages bigint, top_passage bigint, top_attention double"
        return documents.select(document_id(), document_text()).mapInArrow(
            score_batches, schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new folder."""
        rows = [
            (self.passage_words, name, weights.shape, weights.ravel().tolist())
            for name, weights in self.network._asdict().items()
        ]
        Folder(spark, path).publish(literal_table(spark, rows, _MODEL_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved classifier from a folder."""
        rows = Folder(spark, path).read(_MODEL_SCHEMA).collect()
        network = GatedAttention(
            **{row.name: np.reshape(row.weights, row.shape) for row in rows}
        )
        return cls(network, rows[0].passage_words)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    passage_words: int = 48,
    max_sample_documents: int = 4000,
    max_sample_bytes: int = 16 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train a classifier on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in `labels`.

    The network is fitted on a reproducible random sample of full texts, limited to `max_sample_documents` texts and
    `max_sample_bytes` in total. Null labels and ids are ignored, multiple labels for the same id are averaged, and
    duplicate rows count once. If no document has a label, every score is 0.5.
    """
    corpus = Corpus(documents)
    mean_labels = (
        labels.groupBy(document_id())
        .agg(avg(col("label").cast("double")).alias("label"))
        .dropna()
    )
    sizes = corpus.rows.select("key", "doc_id", octet_length("text").alias("bytes"))
    labelled = sizes.distinct().join(mean_labels, "doc_id")
    candidates = labelled.orderBy(xxhash64("key", lit(training.seed)), "key").take(
        max_sample_documents
    )
    sample, remaining_bytes = [], max_sample_bytes
    for row in candidates:
        if row.bytes <= remaining_bytes:
            sample.append((row.key, row.label))
            remaining_bytes -= row.bytes

    def build_feature_bags(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features, bag_sizes = extract_passage_features(batch["text"], passage_words)
            packed = pack_binary(
                features.ravel(), lengths_to_offsets(bag_sizes) * _NUM_FEATURES
            )
            yield batch.select(["key", "label"]).append_column("bag", packed)

    sample_df = broadcast(
        literal_table(documents.sparkSession, sample, "key bigint, label double")
    )
    bags = corpus.texts.join(sample_df, "key").mapInArrow(
        build_feature_bags, "key bigint, label double, bag binary"
    )
    bags = bags.toArrow().sort_by("key")
    values, offsets = unpack_binary(bags["bag"].combine_chunks(), np.float32)
    instances = values.reshape(-1, _NUM_FEATURES)
    sizes = np.diff(offsets) // _NUM_FEATURES
    return QualityClassifier(
        GatedAttention.fit(instances, sizes, bags["label"].to_numpy(), training),
        passage_words,
    )


def extract_passage_features(
    texts: pa.StringArray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split into the fewest evenly sized passages of at most `passage_words` words. The features are
    word-level style features averaged over the passage, and the fraction of its words in each of a fixed number of
    hash buckets.
    """
    words = Words.of(texts)
    bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
    positions = (
        np.arange(len(words.ids)) - lengths_to_offsets(words.counts)[words.owners]
    )
    passage_ids = (
        lengths_to_offsets(bag_sizes)[words.owners]
        + positions * bag_sizes[words.owners] // words.counts[words.owners]
    )
    n_passages = int(bag_sizes.sum())

    style_features = [
        *(words.has_shape(shape) for shape in SHAPES),
        words.each(pc.match_substring_regex(words.vocabulary, r"\d")),
        words.each(pc.ends_with(words.vocabulary, ".")),
        np.minimum(words.lengths(), 20) / 10,
        words.stutters(),
        words.in_repeated_phrase(3),
    ]
    features = np.empty((n_passages, _NUM_FEATURES), np.float32)
    features[:, :_NUM_STYLE_FEATURES] = np.column_stack(
        [np.bincount(passage_ids, feature, n_passages) for feature in style_features]
    )
    flat_indices = passage_ids * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    features[:, _NUM_STYLE_FEATURES:] = np.bincount(
        flat_indices, minlength=n_passages * _WORD_BUCKETS
    ).reshape(n_passages, -1)
    features /= np.maximum(np.bincount(passage_ids, minlength=n_passages), 1)[:, None]
    return features, bag_sizes
