"""Jobs that run each corpus operator on the tables in a data directory and report per-document metrics and digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from slopewise.llm.decontamination import find_contamination
from slopewise.llm.license_scan import scan_licenses
from slopewise.llm.mixing import Mix, cyclic_weights, mix_sources
from slopewise.llm.near_duplicates import find_near_duplicates
from slopewise.llm.quality_classifier import train_quality_classifier
from slopewise.llm.quality_rules import evaluate_quality
from slopewise.llm.repeated_spans import remove_repeated_spans
from slopewise.llm.secret_scan import BASE_RULES, scan_secrets
from slopewise.llm.sharding import document_bytes, write_shards
from slopewise.llm.token_store import TokenStore, write_tokens
from slopewise.operators.lookup import join_lookup
from slopewise.sources.tables import read_raw_table
from slopewise.storage.folders import output_folder

FOLDS = 5
MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_COPIES = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an attention classifier trained on the quality labels, using a 20% holdout."""
    documents = _read_documents(spark, data_dir)
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))
    labels = read_raw_table(spark, data_dir, "labels").where(~is_held_out)
    classifier = train_quality_classifier(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )
    return classifier.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
        "top_attention",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality signals and a keep/drop decision per document, using rule votes weighted without labels."""
    report = evaluate_quality(_read_documents(spark, data_dir)).report()
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return report.select("doc_id", *signal_cols, "base_failed", "kept", "posterior")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write random-access token files and return each document's offset, token count and checksum."""
    return token_checksums(
        tokenize(_read_documents(spark, data_dir), output_dir, tokenizer_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with round-robin weights of 5, 2 and 1, and report how many words each document contributes."""
    report = mix_with_cyclic_weights(_read_documents(spark, data_dir)).report()
    sampled_words = col("size") * col("copies")
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-bounded hash shards and return each document's shard assignment."""
    shards = write_shards(
        _read_documents(spark, data_dir),
        output_folder(spark, output_dir, "shards").path,
    )
    assignments = shards.documents().select(
        "doc_id", document_bytes().alias("n_bytes"), "shard"
    )
    directory = shards.directory.withColumnsRenamed(
        {"n_bytes": "shard_bytes", "n_documents": "shard_documents"}
    )
    return join_lookup(assignments, directory, ["shard"], row_count="shard_documents")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates, and mark one per cluster as kept."""
    return find_near_duplicates(_read_documents(spark, data_dir)).report()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and tokens in every document and report their spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licenses and license notices in every document, and the strictest category among them."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "category",
        "is_license",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in every document that are covered by a word 10-gram from a benchmark item."""
    benchmark = read_raw_table(spark, data_dir, "benchmark")
    report = find_contamination(_read_documents(spark, data_dir), benchmark).report()
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus and summarize each remaining text."""
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


JOBS = (
    quality_scores,
    quality_verdicts,
    token_files,
    source_mix,
    document_shards,
    near_duplicate_classes,
    secret_findings,
    license_findings,
    benchmark_overlap,
    repeat_removal,
)


def mix_with_cyclic_weights(documents: DataFrame) -> Mix:
    """Build a mix of `MIX_RATIO` times the corpus size, assigning `SOURCE_WEIGHTS` to the sources round-robin."""
    return mix_sources(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), MIX_RATIO, MAX_COPIES
    )


def tokenize(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> TokenStore:
    """Write token files with `TOKENIZER_FILE`, whose folder defaults to the environment variable ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = output_folder(documents.sparkSession, output_dir, "tokens")
    return write_tokens(documents, folder.path, tokenizer_file, END_ID)


def token_checksums(store: TokenStore) -> DataFrame:
    """Read the token files and return ``doc_id``, ``start``, ``n_tokens`` and checksum ``ids_crc32`` per document."""
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents")
