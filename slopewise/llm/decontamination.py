"""Detect benchmark passages in documents with a prefix-filtered set join, using only DataFrame operations.

Each window of consecutive benchmark words is a set of shingles. A document span that contains t of its n shingles
must contain at least one of any n - t + 1 of them, so only the n - t + 1 rarest in the corpus are joined to the
documents. Each match determines a candidate position for the window. Length and position filters prune out-of-bounds
candidates, and exact containment is then computed on the words themselves.

Thousands of items may start with the same instructions. Each window therefore stores only a fingerprint of its item
set, and the set is expanded once per matching document, regardless of how many of its windows match.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)

from slopewise.functions.columns import with_optimizer_barrier
from slopewise.llm.corpus import Corpus, document_text
from slopewise.llm.spans import merge_spans
from slopewise.operators.lookup import join_lookup
from slopewise.storage.folders import checkpoint

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_BYTES_PER_VALUE = 24


@dataclass(frozen=True)
class Contamination:
    """Occurrences of benchmark windows in a corpus."""

    corpus: Corpus
    occurrences: DataFrame
    """Document ``key``, zero-based ``start`` and ``end`` word offsets, and the matched window's ``item_set``."""
    windows: DataFrame
    """Each distinct ``window``, with the fingerprint (``item_set``) and count (``n_items``) of items containing it."""
    owners: DataFrame
    """One row per ``window`` and benchmark ``item`` containing it."""

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, matched ``spans``, matched word count ``n_hit`` and ``items`` per input row."""
        item_sets = join_lookup(
            self.owners, self.windows, ["window"], "inner", row_count="n_items"
        ).select("item_set", "item")
        items = join_lookup(
            self.occurrences.select("key", "item_set").distinct(),
            item_sets.distinct(),
            ["item_set"],
            "inner",
        )
        items = items.groupBy("key").agg(sort_array(collect_set("item")).alias("items"))
        matches = merge_spans(self.occurrences).join(items, "key")
        return self.corpus.report(
            matches,
            size(split_normalized_words(col("text"))).cast("bigint").alias("n_words"),
        ).select(
            "doc_id",
            "n_words",
            coalesce("spans", array()).alias("spans"),
            zeroifnull("covered").alias("n_hit"),
            coalesce("items", array()).alias("items"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the input rows that contain no benchmark window."""
        return self.corpus.without(self.occurrences.select("key").distinct())


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shingle_size: int = 3,
    min_containment: float = 1.0,
    max_block_bytes: int = 128 << 20,
) -> Contamination:
    """Find every occurrence of `window_size` consecutive words from a benchmark item (``item_id``, ``text``).

    A shorter item forms a single window, and an item with no words has none. A window matches when the fraction of its
    shingles at their expected positions is at least `min_containment`, so 1.0 requires an exact match. Item ids are
    reported as distinct strings. Items with a null id produce matches but are not listed. Null text has no words, and
    long text is never truncated. Documents with null or duplicate ids each get a result, and extra columns are passed
    through. An empty corpus produces an empty result, and an empty benchmark matches nothing.

    The corpus is never shuffled. The benchmark is sized and broadcast in blocks of about `max_block_bytes`. Each block
    requires two corpus scans: one to count shingle frequencies and one to join.
    """
    if not (0 < min_containment <= 1 and 0 < shingle_size <= window_size):
        raise ValueError(
            "min_containment must be above 0 and at most 1, and a shingle must fit into a window"
        )
    corpus = Corpus(documents)
    window_items = _window_item_pairs(benchmark, window_size)
    windows = checkpoint(_build_windows(window_items, shingle_size, min_containment))
    row_bytes = octet_length(concat_ws("", "window")) + _BYTES_PER_VALUE * (
        size("window") + 1
    )
    total_bytes, widths = windows.agg(
        F.sum(row_bytes * col("prefix_length")), collect_set("width")
    ).first()

    shingles = _document_shingles(corpus, sorted(widths) or [shingle_size])
    n_blocks = max(math.ceil((total_bytes or 0) / max_block_bytes), 1)
    block_occurrences = [
        checkpoint(
            _find_occurrences(
                shingles,
                windows.where(pmod(xxhash64("window"), lit(n_blocks)) == block),
            )
        )
        for block in range(n_blocks)
    ]
    occurrences = reduce(DataFrame.union, block_occurrences)
    return Contamination(
        corpus,
        occurrences,
        windows.select("window", "item_set", "n_items"),
        window_items,
    )


def split_normalized_words(text: Column) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing ASCII letters."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _window_item_pairs(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct (``window``, ``item``) pairs in the benchmark."""
    items = benchmark.select(
        col("item_id").cast("string"),
        with_optimizer_barrier(split_normalized_words(document_text()).alias("words")),
    )
    starts = explode(
        sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    )
    windows = items.where("size(words) > 0").withColumn("first", starts)
    return (
        windows.select(F.slice("words", col("first"), window_size), "item_id")
        .toDF("window", "item")
        .distinct()
    )


def _build_windows(
    window_items: DataFrame, shingle_size: int, min_containment: float
) -> DataFrame:
    """Return each distinct ``window`` with its ``item_set``, ``shingles``, shingle ``width`` and minimum match count."""
    item_set = bit_xor(xxhash64("item")).alias("item_set")
    windows = window_items.groupBy("window").agg(item_set, count("*").alias("n_items"))
    width = least(size("window"), lit(shingle_size))
    n_shingles = size("window") - width + 1
    min_matches = greatest(ceil(n_shingles * min_containment - 1e-9), lit(1))
    shingles = transform(
        sequence(lit(0), n_shingles - 1),
        lambda start: _shingle_hash("window", start, shingle_size),
    )
    return windows.withColumns(
        dict(
            shingles=shingles,
            width=width,
            n_shingles=n_shingles,
            needed=min_matches,
            prefix_length=n_shingles - min_matches + 1,
        )
    )


def _document_shingles(corpus: Corpus, widths: list[int]) -> DataFrame:
    """Return ``key``, ``words`` and each ``shingle`` hash with its position (``place``). The rows are never materialized."""
    positions = corpus.texts.select(
        "key", split_normalized_words(col("text")).alias("words")
    )
    positions = positions.select("*", posexplode_outer("words").alias("place", "word"))
    hashes = [_shingle_hash("words", col("place"), width) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else explode_outer(array(*hashes))
    return positions.select("key", "words", "place", shingle.alias("shingle"))


def _find_occurrences(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    start = col("place") - col("offset")
    length = size("window")
    n_words = size("words")
    long_enough = n_words >= length
    in_bounds = (start >= 0) & (start + length <= n_words)
    candidates = shingles.join(
        broadcast(_select_prefix_shingles(shingles, windows)), "shingle"
    ).where(long_enough & in_bounds)
    # The barrier limits the filter below to the span and prevents pushdown to where it would copy the full word array.
    span = with_optimizer_barrier(
        start.alias("start"), F.slice("words", start + 1, length).alias("stretch")
    )
    candidates = candidates.select(
        "key", "window", "item_set", "width", "n_shingles", "needed", span
    )

    def shingle_matches(position: Column) -> Column:
        return F.slice("stretch", position, col("width")) == F.slice(
            "window", position, col("width")
        )

    n_matches = size(F.filter(sequence(lit(1), col("n_shingles")), shingle_matches))
    verified = candidates.where(n_matches >= col("needed"))
    return verified.select(
        "key", "start", (col("start") + length).alias("end"), "item_set"
    )


def _select_prefix_shingles(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's rarest shingles with their ``offset``, then drop those absent from the corpus."""
    window_shingles = windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    ).drop("shingles")
    shingle_keys = broadcast(window_shingles.select("shingle").distinct())
    counts = checkpoint(
        shingles.join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .agg(count("*").alias("uses"))
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("uses"), "shingle", "offset"
    )
    ranked = window_shingles.join(broadcast(counts), "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.where("rank <= prefix_length AND uses > 0")


def _shingle_hash(words_column: str, start: Column, width: int) -> Column:
    """Hash `width` words from `start`. Out-of-range positions are skipped, so a short window hashes as a narrower shingle."""
    return xxhash64(*(get(words_column, start + offset) for offset in range(width)))
