"""Synthetic test documents: pseudo-word prose, deliberately corrupted prose and edge-case rows."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is", "it", "on", "was", "for")
SYLLABLES = (
    "ba",
    "ré",
    "lo",
    "min",
    "tur",
    "ka",
    "sel",
    "ño",
    "vi",
    "dra",
    "pen",
    "us",
    "gö",
    "fa",
)
# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "copies",
    "size",
    "hash",
    "uses",
    "start",
    "label",
    "score",
    "listed",
    "a.b",
    "c d",
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate lines of synthetic sentences unique to the seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(seed: int, n_words: int = 120) -> str:
    """Generate prose corrupted in one of four ways, selected by the seed."""
    words = prose(seed, n_words).split()
    return [
        " ".join(f"{word}***" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[: n_words // 20] for _ in range(20)),
    ][seed % 4]


def replace_words(text: str, seed: int, n_replacements: int = 1) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, prose(1), "a"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\n\r\v\f", "b"),
    (5, "one", "b"),
    (6, prose(6, 60_000), "b"),
    (7, prose(7), "é"),
    (7, prose(7), "é"),
    (8, prose(8), "a"),
    (8, prose(9), "a"),
    (None, prose(10), None),
    (None, prose(11), "a"),
    (None, None, None),
    (-12, "İ ẞ 😀\u00a0x \x00 é\u2028" * 30, "😀"),
    (2**63 - 1, prose(1), "a"),
    (-(2**63), "x" * 3000, "\uffff"),
]


def documents(
    spark: SparkSession, rows: Sequence[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source``, plus the `CLASHING_NAMES` columns if ``clashing``."""
    types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(types.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CLASHING_NAMES
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents in ``data_dir`` as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
