"""Detect licenses by hashing normalized text, using only DataFrame operations.

Normalization lowercases the text, unifies spelling variants, and strips whitespace, punctuation, list numbers,
copyright lines and the holder's name. The digest of the result is looked up in a catalog of known licenses. Matches
therefore require the exact wording: a license with a changed or added clause is not mistaken for the original.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    lit,
    lower,
    max_by,
    nullifzero,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from slopewise.functions.columns import with_optimizer_barrier
from slopewise.llm.corpus import Corpus
from slopewise.llm.license_texts import CATEGORIES, LONG_LICENSES, known_texts
from slopewise.operators.lookup import join_lookup
from slopewise.sources.literals import literal_table

# Both patterns are applied to lowercase text and may be preceded by comment markers.
_COPYRIGHT_LINE = r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|\(c\)[ \t]*\d{4}|©).*"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)][ \t]"
_LINE_NOISE = rf"(?m)^[ \t#*/;%!<(-]{{0,16}}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
_IGNORED_CHARACTERS = string.punctuation + " \t\r\f\v\u00a0\ufeff“”„‘’«»‐‑–—•·…"
# Spelling variants mapped to their canonical form, in lowercase and without spaces or punctuation.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}
# Patterns that locate the copyright holder's name in the BSD, ISC and MIT texts by the surrounding words.
_COPYRIGHT_HOLDER_PATTERNS = {
    r"neitherthenames?of.{1,80}?northenamesof(?:its|their|any|other|the)?contributors": "neitherthenameofcontributors",
    r"softwareisprovidedby.{1,80}?asisandany": "softwareisprovidedasisandany",
    r"innoeventshall.{1,80}?beliablefor": "innoeventshallbeliablefor",
}
_DISCLAIMER = "beliablefor"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog (``license``, ``category``, ``digest``). Union with `license_digests` to extend."""
    digests = license_digests(
        literal_table(
            spark, known_texts(), "license string, category string, text string"
        )
    )
    return digests.union(
        literal_table(
            spark, LONG_LICENSES, "license string, category string, digest string"
        )
    )


def license_digests(texts: DataFrame) -> DataFrame:
    """Build a catalog from ``license``, ``category`` and ``text``. Drop texts that normalize to null or empty."""
    normalized_text = with_optimizer_barrier(
        _remove_line_breaks(canonical_lines(col("text"))).alias("wording")
    )
    nonempty_texts = texts.select("license", "category", normalized_text).where(
        "wording <> ''"
    )
    return nonempty_texts.select(
        "license", "category", _digest(col("wording")).alias("digest")
    )


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` found, their strictest ``category`` and ``is_license`` for each row.

    If the entire text matches, only that match is reported and ``is_license`` is true. Otherwise each full paragraph
    and line is matched, which detects embedded notices. Unmatched, null and empty texts get an empty list and a null
    category. Long texts are not truncated. Rows with a null or duplicate id each get their own result, other columns
    are ignored, and empty input returns an empty result.

    `catalog` defaults to `known_licenses` and may have a ``text`` column instead of ``digest``. Entries with a null
    license or no text after normalization are ignored, a text listed under several licenses matches all of them, and a
    category that is not in `CATEGORIES` is treated as the strictest.
    """
    corpus = Corpus(documents)
    catalog = known_licenses(documents.sparkSession) if catalog is None else catalog
    strictness = coalesce(
        nullifzero(array_position(lit(list(CATEGORIES)), col("category"))), lit(99)
    )
    digests = (
        (license_digests(catalog) if "text" in catalog.columns else catalog)
        .where("license IS NOT NULL")
        .groupBy("digest")
        .agg(
            collect_set("license").alias("licenses"),
            F.max(struct(strictness, "category")).alias("strictest"),
        )
    )

    lines = col("lines")
    paragraphs = when(contains(lines, lit("\n\n")), split(lines, "\n\n+")).otherwise(
        array()
    )
    texts = corpus.texts.select(
        "key", with_optimizer_barrier(canonical_lines(col("text")).alias("lines"))
    )
    parts = texts.select(
        "key", posexplode_outer(concat(array(lines), paragraphs, split(lines, "\n")))
    )
    parts = parts.select(
        "key",
        (col("pos") == 0).alias("entire"),
        _remove_line_breaks(col("col")).alias("wording"),
    )
    hashed_parts = parts.select(
        "key", "entire", _digest(col("wording")).alias("digest")
    )

    matches = join_lookup(hashed_parts, digests, ["digest"], "inner").withColumn(
        "license", explode("licenses")
    )
    matches_by_scope = matches.groupBy("key", col("entire").alias("is_license")).agg(
        sort_array(collect_set("license")).alias("licenses"),
        F.max("strictest")["category"].alias("category"),
    )
    best_match = max_by(struct("licenses", "category", "is_license"), "is_license")
    result = (
        matches_by_scope.groupBy("key")
        .agg(best_match.alias("found"))
        .select("key", "found.*")
    )
    return (
        corpus.report(result)
        .withColumn("licenses", coalesce("licenses", array()))
        .fillna({"is_license": False})
    )


def canonical_lines(text: Column) -> Column:
    """Normalize text to its canonical form, preserving line breaks."""
    text = replace(regexp_replace(lower(text), _LINE_NOISE, ""), lit(" & "), lit("and"))
    text = translate(text, _IGNORED_CHARACTERS, "")
    for variant, canonical in _EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(text: Column) -> Column:
    """Return the SHA-256 hex digest. Only texts with a disclaimer can name a holder, so others skip those regexes."""
    anonymized = text
    for pattern, replacement in _COPYRIGHT_HOLDER_PATTERNS.items():
        anonymized = regexp_replace(anonymized, pattern, replacement)
    return sha2(when(contains(text, lit(_DISCLAIMER)), anonymized).otherwise(text), 256)
