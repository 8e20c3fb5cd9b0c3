"""Secret scanning with a trigram inverted index, using only DataFrame operations.

Each rule's regex is converted to a Boolean trigram query. Intersections and unions of the trigrams' posting lists
produce the candidate documents, and the regex runs only on those. A rule with no required trigrams runs on every
document.

To avoid shuffling the texts, the candidates are hashed into a bounded-size table and broadcast. Hash collisions can
cause false positives, so each flagged document is checked for the rule's trigrams before the regex runs.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    contains,
    explode_outer,
    expr,
    get,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from slopewise.llm.corpus import Corpus
from slopewise.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)
from slopewise.storage.folders import checkpoint

# Maximum number of candidate rows to broadcast, regardless of corpus size. Uses 0.5 MB per rule.
CANDIDATE_SLOTS = 2**16


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Spark regex that must never match an empty string.

    Matches are leftmost and non-overlapping. A match is dropped if its `value_group` is shorter than `min_length`.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0123456789abcdef]{24,}"),
)
# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, a possibly empty array of (``kind``, ``start``, ``end``) structs.

    Each span covers a full match, in zero-based code points with an exclusive end. Spans are sorted by start, then by
    rule, and spans from different rules may overlap. Null texts have no secrets, and long texts are not truncated. Rows
    with null or duplicate ids each get a result, other columns are ignored, and empty input returns no rows.

    `index` is a precomputed `trigram_index` of the same documents. If omitted, only the required postings are built.
    """
    corpus = Corpus(documents)
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    texts = corpus.texts.withColumn("block", _block_id())
    is_flagged = {
        rule_id: zeroifnull(f"rule_{rule_id}").bitwiseAND(_bit_mask()) != 0
        for rule_id in queries
    }
    if queries:
        candidates = _find_candidates(
            _build_postings(corpus) if index is None else index, queries
        )
        texts = texts.join(
            broadcast(checkpoint(_merge_bitmaps_by_slot(candidates))),
            _slot_id() == col("slot"),
            "left",
        )
        texts = texts.withColumn(
            "lowered", when(reduce(operator.or_, is_flagged.values()), lower("text"))
        )

    def is_candidate(rule_id: int) -> Column:
        return (
            is_flagged[rule_id] & _matches_query(queries[rule_id], "lowered")
            if rule_id in queries
            else lit(True)
        )

    rule_matches = [
        when(is_candidate(rule_id), _match_lengths(rule))
        for rule_id, rule in enumerate(rules)
    ]
    by_rule = texts.select(
        "key", posexplode_outer(array(*rule_matches)).alias("rule", "matches")
    )
    matches = by_rule.select(
        "key", "rule", posexplode("matches").alias("place", "match")
    ).select("*", "match.*")

    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "rule").orderBy("place")
    )
    kind = get(lit([rule.kind for rule in rules]), col("rule"))
    spans = matches.repartition("key").withColumn("end", end).where("counts")
    sorted_spans = sort_array(
        collect_list(
            struct(
                (col("end") - col("length")).alias("start"),
                "rule",
                "end",
                kind.alias("kind"),
            )
        )
    )
    secrets = transform(
        sorted_spans,
        lambda span: struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
    )
    report_df = corpus.report(spans.groupBy("key").agg(secrets.alias("secrets")))
    return report_df.withColumn("secrets", coalesce("secrets", array()))


def trigram_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index of byte trigrams in the lowercased texts, which can be stored and reused across scans.

    Each row holds a ``trigram``, a ``block`` of 64 consecutive keys, and a ``bitmap`` of the documents containing it.
    """
    return _build_postings(Corpus(documents))


def _build_postings(corpus: Corpus) -> DataFrame:
    # Cast to binary because bytes, unlike characters, can be indexed in constant time.
    texts = corpus.texts.select("key", lower("text").cast("binary").alias("bytes"))
    last_position = greatest(length("bytes") - 2, lit(1))
    positions = texts.withColumn(
        "place", explode_outer(sequence(lit(1), last_position))
    )
    trigrams = positions.select(
        "key", substring("bytes", col("place"), 3).alias("trigram")
    )
    return trigrams.groupBy("trigram", _block_id().alias("block")).agg(
        bit_or(_bit_mask()).alias("bitmap")
    )


def _find_candidates(postings: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return the blocks that contain candidates, with one bitmap of matching documents per query."""
    trigram = col("trigram").cast("string")
    query_postings = postings.where(
        trigram.isin(sorted(set().union(*map(trigrams_in, queries.values()))))
    )
    by_trigram = map_from_entries(collect_list(struct(trigram, "bitmap")))
    blocks = query_postings.groupBy("block").agg(by_trigram.alias("bitmaps"))

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, str):
            return zeroifnull(try_element_at("bitmaps", lit(query)))
        if isinstance(query, AllOf):
            return reduce(
                lambda a, b: a.bitwiseAND(b), map(evaluate_query, query.terms)
            )
        return reduce(lambda a, b: a.bitwiseOR(b), map(evaluate_query, query.terms))

    bitmaps = blocks.select(
        "block",
        *(
            evaluate_query(query).alias(f"rule_{rule_id}")
            for rule_id, query in queries.items()
        ),
    )
    return bitmaps.where(" OR ".join(f"rule_{rule_id} <> 0" for rule_id in queries))


def _merge_bitmaps_by_slot(candidates: DataFrame) -> DataFrame:
    """Combine the bitmaps of blocks that hash to the same slot using bitwise OR."""
    bitmaps = [bit_or(name).alias(name) for name in candidates.drop("block").columns]
    return candidates.groupBy(_slot_id().alias("slot")).agg(*bitmaps)


def _matches_query(query: Query, text: str) -> Column:
    """Return whether a lowercased text column satisfies a trigram query."""
    if isinstance(query, str):
        return contains(text, lit(query))
    combine = operator.and_ if isinstance(query, AllOf) else operator.or_
    return reduce(combine, (_matches_query(term, text) for term in query.terms))


def _match_lengths(rule: SecretRule) -> Column:
    """Return an array with one struct per regex match, or null if there are no matches.

    Each struct holds the ``gap`` since the previous match, the match ``length``, and a ``counts`` flag that is true
    when the captured value meets the rule's `min_length`.
    """
    pattern = lit(rule.pattern)
    values = regexp_extract_all("text", pattern, rule.value_group)
    lengths = arrays_zip(
        transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
        transform(
            regexp_extract_all("text", pattern, 0), lambda match: length(match)
        ).alias("length"),
        transform(values, lambda value: length(value) >= rule.min_length).alias(
            "counts"
        ),
    )
    return when(regexp_like("text", pattern), lengths)


def _block_id() -> Column:
    return shiftright("key", 6)


def _slot_id() -> Column:
    return pmod(xxhash64("block"), lit(CANDIDATE_SLOTS))


def _bit_mask() -> Column:
    return expr("shiftleft(1L, int(key & 63))")
