"""Test the indexed secret scan against a full scan with Python regular expressions."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopewise.llm import secret_scan
from slopewise.llm.jobs import secret_findings
from slopewise.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    scan_secrets,
    trigram_index,
)
from slopewise.llm.trigram_query import MATCH_ALL, AllOf, Query, trigram_query
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_numbered_documents,
    prose,
    read_document_rows,
)
from tests.support import get_physical_plan

REFERENCE_BASE_RULES = (
    BASE_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]+", min_length=24),
)
# All of these credentials are fake test data.
LEAKS = [
    "PassWord = 'hunter22' and API_KEY:\"abc/def+1\" apikey=short",
    "token=token: swallowed, 😀é secret=😀 secret=" + "0a" * 15,
    "AKIA" + "B" * 15 + " AKIA" + "C" * 16 + " akia" + "D" * 16,
    "f" * 23 + "-" + "f" * 24,
    "pa\u017fsword=notfolded to\u212aen=notfolded",
    "-----BEGIN RSA PRIVATE KEY----- ghp_"
    + "x" * 36
    + " xoxb-"
    + "1" * 10
    + " AIza"
    + "z" * 35,
    "sk_live_"
    + "q" * 16
    + " https://name:made-up@example.org eyJ"
    + "a" * 8
    + ".eyJ"
    + "b" * 8
    + "."
    + "c" * 8,
    prose(0, 5000) + " passwd=123456 " * 3000,
]


def plain_spans(
    text: str | None, rules=REFERENCE_BASE_RULES + FORMAT_RULES
) -> list[tuple]:
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(findings_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.secrets))) for row in findings_df.collect()
    )


def holds(query: Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


def test_sample_findings_match_full_scan(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        base_spans = plain_spans(text, REFERENCE_BASE_RULES)
        counts = [
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        ]
        base_list, full_list = (
            ",".join(":".join(map(str, span)) for span in spans)
            for spans in (base_spans, plain_spans(text))
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(base_list.encode()).hexdigest(),
            full_list,
        )

    findings_df = secret_findings(spark, sample_dir)
    assert sort_rows(findings_df) == sort_rows(
        build_expected_row(*row[:2]) for row in read_document_rows(sample_dir)
    )


def test_handles_edge_case_rows_and_all_secret_types(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text, "a") for doc_id in (None, 70, 70) for text in LEAKS),
    ]
    findings_df = scan_secrets(documents(spark, rows, clashing=True))
    assert collect_secret_spans(findings_df) == sort_rows(
        (doc_id, plain_spans(text)) for doc_id, text, _ in rows
    )
    assert len({span[0] for text in LEAKS for span in plain_spans(text)}) == len(
        BASE_RULES + FORMAT_RULES
    )


def test_stored_index_selects_candidate_documents(spark, tmp_path):
    df = create_numbered_documents(spark, LEAKS)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(trigram_index(df)))
    trigram_index(df).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert collect_secret_spans(scan_secrets(df, index=index_df)) == sort_rows(
        enumerate(map(plain_spans, LEAKS))
    )
    empty_index_findings = collect_secret_spans(
        scan_secrets(df, index=index_df.limit(0))
    )
    assert {span[0] for _, spans in empty_index_findings for span in spans} == {"hex"}


def test_text_columns_are_not_shuffled(spark):
    plan = get_physical_plan(scan_secrets(create_numbered_documents(spark, LEAKS)))
    shuffle_inputs = re.findall(r"\bExchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(text|lowered)#", node) for node in shuffle_inputs
    )


def test_scans_all_candidates_when_slot_limit_is_exceeded(spark, monkeypatch):
    checkpoint = secret_scan.checkpoint
    broadcast_dfs = []
    monkeypatch.setattr(
        secret_scan,
        "checkpoint",
        lambda df: broadcast_dfs.append(checkpoint(df)) or broadcast_dfs[-1],
    )
    monkeypatch.setattr(secret_scan, "CANDIDATE_SLOTS", 2)
    texts = [*LEAKS[:-1], prose(1), "", None, "tok ken"]
    rows = [
        (doc_id, texts[doc_id % len(texts)], "a") for doc_id in range(-3200, 3200, 32)
    ]
    rows += [(doc_id, text, "a") for doc_id in (None, 5, 5) for text in texts]
    findings_df = scan_secrets(documents(spark, rows))
    assert collect_secret_spans(findings_df) == sort_rows(
        (doc_id, plain_spans(text)) for doc_id, text, _ in rows
    )
    assert [df.count() for df in broadcast_dfs] == [2]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24}", "ab", "(abc)*", "abc|.", r"\p{L}abc", "abc[a&&[^b]]", "(?x)a b c"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_query_requires_trigrams_spanning_alternations():
    query = trigram_query(r"(?i)Api_?(key|id)=\w+")
    assert [
        holds(query, text) for text in ("APIKEY=", "api_id=", "api key=", "api_key")
    ] == [True, True, False, False]


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "cab", "[ab]", "[^a]", ".", "é", r"\b", "(?!c)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "(?:{}|{})", "({})?{}", "({})+{}", "({}){{2,3}}{}", "{}({})*"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from([*"abBcé ", "ab", "abc", "cab"]), max_size=14).map(
        "".join
    ),
)
def test_query_has_no_false_negatives(pattern, text):
    for match in re.finditer(pattern, text):
        assert holds(trigram_query(pattern), match[0])


def test_empty_input_returns_no_findings(no_documents):
    assert (
        scan_secrets(no_documents).count()
        == scan_secrets(no_documents, BASE_RULES[2:]).count()
        == 0
    )
