"""Extraction of the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

A query is a trigram, or an `AllOf` or `AnyOf` of queries. Trigrams are lowercase ASCII, like the index. Unsupported
parts of a pattern add no constraints, so a query may produce false positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as codes
from re import _parser

_MAX_EXACT_STRINGS = 32
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
# Syntax that Python parses but Spark's regex engine interprets differently: character class intersection and nesting,
# \v, octal escapes, and the flags for comments and Unicode case.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0-7]|\(\?[a-z]*[xu]")


@dataclass(frozen=True)
class AllOf:
    """A query that matches if all of its terms match."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A query that matches if any of its terms matches."""

    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or `MATCH_ALL` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            return _query_for_sequence(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _query_for_sequence(nodes: Sequence[tuple]) -> Query:
    """Build a query, taking the cross product of adjacent nodes' small string sets to capture trigrams across nodes."""
    terms, prefixes = [], {""}
    for node in nodes:
        strings = _exact_strings(*node)
        if extended := _joined(prefixes, strings):
            prefixes = extended
        else:
            terms += [
                _query_for_strings(prefixes),
                MATCH_ALL if strings else _query_for_node(*node),
            ]
            prefixes = strings or {""}
    return _all_of([*terms, _query_for_strings(prefixes)])


def _query_for_node(opcode: int, argument) -> Query:
    if opcode is codes.SUBPATTERN:
        return _query_for_sequence(argument[-1])
    if opcode is codes.BRANCH:
        return _any_of(map(_query_for_sequence, argument[-1]))
    if opcode in _REPEAT_OPCODES:
        min_count, _, body = argument
        return _query_for_sequence(list(body) * min(min_count, 3))
    return MATCH_ALL


def _query_for_strings(strings: set[str]) -> Query:
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    return _any_of(
        _all_of(terms)
        for terms in trigram_sets
        if not any(other < terms for other in trigram_sets)
    )


def _exact_strings(opcode: int, argument) -> set[str] | None:
    """Return all lowercased strings a regex node can match, or None if they are too many, unknown or non-ASCII."""
    if opcode is codes.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode is codes.RANGE:
        return _union_exact_strings(
            _exact_strings(codes.LITERAL, codepoint)
            for codepoint in range(argument[0], argument[1] + 1)
        )
    if opcode is codes.IN:
        return _union_exact_strings(_exact_strings(*member) for member in argument)
    if opcode in (codes.AT, codes.ASSERT, codes.ASSERT_NOT):
        return {""}
    if opcode is codes.SUBPATTERN:
        return _concat_exact_strings(argument[-1])
    if opcode is codes.BRANCH:
        return _union_exact_strings(map(_concat_exact_strings, argument[-1]))
    if opcode in _REPEAT_OPCODES and argument[1] <= _MAX_EXACT_STRINGS:
        min_count, max_count, body = argument
        return _union_exact_strings(
            _concat_exact_strings(list(body) * n)
            for n in range(min_count, max_count + 1)
        )
    return None


def _concat_exact_strings(nodes: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for node in nodes:
        strings = strings and _joined(strings, _exact_strings(*node))
    return strings


def _joined(prefixes: set[str], suffixes: set[str] | None) -> set[str] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_exact_strings(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    strings: set[str] = set()
    for alternative in alternatives:
        if (
            alternative is None
            or len(strings := strings | alternative) > _MAX_EXACT_STRINGS
        ):
            return None
    return strings


def _all_of(terms: Iterable[Query]) -> Query:
    flattened = frozenset(
        subterm
        for term in terms
        for subterm in (term.terms if isinstance(term, AllOf) else [term])
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
