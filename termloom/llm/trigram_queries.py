"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is only a
necessary condition: anything that can't be analyzed is treated as matching everything. Trigrams are
lowercase ASCII, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded into its exact matches only while there are at most this many.
_MAX_STRINGS = 16
_MAX_CLASS_SIZE = 8
# Syntax that Python accepts but parses differently from Java: some escapes, the comment and Unicode
# case flags, and character classes that are nested, intersected or start with a bracket.
_UNSUPPORTED_SYNTAX = re.compile(
    r"\\[v0-9]|\(\?[a-zA-Z-]*[xu]|&&|--|\|\||~~|\[\^?\]|\[(?:\\.|[^\]\\])*\["
)


@dataclass(frozen=True)
class Clause:
    """A conjunction of queries if ``needs_all``, else a disjunction."""

    needs_all: bool
    parts: tuple["Query", ...]


# A trigram, a Boolean combination of queries, or None if there is no constraint.
Query = str | Clause | None
# The exact set of strings a subpattern can match or, if there are too many, a query they satisfy.
_MatchInfo = frozenset[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a Java regex, or None if it has no required trigrams."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return None
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return None


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    if isinstance(query, Clause):
        return set().union(*map(trigrams_in, query.parts))
    return {query} if query else set()


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    conjuncts, exact = [], frozenset([""])
    for item in items:
        info = _analyze_item(*item)
        if not isinstance(info, frozenset):
            conjuncts += [_to_query(exact), info]
            exact = frozenset([""])
        elif len(exact) * len(info) > _MAX_STRINGS:
            conjuncts.append(_to_query(exact))
            exact = info
        else:
            exact = frozenset(prefix + suffix for prefix in exact for suffix in info)
    return _all_of([*conjuncts, _to_query(exact)]) if conjuncts else exact


def _analyze_item(opcode: int, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case syntax.IN:
            return _analyze_char_class(value)
        case syntax.AT | syntax.ASSERT_NOT:
            return frozenset([""])
        case syntax.ASSERT:
            return _to_query(_analyze_sequence(value[1]))
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
            info = _analyze_sequence(list(body) * min(min_count, 3))
            return info if min_count == max_count <= 3 else _to_query(info)
    return None


def _analyze_char_class(members: Iterable[tuple]) -> _MatchInfo:
    code_points = []
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = value if opcode == syntax.RANGE else (value, value)
        if high > 127:
            return None
        code_points += range(low, high + 1)
    characters = frozenset(chr(code_point).lower() for code_point in code_points)
    return characters if len(characters) <= _MAX_CLASS_SIZE else None


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of([_to_query(branch) for branch in branches])


def _to_query(info: _MatchInfo) -> Query:
    if not isinstance(info, frozenset):
        return info
    return _any_of(
        [_all_of([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(info)]
    )


def _all_of(parts: list[Query]) -> Query:
    return _build_clause(True, [part for part in parts if part is not None])


def _any_of(parts: list[Query]) -> Query:
    return None if None in parts else _build_clause(False, parts)


def _build_clause(needs_all: bool, parts: list[Query]) -> Query:
    distinct = tuple(dict.fromkeys(parts))
    return (
        Clause(needs_all, distinct) if len(distinct) > 1 else next(iter(distinct), None)
    )
