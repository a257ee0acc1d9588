"""Which trigrams every match of a regular expression must hold.

The answer is a list of alternatives, each a set of trigrams that all occur in lower-cased text
wherever that alternative matches. ``None`` means that no trigram is certain."""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

Query = list[frozenset[str]] | None
_MOST_STRINGS = 64


def _of_strings(strings: set[str]) -> Query:
    """Alternatives of plain strings, less those that ask for more than another one does."""
    if any(len(s) < 3 for s in strings):
        return None
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return sorted((a for a in sets if not any(b < a for b in sets)), key=sorted)


def _both(one: Query, other: Query) -> Query:
    if one is None or other is None:
        return one or other
    both = [a | b for a, b in product(one, other)]
    return both if len(both) <= _MOST_STRINGS else one


def _either(queries: list[Query]) -> Query:
    return None if None in queries else [terms for query in queries for terms in query]


def _strings(kind: object, value: object) -> set[str] | None:
    """All strings a part of a pattern matches, where they are few."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(v).lower() for _, v in value}
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = _walk(value[2])[0]
        return None if inner is None else inner | {""}
    if kind is op.SUBPATTERN:
        return _walk(value[3])[0]
    if kind is op.BRANCH:
        inner = [_walk(part)[0] for part in value[1]]
        return None if None in inner else set().union(*inner)
    return None


def _walk(parts: list) -> tuple[set[str] | None, Query]:
    """The strings that a sequence matches, if few, and its query."""
    query, run, exact = None, {""}, True
    for kind, value in parts:
        strings = _strings(kind, value)
        if strings is not None and len(strings) * len(run) <= _MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        query, run, exact = _both(query, _of_strings(run)), {""}, False
        if strings is not None:
            run = strings
        elif kind is op.SUBPATTERN:
            query = _both(query, _walk(value[3])[1])
        elif kind is op.BRANCH:
            query = _both(query, _either([_walk(part)[1] for part in value[1]]))
        elif kind is op.MAX_REPEAT and value[0] > 0:
            query = _both(query, _walk(value[2])[1])
    return (run if exact else None), _both(query, _of_strings(run))


def trigram_query(pattern: str) -> Query:
    """Where a set has trigrams with a sign in them, those of only letters and blanks are left out:
    they are in most texts, so their long lists would tell little."""
    query = _walk(list(_parser.parse(pattern)))[1]
    signs = lambda terms: frozenset(t for t in terms if not t.replace(" ", "a").isalpha())
    return query and [signs(terms) or terms for terms in query]
