"""Translate regular expressions into Boolean trigram queries that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8 bytes, with A-Z
lowercased, packed into an integer. Unsupported regex constructs add no constraint, so there are no false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXPANSIONS = 32
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple["Query", ...]


Query = int | AllOf | AnyOf
MATCH_ALL = AllOf(())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Return the trigram query for `pattern`, or `MATCH_ALL` if it has no required trigram.

    The pattern must be compiled with `re.ASCII` to match the index's ASCII-only case folding.
    """
    if not pattern.flags & re.ASCII:
        raise ValueError(f"{pattern.pattern} is not compiled with re.ASCII")
    return _sequence_query(syntax.parse(pattern.pattern, pattern.flags))


def trigrams_of(query: Query) -> set[int]:
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    clauses = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return clauses[0] if len(clauses) == 1 else AllOf(clauses)


def _any_of(queries: Iterable[Query]) -> Query:
    clauses = tuple(dict.fromkeys(queries))
    if MATCH_ALL in clauses:
        return MATCH_ALL
    return clauses[0] if len(clauses) == 1 else AnyOf(clauses)


def _contains_one_of(literals: set[bytes]) -> Query:
    return _any_of(
        _all_of(
            int.from_bytes(literal[start : start + 3])
            for start in range(len(literal) - 2)
        )
        for literal in sorted(literals)
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Expand runs of consecutive items into at most `MAX_EXPANSIONS` literals, and require one literal per run."""
    clauses, run = [], {b""}
    for item in sequence:
        expansions = _spellings(item)
        if expansions and (extended_run := _concat_expansions(run, expansions)):
            run = extended_run
        else:
            clauses += [
                _contains_one_of(run),
                MATCH_ALL if expansions else _item_query(item),
            ]
            run = expansions or {b""}
    return _all_of([*clauses, _contains_one_of(run)])


def _item_query(item: tuple) -> Query:
    opcode, argument = item
    if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return _sequence_query(argument[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, argument[-1]))
    if opcode in REPEAT_OPCODES and argument[0] > 0:
        return _sequence_query(argument[-1])
    return MATCH_ALL


def _spellings(item: tuple) -> set[bytes] | None:
    """Return all literals the item can match, or None if it is unsupported or has too many expansions."""
    opcode, argument = item
    if opcode is syntax.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.IN:
        return _union_expansions(map(_spellings, argument))
    if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return _expand_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, argument[-1]))
    if opcode in REPEAT_OPCODES and argument[1] <= 3:
        min_repeats, max_repeats, body = argument
        return _union_expansions(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return None


def _expand_sequence(sequence: Iterable[tuple]) -> set[bytes] | None:
    run = {b""}
    for expansions in map(_spellings, sequence):
        run = run and expansions and _concat_expansions(run, expansions)
    return run


def _concat_expansions(prefixes: set[bytes], suffixes: set[bytes]) -> set[bytes] | None:
    return (
        {prefix + suffix for prefix in prefixes for suffix in suffixes}
        if len(prefixes) * len(suffixes) <= MAX_EXPANSIONS
        else None
    )


def _union_expansions(alternatives: Iterable[set[bytes] | None]) -> set[bytes] | None:
    alternatives = list(alternatives)
    return (
        None
        if None in alternatives or sum(map(len, alternatives)) > MAX_EXPANSIONS
        else set().union(*alternatives)
    )
