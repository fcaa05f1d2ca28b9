"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). A subexpression
is represented by the set of strings it can match while that set is small, and otherwise by a
Boolean query over their trigrams. A query may give false positives, but never false negatives.
"""

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit

_MAX_CLASS = 8
_MAX_STRINGS = 32
# Java and Python differ on class intersections, nested classes and Unicode case folding.
_JAVA_DIALECT = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z]*[uU]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR over ``parts``, each of which is a lowercase trigram or a nested query."""

    needs_all: bool
    parts: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def admits(self, text_trigrams: Column) -> Column:
        """Build a predicate that checks whether the ``text_trigrams`` array satisfies the query."""
        conditions = (
            (
                array_contains(text_trigrams, part)
                if isinstance(part, str)
                else part.admits(text_trigrams)
            )
            for part in self.parts
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, lit(self.needs_all))


ANY_TEXT = TrigramQuery(True, ())

_Description = set[str] | TrigramQuery


def trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query for a regex pattern.

    Returns ``ANY_TEXT`` if the pattern requires no trigrams or cannot be analyzed.
    """
    if _JAVA_DIALECT.search(pattern):
        return ANY_TEXT
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return ANY_TEXT


def _analyze_sequence(nodes: Iterable[tuple]) -> _Description:
    completed_parts, exact_strings = [], {""}
    for node in nodes:
        part = _analyze_node(*node)
        if not isinstance(part, set):
            completed_parts, exact_strings = [*completed_parts, exact_strings, part], {
                ""
            }
        elif len(exact_strings) * len(part) > _MAX_STRINGS:
            completed_parts, exact_strings = [*completed_parts, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of(map(_as_query, [*completed_parts, exact_strings]))
        if completed_parts
        else exact_strings
    )


def _analyze_node(opcode, argument) -> _Description:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)])
        case syntax.IN:
            return _analyze_char_class(argument)
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[-1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(*argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return ANY_TEXT


def _analyze_char_class(members: list[tuple]) -> _Description:
    chars = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return ANY_TEXT
        low, high = argument if opcode is syntax.RANGE else (argument, argument)
        if low < ord(" ") or high > ord("~"):
            return ANY_TEXT
        chars.update(chr(code).lower() for code in range(low, high + 1))
    return chars if len(chars) <= _MAX_CLASS else ANY_TEXT


def _analyze_alternation(branches: list[_Description]) -> _Description:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_repeat(
    min_repeats: int, max_repeats: int, body: Iterable[tuple]
) -> _Description:
    if (min_repeats, max_repeats) == (0, 1):
        return _analyze_alternation([{""}, _analyze_sequence(body)])
    # Repetitions beyond the third add no new trigrams.
    required = _analyze_sequence(list(body) * min(min_repeats, 3))
    return required if min_repeats == max_repeats <= 3 else _as_query(required)


def _as_query(description: _Description) -> TrigramQuery:
    if isinstance(description, TrigramQuery):
        return description
    # A string that contains another string in the set is redundant in an OR query.
    minimal_strings = [
        s
        for s in sorted(description)
        if not any(other in s for other in description - {s})
    ]
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal_strings
    )


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != ANY_TEXT))
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = tuple(dict.fromkeys(parts))
    return ANY_TEXT if ANY_TEXT in parts else TrigramQuery(False, parts)
