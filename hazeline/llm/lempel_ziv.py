"""Greedy Lempel-Ziv factorisation of word sequences against an indexed reference block."""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple


class Factor(NamedTuple):
    """A span of words from ``start`` to ``end`` that matches the earlier span at ``source``."""

    start: int
    end: int
    source: int


class ReferenceBlock:
    """Concatenated passages indexed by a suffix automaton (Blumer et al., 1985).

    Each state stores the end position of its first occurrence, so a match always refers to an
    earlier position. The source may overlap the match, e.g. when one word is repeated many times.
    """

    def __init__(self) -> None:
        self.words: list[Hashable] = []
        self._edges: list[dict] = [{}]
        self._link = [-1]
        self._depth = [0]
        self._first_end = [0]

    def append(self, passage: Sequence[Hashable]) -> range:
        """Append a passage to the index and return the positions of its words."""
        edges = self._edges
        link = self._link
        depth = self._depth
        first_end = self._first_end
        start = len(self.words)
        # The most recent non-clone state represents the whole block.
        last = len(depth) - (1 if depth[-1] == start else 2)
        self.words += [*passage, None]
        for end, word in enumerate(self.words[start:], start + 1):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            depth.append(end)
            first_end.append(end)
            while (
                state >= 0 and (target := edges[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state >= 0:
                is_continuous = depth[target] == depth[state] + 1
                link[last] = (
                    target if is_continuous else self._clone(state, word, target)
                )
        return range(start, start + len(passage))

    def factors(self, passage: range) -> Iterator[Factor]:
        """Greedily factorise a passage into its longest earlier matches, skipping unseen words."""
        start = passage.start
        while start < passage.stop:
            factor = self._longest_match(start, passage.stop)
            if factor.end > start:
                yield factor
            start = max(factor.end, start + 1)

    def repeats(self, passage: range, min_words: int) -> Iterator[Factor]:
        """Yield matches that together cover every repeated window of ``min_words`` in a passage.

        Long factors are not enough, because a factor may end in the middle of such a window. The
        next factor is the longest match from there and so reaches the end of the window. Only start
        positions just before the boundary of two factors with enough combined length need checking.
        """
        previous = None
        for factor in self.factors(passage):
            if previous and previous.end == factor.start:
                first_start = max(previous.start, factor.start - min_words) + 1
                for start in range(
                    first_start, min(factor.start, factor.end - min_words + 1)
                ):
                    boundary_match = self._longest_match(start, factor.end)
                    if boundary_match.end - start >= min_words:
                        yield boundary_match
                    if boundary_match.end == factor.end:
                        break
            if factor.end - factor.start >= min_words:
                yield factor
            previous = factor

    def _longest_match(self, start: int, stop: int) -> Factor:
        edges = self._edges
        first_end = self._first_end
        words = self.words
        state, end = 0, start
        while end < stop and first_end[next_state := edges[state][words[end]]] <= end:
            state, end = next_state, end + 1
        return Factor(start, end, first_end[state] - (end - start))

    def _clone(self, state: int, word: Hashable, target: int) -> int:
        clone = len(self._edges)
        self._edges.append(self._edges[target].copy())
        self._link.append(self._link[target])
        self._depth.append(self._depth[state] + 1)
        self._first_end.append(self._first_end[target])
        self._link[target] = clone
        while state >= 0 and self._edges[state][word] == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone
