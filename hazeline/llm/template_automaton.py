"""Compile templates with optional and replaceable regions into automata over terms.

Templates use SPDX licence template markup. ``<<beginOptional>>`` and ``<<endOptional>>`` enclose
optional text and may be nested. ``<<var;...>>`` is a wildcard for a bounded number of terms; only
its ``words=MIN-MAX`` attribute is read. All other text is literal and must match term by term.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from hazeline.llm.expressions import TERM_PATTERN

_TAG = re.compile(r"<<(.*?)>>(?!>)", re.DOTALL)
_DEFAULT_REPLACEMENT = (0, 32)


@dataclass(frozen=True)
class _Skip:
    """An epsilon transition to either the next state or ``target``."""

    target: int


@dataclass(frozen=True)
class _Replaceable:
    """A wildcard that consumes between ``least`` and ``most`` terms, inclusive."""

    least: int
    most: int


@dataclass(frozen=True)
class Automaton:
    """An NFA where ``steps[i]`` is the transition from state ``i``: a literal, skip or wildcard."""

    steps: tuple[bytes | _Skip | _Replaceable, ...]

    @classmethod
    def compile(cls, template: str) -> "Automaton":
        """Compile a template into an automaton.

        Raises ValueError if the markup is invalid or a match could start without a literal term.
        """
        steps, optional_stack = [], []
        for index, part in enumerate(_TAG.split(template)):
            tag = part.partition(";")[0].strip()
            if index % 2 == 0:
                steps += re.findall(TERM_PATTERN.encode(), part.encode().lower())
            elif tag == "beginOptional":
                optional_stack.append(len(steps))
                steps.append(None)
            elif tag == "endOptional" and optional_stack:
                steps[optional_stack.pop()] = _Skip(len(steps))
            elif tag == "var":
                limits_match = re.search(r";\s*words=(\d+)-(\d+)", part)
                limits = (
                    map(int, limits_match.groups())
                    if limits_match
                    else _DEFAULT_REPLACEMENT
                )
                steps.append(_Replaceable(*limits))
            else:
                raise ValueError(f"unexpected <<{part}>>")
        if optional_stack:
            raise ValueError("an optional region is not closed")
        automaton = cls(tuple(steps))
        automaton.first_terms()
        return automaton

    def terms(self) -> set[bytes]:
        """Return all literal terms in the template."""
        return {step for step in self.steps if isinstance(step, bytes)}

    def first_terms(self, state: int = 0) -> set[bytes]:
        """Return the terms that a match can start with."""
        step = self.steps[state] if state < len(self.steps) else None
        if isinstance(step, _Skip):
            return self.first_terms(state + 1) | self.first_terms(step.target)
        if not isinstance(step, bytes):
            raise ValueError("every match of a template must begin with fixed wording")
        return {step}

    def spans(
        self, encoded_text: np.ndarray, term_codes: Mapping[bytes, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all matches in an array of term codes ending in -1.

        Runs from all start positions advance together. There are no backward transitions, so each
        state is visited once, with every run that reaches it. Each run packs its start offset and
        current position into one integer.
        """
        start_positions = [
            np.flatnonzero(encoded_text == term_codes[term])
            for term in self.first_terms()
        ]
        runs_by_state = defaultdict(
            list, {0: [start << 32 | start for start in start_positions]}
        )
        for state, step in enumerate(self.steps):
            if not runs_by_state:
                break
            if state not in runs_by_state:
                continue
            runs = np.concatenate(runs_by_state.pop(state))
            if isinstance(step, bytes):
                runs = (
                    runs[
                        encoded_text.take(runs & 0xFFFFFFFF, mode="clip")
                        == term_codes[step]
                    ]
                    + 1
                )
            elif isinstance(step, _Replaceable):
                runs = np.unique(runs[:, None] + np.arange(step.least, step.most + 1))
            else:
                runs = np.unique(runs)
                runs_by_state[step.target].append(runs)
            if len(runs):
                runs_by_state[state + 1].append(runs)
        accepted = np.unique(
            np.concatenate([np.empty(0, np.int64), *runs_by_state[len(self.steps)]])
        )
        return accepted >> 32, accepted & 0xFFFFFFFF
