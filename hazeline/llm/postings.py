"""Vectorized intersection of one shard's positional postings for many phrases at once."""

import numpy as np

from hazeline.llm.words import bounded_slices, enumerate_ranges, sizes_to_offsets

# Exclusive upper bound on positions. The sorted key array uses a stride of 4 times this per term.
_POSITION_LIMIT = 1 << 32
_MAX_CANDIDATES = 1 << 20


class Postings:
    """Posting lists concatenated in term id order (0, 1, ...), each with ascending positions."""

    def __init__(self, positions: np.ndarray, frequencies: np.ndarray) -> None:
        self._positions = positions.astype(np.int64)
        self._frequencies = frequencies
        self._offsets = sizes_to_offsets(frequencies)
        keys = (
            np.repeat(np.arange(len(frequencies)) * 4 * _POSITION_LIMIT, frequencies)
            + self._positions
        )
        self._keys = np.concatenate(
            [[-4 * _POSITION_LIMIT], keys, [len(frequencies) * 4 * _POSITION_LIMIT]]
        )

    def of(self, term_id: int) -> np.ndarray:
        """Return the positions of a term."""
        return self._positions[self._offsets[term_id] : self._offsets[term_id + 1]]

    def find(
        self, term_ids: np.ndarray, phrase_lengths: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return one row of (phrase index, first position, last position) per match.

        ``term_ids`` holds the concatenated phrases, with -1 for terms missing from the shard.
        """
        matches = [np.empty((0, 3), np.int64)]
        phrase_offsets = sizes_to_offsets(phrase_lengths)
        for length in np.unique(phrase_lengths):
            phrase_ids = np.flatnonzero(phrase_lengths == length)
            phrases = term_ids[
                phrase_offsets[phrase_ids, None] + np.arange(length)
            ].astype(np.int64)
            has_all_terms = phrases.min(axis=1) >= 0
            phrase_ids = phrase_ids[has_all_terms]
            phrases = phrases[has_all_terms]
            for batch_slice in bounded_slices(
                self._frequencies[phrases].min(axis=1), _MAX_CANDIDATES
            ):
                phrase_idx, first_pos, last_pos = self._intersect(
                    phrases[batch_slice], slop
                )
                spans = np.column_stack(
                    [phrase_ids[batch_slice][phrase_idx], first_pos, last_pos]
                )
                matches.append(np.unique(spans, axis=0))
        return np.concatenate(matches)

    def _intersect(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Intersect each phrase's posting lists in order of increasing term frequency."""
        length = phrases.shape[1]
        frequency_order = np.argsort(self._frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        phrase_idx, posting_idx = enumerate_ranges(self._frequencies[rarest_terms])
        candidate_start = (
            self._positions[self._offsets[rarest_terms][phrase_idx] + posting_idx]
            - frequency_order[phrase_idx, 0]
        )
        for rank in range(1, length):
            offset = frequency_order[phrase_idx, rank]
            expected_pos = candidate_start + offset
            within_slop = (
                self._after(phrases[phrase_idx, offset], expected_pos - slop - 1)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[within_slop]
            candidate_start = candidate_start[within_slop]

        # Find the minimal span: scan back to the first term, forward to the last, then back again.
        term_ids = phrases[phrase_idx].T
        anchor_offset = frequency_order[phrase_idx, 0]
        pos = candidate_start + anchor_offset
        for offset in reversed(range(length - 1)):
            pos = np.where(
                offset < anchor_offset, self._before(term_ids[offset], pos), pos
            )
        has_prefix = pos >= 0
        for term_id in term_ids[1:]:
            pos = self._after(term_id, pos)
        last_pos = pos
        for term_id in term_ids[-2::-1]:
            pos = self._before(term_id, pos)
        is_match = has_prefix & (last_pos - pos < length + slop)
        return phrase_idx[is_match], pos[is_match], last_pos[is_match]

    def _after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the next position of each term, or ``_POSITION_LIMIT`` if there is none."""
        base_keys = term_ids * 4 * _POSITION_LIMIT
        next_keys = self._keys[
            np.searchsorted(self._keys, base_keys + positions, "right")
        ]
        return np.minimum(next_keys - base_keys, _POSITION_LIMIT)

    def _before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the previous position of each term, or ``-_POSITION_LIMIT`` if there is none."""
        base_keys = term_ids * 4 * _POSITION_LIMIT
        previous_keys = self._keys[
            np.searchsorted(self._keys, base_keys + positions) - 1
        ]
        return np.maximum(previous_keys - base_keys, -_POSITION_LIMIT)
