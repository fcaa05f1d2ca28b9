"""Split texts into overlapping passages so that identical word windows get identical seeds.

A window's seed is its minimizer: the minimum hash of its short word n-grams (Roberts et al., 2004).
Consecutive windows with the same seed form a passage, so each window belongs to exactly one.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.words import Words, enumerate_ranges, build_list_array, ngram_hashes

# Maximum windows per passage. Only repetitive text keeps the same seed for this long.
_MAX_WINDOWS = 256
# Seeds need not be unique: a hash collision only puts passages in the same block.
_SEED_MASK = (1 << 48) - 1


class Passages(NamedTuple):
    """Each passage's text index, start word, size, seed and whether the seed repeats within it."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    seeds: np.ndarray
    periodic: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int, seed_words: int) -> "Passages":
        """Extract passages from every text that has at least ``window`` words."""
        ngrams = ngram_hashes(words.hashes(), seed_words)
        text_indices, starts = enumerate_ranges(
            np.maximum(words.counts - window + 1, 0)
        )
        minimizer_indices = _sliding_argmin(ngrams, window - seed_words + 1)[
            words.bounds[text_indices] + starts
        ]
        seeds = ngrams[minimizer_indices].view(np.int64) & _SEED_MASK

        run_starts = np.flatnonzero((np.diff(seeds, prepend=-1) != 0) | (starts == 0))
        run_ids, chunk_ids = enumerate_ranges(
            (np.diff(run_starts, append=len(seeds)) - 1) // _MAX_WINDOWS + 1
        )
        first_window = run_starts[run_ids] + chunk_ids * _MAX_WINDOWS
        n_windows = np.diff(first_window, append=len(seeds))
        periodic = (
            minimizer_indices[first_window]
            != minimizer_indices[first_window + n_windows - 1]
        )
        return cls(
            text_indices[first_window],
            starts[first_window],
            n_windows + window - 1,
            seeds[first_window],
            periodic,
        )

    def where(self, mask: np.ndarray) -> "Passages":
        """Filter the passages with a Boolean mask."""
        return Passages(*(field[mask] for field in self))

    def texts(self, words: Words) -> pa.Array:
        """Return the words of each passage, joined by spaces."""
        passage_ids, offsets = enumerate_ranges(self.sizes)
        tokens = words.strings().take(
            (words.bounds[self.owners] + self.starts)[passage_ids] + offsets
        )
        return pc.binary_join(
            build_list_array(passage_ids, tokens.cast(pa.binary()), len(self.sizes)),
            b" ",
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of the upper 32 bits in each window of ``width`` hashes."""
    packed_minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return packed_minima.view(np.int64) & 0xFFFFFFFF
