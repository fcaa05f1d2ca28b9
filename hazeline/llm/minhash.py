"""Word shingle sets and their one-permutation MinHash sketches."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from hazeline.llm.words import Words, ngram_hashes, sizes_to_offsets, mix64

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes for each text in a batch, delimited by ``offsets``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the word shingle set of each text, lowercasing ASCII letters only.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words = Words.of(texts, lower=True)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, shingle_words)
        sets = [
            (
                _distinct(shingles[start : end - shingle_words + 1])
                if end - start >= shingle_words
                else ngram_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]
        return cls(
            np.concatenate(sets),
            sizes_to_offsets([len(shingle_set) for shingle_set in sets]),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        return pa.array(
            [blake2b(shingles, digest_size=16).digest() for shingles in self],
            pa.binary(),
        )

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return a MinHash sketch of ``n_bins`` values for each set.

        Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.
        Each shingle's single hash determines its bin, and each bin keeps its minimum. An empty bin
        probes the others in its own pseudorandom order and copies the first non-empty value
        (Shrivastava, "Optimal densification for fast and accurate minwise hashing", ICML 2017).
        """
        min_hashes = np.full(len(self.sizes) * n_bins, _EMPTY)
        row_offsets = np.repeat(np.arange(0, len(min_hashes), n_bins), self.sizes)
        np.minimum.at(
            min_hashes, row_offsets + (self.values % n_bins).view(np.int64), self.values
        )

        densified = min_hashes.copy()
        bins = np.arange(n_bins, dtype=np.uint64)
        empty_bins = np.flatnonzero(
            (min_hashes == _EMPTY) & np.repeat(self.sizes > 0, n_bins)
        )
        for attempt in count(1):
            if not len(empty_bins):
                return densified.reshape(-1, n_bins)
            probe_offsets = (mix64(bins + attempt * n_bins) % n_bins - bins).view(
                np.int64
            )
            densified[empty_bins] = probed = min_hashes[
                empty_bins + probe_offsets[empty_bins % n_bins]
            ]
            empty_bins = empty_bins[probed == _EMPTY]

    def buckets(self, bands: int, rows: int) -> np.ndarray:
        """Return an LSH bucket per set and band, hashed from the band index and its ``rows`` bins."""
        band_hashes = ngram_hashes(self.sketches(bands * rows).ravel(), rows)[
            ::rows
        ].reshape(-1, bands)
        return mix64(band_hashes + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
