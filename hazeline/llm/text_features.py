"""Convert texts to a sparse feature matrix using feature hashing."""

import string
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazeline.llm.expressions import TERM_PATTERN
from hazeline.llm.words import Words, mix64

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

# BM25's k1 and b. Term frequency saturates slowly, so one occurrence weighs far less than several.
_SATURATION, _LENGTH_SHARE = 8, 0.25
_TYPICAL_TERM_COUNT = 150
# Truncating terms to a fixed-length prefix acts as a language-independent stemmer.
_STEM_BYTES = 5
_LOWER = string.ascii_lowercase.encode() + bytes(range(128, 256))
_SHAPE_OF_BYTE = bytes.maketrans(
    _LOWER + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LOWER) + b"A" * 26 + b"0" * 10,
)


class Features(NamedTuple):
    """A sparse matrix in COO format with one row per text; duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply the matrix by the vector ``weights``."""
        return np.bincount(self.rows, weights[self.columns] * self.values, n_rows)


def hashed_features(texts: pa.Array) -> Features:
    """Extract hashed term, stem, repetition and word shape features from each text.

    Terms use BM25 saturation and length normalization so that scores do not grow with text length.
    Shape and repetition features are weighted by the square root of their relative frequency.
    """
    terms = Words.of(texts, TERM_PATTERN, lower=True)
    hashes = terms.hashes()
    term_features = [
        extract(terms, hashes)
        for extract in (
            _vocabulary_features,
            _repetition_features,
            _adjacent_repeat_features,
        )
    ]
    return Features(
        *map(
            np.concatenate,
            zip(*term_features, _word_shape_features(Words.of(texts)), strict=True),
        )
    )


def _vocabulary_features(terms: Words, hashes: np.ndarray) -> Features:
    """Compute BM25-weighted features for terms and for the stems of long terms.

    Stems let weights learned from labelled word forms generalize to unseen forms.
    """
    stem_ends = terms.starts + _STEM_BYTES
    rows = _row_indices(terms)
    has_stem = terms.ends > stem_ends
    stem_hashes = replace(
        terms, starts=terms.starts[has_stem], ends=stem_ends[has_stem]
    ).hashes()
    rows, columns, counts = _count_features(
        np.append(rows, rows[has_stem]), np.append(hashes, stem_hashes)
    )
    length_norm = (
        1 - _LENGTH_SHARE + _LENGTH_SHARE * terms.counts[rows] / _TYPICAL_TERM_COUNT
    )
    return Features(
        rows, columns, (_SATURATION + 1) * counts / (counts + _SATURATION * length_norm)
    )


def _repetition_features(terms: Words, hashes: np.ndarray) -> Features:
    """Bucket terms by their relative frequency within a text, on a log scale.

    Bucket 0 holds terms that occur once. Bucket 1 holds repeated terms that make up over half of
    the text, bucket 2 over a quarter, and so on.
    """
    rows, _, counts = _count_features(_row_indices(terms), hashes)
    buckets = np.log2(terms.counts[rows] / counts).astype(np.uint64) + 1
    return _frequency_features(
        terms, np.repeat(mix64(~(buckets * (counts > 1))), counts)
    )


def _adjacent_repeat_features(terms: Words, hashes: np.ndarray) -> Features:
    """Compute a single feature for how often a term equals the preceding term."""
    rows = _row_indices(terms)
    repeat_rows = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
    rows, columns, counts = _count_features(
        repeat_rows, np.zeros(len(repeat_rows), np.uint64)
    )
    return Features(rows, columns, np.sqrt(counts / terms.counts[rows]))


def _word_shape_features(words: Words) -> Features:
    """Compute features from the character classes of each word's first byte and last two bytes."""
    char_classes = np.frombuffer(words.data.translate(_SHAPE_OF_BYTE), np.uint8)
    first, second_last, last = (
        char_classes[positions].astype(np.uint64)
        for positions in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    return _frequency_features(words, mix64(first << 16 | second_last << 8 | last))


def _frequency_features(words: Words, hashes: np.ndarray) -> Features:
    rows, columns, counts = _count_features(_row_indices(words), hashes)
    return Features(rows, columns, np.sqrt(counts / words.counts[rows]))


def _count_features(rows: np.ndarray, hashes: np.ndarray) -> Features:
    """Map hashes to feature columns and count the occurrences per row and column."""
    flat_indices = rows << FEATURE_BITS | hashes.view(np.int64) & N_FEATURES - 1
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return Features(flat_indices >> FEATURE_BITS, flat_indices & N_FEATURES - 1, counts)


def _row_indices(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.counts)), words.counts)
