"""Vectorized tokenization and hashing of texts within a task, without a Python object per word."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hazeline.llm.expressions import WORD_PATTERN

# Process text in slices of about this many bytes so that the arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_TEXT_TYPES = (pa.string(), pa.large_string())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, concatenated in ``data`` at the byte offsets in ``origins``.

    Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    separators: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, pattern: str = WORD_PATTERN, lower: bool = False
    ) -> "Words":
        """Split into runs of the character class ``pattern``, optionally lowercasing A-Z first."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # The padding lets `hashes` read eight bytes from any position.
        data = b" ".join([*encoded, b" " * 8])
        data = data.lower() if lower else data
        separators = re.sub(pattern.encode(), b"", bytes(range(256)))
        word_mask = data.translate(bytes(byte not in separators for byte in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = sizes_to_offsets([len(text) + 1 for text in encoded])
        return cls(
            data,
            separators,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as a single binary array."""
        word_bytes = self.data.translate(None, self.separators)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading all of its bytes in eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(chunks) + remaining.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        word_idx, chunk_idx = enumerate_ranges((lengths - 1) >> 3)
        offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive elements in ``hashes``."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + count]
    return mix64(combined)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert the sizes of contiguous ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given range sizes, return each element's range index and its position within that range."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) - sizes_to_offsets(sizes)[range_indices],
    )


def build_list_array(parent_indices: np.ndarray, values, n_lists: int) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_struct_array(**fields) -> pa.Array:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices with a total size of about ``limit`` each.

    A slice may exceed the limit, but only by less than the size of its last item.
    """
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def text_slices(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole rows, each with about ``limit`` bytes across the text columns."""
    sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1 for texts in columns
    )
    return bounded_slices(sizes, limit)


def map_texts(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of ``columns``; at least one must hold text."""

    @arrow_udf(return_type)
    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        slices = text_slices(*(array for array in arrays if array.type in _TEXT_TYPES))
        return pa.concat_arrays(
            [kernel(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    return apply_kernel(*columns)
