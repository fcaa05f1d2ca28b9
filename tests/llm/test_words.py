"""Test the vectorized tokenizer against regex-based reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, repeat

from hazeline.llm.expressions import TERM_PATTERN
from hazeline.llm.words import SLICE_BYTES, Words, bounded_slices, map_texts
from tests.llm.corpora import terms, words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé0 \t\n\x0b\x00\x1c\x85\xa0_.🌲", max_size=40), min_size=1
)


def words_per_text(tokenized: Words) -> list[list[str]]:
    tokens = [word.decode() for word in tokenized.strings().to_pylist()]
    return [
        tokens[start:end]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:], strict=False)
    ]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_terms_match_regex_tokenization(texts):
    column = pa.array(texts, pa.string())
    assert words_per_text(Words.of(column)) == [words(text) for text in texts]
    assert words_per_text(Words.of(column, TERM_PATTERN, lower=True)) == [
        terms(text) for text in texts
    ]


def test_word_hash_uses_every_byte_and_ignores_context():
    variants = [
        "a" * pos + "b" + "a" * (size - pos)
        for size in range(40)
        for pos in range(size + 1)
    ]
    variants += ["a" + "\x00" * size for size in range(20)]
    hashes = Words.of(
        pa.array([" ".join(variants), "\n\n".join(variants[::-1])])
    ).hashes()
    assert len(set(hashes)) == len(variants)
    assert (hashes == hashes[::-1]).all()


def test_slices_cover_all_items_and_split_after_oversized_item():
    slices = list(bounded_slices(np.array([4, 4, 4, 99, 1, 1]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(bounded_slices(np.array([], int), 10)) == []


def test_long_texts_in_any_column_reduce_rows_per_slice(spark):
    def count_slice_rows(short_texts: pa.Array, long_texts: pa.Array) -> pa.Array:
        return pa.array([len(short_texts)] * len(long_texts))

    digit = col("id").cast("string")
    sizes = map_texts(count_slice_rows, "long", digit, repeat(digit, SLICE_BYTES))
    assert {
        size for (size,) in spark.range(4, numPartitions=1).select(sizes).collect()
    } == {1}
