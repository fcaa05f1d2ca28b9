"""Test that Lempel-Ziv factorization finds exactly the windows with an earlier occurrence."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.lempel_ziv import Factor, ReferenceBlock
from hazeline.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    later_windows,
    random_text,
    with_clashing_columns,
    words,
)


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.text("abc", min_size=1, max_size=30), max_size=6), st.integers(1, 6))
def test_factors_and_boundary_checks_find_all_duplicate_windows(passages, width):
    block = ReferenceBlock()
    expected = later_windows(dict(enumerate(passages)), width)
    for passage_id, passage in enumerate(passages):
        span, starts = block.append(passage), set()
        for start, end, source in block.repeats(span, width):
            assert source < start
            assert block.words[start:end] == block.words[source : source + end - start]
            starts.update(range(start - span.start, end - span.start - width + 1))
        assert sorted(starts) == expected[passage_id]


def test_finds_window_spanning_two_short_factors():
    block = ReferenceBlock()
    for passage in ("xab", "abcd", "cdy"):
        block.append(passage)
    span = block.append("xabcdy")
    assert list(block.factors(span)) == [Factor(13, 16, 0), Factor(16, 19, 9)]
    assert list(block.repeats(span, 4)) == [Factor(14, 18, 4)]


def generate_overlapping_texts(rng: random.Random) -> dict[int, str]:
    """Generate texts from shared spans, random words and repeated phrases, plus exact duplicates."""
    shared_words = random_text(rng, 400, vocabulary=30).split()

    def generate_fragment() -> str:
        start = rng.randrange(len(shared_words))
        shared_span = rng.choice([" ", "\n", " \t"]).join(
            shared_words[start : start + rng.randrange(60)]
        )
        repeated_phrase = f"{random_text(rng, rng.randrange(1, 25))} " * rng.randrange(
            5
        )
        return rng.choice(
            [
                shared_span,
                shared_span,
                random_text(rng, 15),
                repeated_phrase,
                "É é\xa0e",
            ]
        )

    texts = {
        n: " ".join(generate_fragment() for _ in range(rng.randrange(7)))
        for n in range(-9, 70)
    }
    return texts | {100 + n: texts[n] for n in range(8)}


@pytest.mark.parametrize(("min_words", "block_passages"), [(20, 1024), (20, 2), (4, 3)])
def test_dedup_matches_brute_force_window_comparison(spark, min_words, block_passages):
    texts = generate_overlapping_texts(random.Random(block_passages))
    words_by_doc = {doc_id: words(text) for doc_id, text in texts.items()}
    expected = later_windows(words_by_doc, min_words)
    result = remove_repeated_spans(
        documents(spark, texts.items()), min_words, block_passages
    )
    for row in result.collect():
        removed_positions = {
            pos
            for start in expected.pop(row.doc_id)
            for pos in range(start, start + min_words)
        }
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed_positions
        )
        assert words(row.text) == [
            w
            for pos, w in enumerate(words_by_doc[row.doc_id])
            if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (
            len(words_by_doc[row.doc_id]),
            len(removed_positions),
        )
        assert (
            bool(row.source_ids) == bool(removed_positions)
            and max(row.source_ids, default=-99) <= row.doc_id
        )
    assert not expected


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    passage = random_text(rng, 20)
    short_text = random_text(rng, 19)
    long_text = random_text(rng, 100_000)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f"a\n{passage}  b"),
        (2, "other"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, short_text),
        (6, short_text),
        (7, f"{long_text} {long_text}"),
        (8, "x " * 50_000),
    ]
    rows += [(9, passage), (9, passage)]
    result = remove_repeated_spans(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_clashing_columns_preserved(result)
    assert sorted((row.doc_id or 0, row.text, row.n_removed) for row in result) == [
        *(
            (0, passage, 0),
            (1, passage, 0),
            (1, passage, 0),
            (2, "a\nb", 20),
            (2, "other", 0),
        ),
        *(
            (3, None, 0),
            (4, "", 0),
            (5, short_text, 0),
            (6, short_text, 0),
            (7, f"{long_text} ", 100_000),
        ),
        *((8, "x ", 49_999), (9, "", 20), (9, "", 20)),
    ]
