"""Test decontamination, checking indexed phrase and proximity search against a full scan."""

import random

import pytest

from hazeline.llm.decontamination import audit_corpus, drop_contaminated
from hazeline.llm.positional_index import build_index, find_phrases
from hazeline.sources.scratch import materialize_as_parquet
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    terms,
    with_clashing_columns,
)


def contains_subsequence(tokens: list[str], phrase: list[str]) -> bool:
    remaining = iter(tokens)
    return all(term in remaining for term in phrase)


def minimal_spans(tokens: list[str], phrase: list[str], slop: int):
    for start in range(len(tokens)):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(tokens)) + 1
        ):
            subspans = (tokens[start + 1 : end], tokens[start : end - 1])
            if contains_subsequence(tokens[start:end], phrase):
                if not any(
                    contains_subsequence(subspan, phrase) for subspan in subspans
                ):
                    yield start, end, end - start - len(phrase)


@pytest.mark.parametrize("slop", [0, 3])
def test_phrase_search_matches_full_scan_across_shards_and_batches(spark, slop):
    rng = random.Random(slop)
    rows = [
        (n, random_text(rng, rng.randrange(40), vocabulary=4 + n % 9).upper())
        for n in range(60)
    ]
    phrases = [
        (n, terms(random_text(rng, 1 + n % 6, vocabulary=3 + n // 3)))
        for n in range(36)
    ]
    index = materialize_as_parquet(
        build_index(documents(spark, rows), shard_bytes=400), "index"
    )
    assert index.select("shard").distinct().count() > 6

    phrases_df = spark.createDataFrame(phrases, "item_id int, terms array<string>")
    matches_df = find_phrases(index, phrases_df, slop, batch_phrases=10)
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "start", "end", "gaps"
    ) == [
        (doc_id, item_id, *span)
        for doc_id, text in rows
        for item_id, phrase in phrases
        for span in minimal_spans(terms(text), phrase, slop)
    ]


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(7)
    item_words = random_text(rng, 20).split()
    window = " ".join(item_words[2:15])
    items = [
        ("long", " ".join(item_words)),
        ("short", "Où, Then?"),
        ("short", "Où, Then?"),
    ]
    items += [(None, "nameless item"), ("empty", "?!"), ("null", None)]
    rows = [
        (1, f"{random_text(rng, 247)} {window.upper().replace(' ', ', ')}"),
        (2, f"{random_text(rng, 248)} {window}"),
        (3, " ".join(item_words[:12])),
        (4, " ".join([*item_words[:7], "x", "y", *item_words[7:13]])),
        *[(5, f"{' '.join(item_words)} où then")] * 2,
        (5, "OÙ then"),
        (6, None),
        (7, ""),
        (8, f"{random_text(rng, 200_000)} {window}"),
        (None, "a nameless item"),
    ]
    return with_clashing_columns(documents(spark, rows)), spark.createDataFrame(
        items, ["item_id", "text"]
    )


def test_audit_handles_threshold_boundaries_and_edge_cases(planted):
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        "item_ids",
        "near_item_ids",
    )
    assert collect_sorted_rows(audit_corpus(*planted), *columns) == [
        (None, 3, 2, True, [], []),
        (1, 260, 13, True, ["long"], []),
        (2, 261, 13, False, ["long"], []),
        (3, 12, 0, False, [], []),
        (4, 15, 0, False, [], ["long"]),
        (5, 2, 0, False, [], []),
        *[(5, 22, 22, True, ["long", "short"], [])] * 2,
        (6, 0, 0, False, [], []),
        (7, 0, 0, False, [], []),
        (8, 200_013, 13, False, ["long"], []),
    ]


def test_drops_only_contaminated_documents(planted):
    docs, benchmark = planted
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert_clashing_columns_preserved(clean_rows)
    assert sorted(row.doc_id for row in clean_rows) == [2, 3, 4, 5, 6, 7, 8]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
