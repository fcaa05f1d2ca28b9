"""Test MinHash similarity estimates and check clusters against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.minhash import ShingleSets
from hazeline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    ascii_lower,
    random_text,
    with_clashing_columns,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_dedup(texts: dict[int, str]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(sets, 2):
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in sorted(texts)
    ]


@pytest.mark.parametrize("size", [7, 70, 700])
def test_sketches_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    rng = random.Random(size)
    pools = [
        random_text(rng, size * 8 // 7, vocabulary=10**9).split() for _ in range(200)
    ]
    texts = [
        " ".join(tokens) for pool in pools for tokens in (pool[:size], pool[-size:])
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(128)
    assert np.mean(sketches[0::2] == sketches[1::2]) == pytest.approx(0.75, abs=0.015)
    assert not (sketches[:-2] == sketches[2:]).any()


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(5)

    def mutate_text(text: str, n_edits: int) -> str:
        tokens = text.split()
        for i in rng.sample(range(len(tokens)), n_edits):
            tokens[i] = random_text(rng, 1)
        return " ".join(tokens)

    base = random_text(rng, 90)
    sliding_tokens = random_text(rng, 400).split()
    shared_prefix = random_text(rng, 60)
    # Marginally similar variants of a base text not in the corpus, plus near-duplicates of some.
    texts = [mutate_text(base, rng.randrange(1, 5)) for _ in range(120)]
    texts += [mutate_text(text, 1) for text in texts[:30]]
    texts += [" ".join(sliding_tokens[i : i + 74]) for i in range(0, 300, 10)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randrange(4, 30))}" for _ in range(60)
    ]
    texts += [base.upper()[:200]] * 40 + [
        "a b",
        "A\tb",
        "b a",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x",
    ]
    rng.shuffle(texts)
    corpus = dict(enumerate(texts, -50))

    clusters_df = cluster_near_duplicates(
        documents(spark, corpus.items()), SimilarityConfig(tile_shingles=1500)
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(corpus)


def test_long_text_with_few_shingles_clusters_with_many_short_texts(spark):
    phrase = random_text(random.Random(1), 40)
    corpus = {0: f"{phrase} " * 2000} | {n: f"{phrase} end{n}" for n in range(1, 100)}
    clusters_df = cluster_near_duplicates(documents(spark, corpus.items()))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(corpus)


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    text = random_text(rng, 30)
    long_text = random_text(rng, 150_000)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, "other"),
        (3, None),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, ""),
        (7, long_text),
        (8, f"{random_text(rng, 20_000)} {long_text}"),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_clashing_columns_preserved(deduplicated_rows)
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated_rows) == [
        *((0, text), (1, text), (1, text), (2, "other")),
        *((3, None), (4, None), (5, ""), (6, ""), (7, long_text)),
    ]
