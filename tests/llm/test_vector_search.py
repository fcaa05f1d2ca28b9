"""Test pruned top-k vector search against brute-force search."""

import numpy as np
import pytest

from hazeline.llm.vector_search import (
    INNER_PRODUCT,
    SEGMENT_LENGTHS,
    SQUARED_DISTANCE,
    segment_statistics,
    top_k,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import with_clashing_columns


def vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def test_distance_lower_bounds_tighten_with_shorter_segments():
    left, right = np.random.default_rng(0).normal(size=(2, 500, 64))
    bounds = [
        np.square(
            segment_statistics(left, length) - segment_statistics(right, length)
        ).sum(axis=1)
        for length in (*SEGMENT_LENGTHS, 1)
    ]
    assert (np.diff(bounds, axis=0) > 0).all()
    assert np.allclose(bounds[-1], np.square(left - right).sum(axis=1))


@pytest.mark.parametrize("metric", [INNER_PRODUCT, SQUARED_DISTANCE])
@pytest.mark.parametrize("kind", ["ties", "smooth"])
def test_top_k_matches_brute_force_search(spark, metric, kind):
    steps = np.random.default_rng(1).integers(-1, 2, (900, 5 if kind == "ties" else 70))
    matrix = steps if kind == "ties" else steps.cumsum(axis=1)
    corpus = vectors(spark, enumerate(matrix.tolist()))
    result = top_k(corpus.where("vec_id % 2 = 0"), corpus, 4, metric, block_rows=400)

    expected = []
    for query_id in range(0, 900, 2):
        products = matrix @ matrix[query_id]
        distances = np.square(matrix - matrix[query_id]).sum(axis=1)
        scores, sign = (products, -1) if metric == INNER_PRODUCT else (distances, 1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(sign * scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_sorted_rows(result) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [9.0]),
        (2, []),
        (3, [-1.0, 0.0, 7.0]),
    ]
    rows += [(4, None), (5, [None, 1.0]), (6, [np.nan]), (7, [-np.inf]), (None, [1.0])]
    corpus = with_clashing_columns(vectors(spark, rows, "float"))
    queries = corpus.where("vec_id IN (0, 4, 5, 6, 7)")
    assert collect_sorted_rows(top_k(queries, corpus, 5)) == [
        (0, 1, 1, 0.5),
        (0, 2, 2, 0),
        (0, 3, 3, -1),
    ]
    assert collect_sorted_rows(top_k(queries, corpus, 1, exclude_self=False)) == [
        (0, 1, 0, 5)
    ]
    assert top_k(queries, corpus.limit(0), 5).isEmpty()
    assert top_k(queries.limit(0), corpus, 5).isEmpty()


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [
        (0, [2**31, 1]),
        (1, [2**31, 0]),
        (2, [2**31, 1]),
        (3, [2**62, 0]),
        (4, [-(2**63), 0]),
    ]
    corpus = vectors(spark, rows)
    assert collect_sorted_rows(
        top_k(corpus.where("vec_id = 0"), corpus, 4), "rank", "vec_id", "score"
    ) == [
        (1, 3, 2**63 - 1),
        (2, 2, 2**62 + 1),
        (3, 1, 2**62),
        (4, 4, 1 - 2**63),
    ]
