"""Exact top-k vector search with coarse-to-fine pruning on segment statistics.

When two vectors are split into segments of length ``n``, their squared distance on each segment is
at least ``n * ((mean - mean') ** 2 + (std - std') ** 2)`` (Hwang, Han and Ahn, "A fast nearest
neighbor search algorithm by nonlinear embedding", CVPR 2012). Shorter segments give a tighter
bound. A pair is pruned at the first level whose bound is worse than the query's current k-th best
score, and exact scores are computed for the remaining candidates.

The inner product is ``(|q|**2 + |x|**2 - distance**2) / 2``, so a lower bound on the distance gives
an upper bound on the inner product.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hazeline.llm.words import enumerate_ranges
from hazeline.sources.scratch import materialize_as_parquet

INNER_PRODUCT = "inner_product"
SQUARED_DISTANCE = "squared_distance"
BLOCK_ROWS = 8192
SEGMENT_LENGTHS = (16, 4, 2)

_PAIRS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 20
_LONG = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Matches are ranked from 1 by highest
    inner product or lowest squared distance, with ties going to the smaller id. ``exclude_self``
    skips the corpus row with the query's id. Integer vectors give exact scores, clamped to the
    range of a long; other vectors give doubles.

    Both inputs are partitioned into blocks of about ``block_rows`` rows, and a task holds one block
    of each at a time. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Shorter vectors are zero-padded. For duplicate ids, the vector that sorts first is used.
    """
    if metric not in (INNER_PRODUCT, SQUARED_DISTANCE) or k < 1:
        raise ValueError(
            f"k must be positive, and metric {INNER_PRODUCT} or {SQUARED_DISTANCE}"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, corpus = (
        materialize_as_parquet(_clean_vectors(df, numeric_type), "vectors")
        for df in (queries, corpus)
    )
    n_query_blocks, n_corpus_blocks = (
        df.count() // block_rows + 1 for df in (queries, corpus)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search_cogroup(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_block(
            query_table, corpus_table.sort_by("vec_id"), k, metric, exclude_self
        )

    query_blocks = queries.withColumn("i", hash_to_block(n_query_blocks)).withColumn(
        "j", explode_block_ids(n_corpus_blocks)
    )
    corpus_blocks = corpus.withColumn(
        "i", explode_block_ids(n_query_blocks)
    ).withColumn("j", hash_to_block(n_corpus_blocks))
    rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    score = -col("cost") if metric == INNER_PRODUCT else col("cost")
    return (
        query_blocks.groupBy("i", "j")
        .cogroup(corpus_blocks.groupBy("i", "j"))
        .applyInArrow(
            search_cogroup, f"query_id long, vec_id long, cost {numeric_type}"
        )
        .select("query_id", rank.alias("rank"), "vec_id", score.alias("score"))
        .where(col("rank") <= k)
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled to preserve each vector's norm.

    The distance between two output rows is a lower bound on the distance between their vectors.
    """
    segments = vectors.astype(float).reshape(
        len(vectors), vectors.shape[1] // segment_length, segment_length
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(
        segment_length
    )


@dataclass(frozen=True)
class _Block:
    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, n_dims: int) -> "_Block":
        embeddings = table["embedding"].combine_chunks()
        values = embeddings.flatten().to_numpy()
        vectors = np.zeros((len(embeddings), n_dims), values.dtype)
        vectors[enumerate_ranges(embeddings.value_lengths().to_numpy())] = values
        levels = [segment_statistics(vectors, length) for length in SEGMENT_LENGTHS]
        return cls(
            table["vec_id"].to_numpy(),
            vectors,
            np.square(levels[0]).sum(axis=1),
            levels,
        )


def _clean_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    embedding = col("embedding").cast(f"array<{numeric_type}>")
    is_finite = forall(
        embedding, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return (
        vectors.where(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(embedding).alias("embedding"))
    )


def _search_block(
    query_table: pa.Table,
    corpus_table: pa.Table,
    k: int,
    metric: str,
    exclude_self: bool,
) -> pa.Table:
    """Return each query's ``k`` rows of lowest cost (squared distance or negated inner product)."""
    vector_lengths = (
        table["embedding"].combine_chunks().value_lengths()
        for table in (query_table, corpus_table)
    )
    max_length = max(lengths.to_numpy().max(initial=1) for lengths in vector_lengths)
    n_dims = max_length + -max_length % SEGMENT_LENGTHS[0]
    queries = _Block.of(query_table, n_dims)
    corpus = _Block.of(corpus_table, n_dims)

    top_matches = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, corpus.vectors.dtype),
    ]
    thresholds = np.full(len(queries.ids), np.inf)
    start = 0
    while start < len(corpus.ids) and len(queries.ids):
        # Start with small batches, since little can be pruned until good matches are found.
        stop = min(
            start + min(start + k, _PAIRS_PER_BATCH // len(thresholds)) + 1,
            len(corpus.ids),
        )
        query_idx, corpus_idx = _prune_candidates(
            queries, corpus, slice(start, stop), thresholds, metric
        )
        if exclude_self:
            ids_differ = queries.ids[query_idx] != corpus.ids[corpus_idx]
            query_idx, corpus_idx = query_idx[ids_differ], corpus_idx[ids_differ]
        cost = _exact_costs(queries, corpus, query_idx, corpus_idx, metric)
        candidates = [
            column[cost <= thresholds[query_idx]]
            for column in (query_idx, corpus_idx, cost)
        ]
        query_idx, corpus_idx, cost = map(np.append, top_matches, candidates)
        order = np.lexsort((corpus_idx, cost, query_idx))
        rank = enumerate_ranges(np.bincount(query_idx))[1]
        thresholds[query_idx[order[rank == k - 1]]] = cost[order[rank == k - 1]]
        top_matches = [
            column[order[rank < k]] for column in (query_idx, corpus_idx, cost)
        ]
        start = stop
    query_idx, corpus_idx, cost = top_matches
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": corpus.ids[corpus_idx],
            "cost": cost,
        }
    )


def _prune_candidates(
    queries: _Block, corpus: _Block, batch: slice, thresholds: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose cost lower bound is within the query's threshold at every level."""
    corpus_squared_norms = corpus.squares[batch]
    # Add a tolerance well above the bound's rounding error so that ties are never pruned.
    thresholds = (thresholds + 1e-9 * (queries.squares + corpus_squared_norms.max()))[
        :, None
    ]
    # The statistics preserve norms, so either bound reduces to a minimum on their dot product.
    if metric == SQUARED_DISTANCE:
        min_products = (
            queries.squares[:, None] + corpus_squared_norms - thresholds
        ) / 2
    else:
        min_products = np.broadcast_to(
            -thresholds, (len(thresholds), len(corpus_squared_norms))
        )

    is_candidate = np.ones(min_products.shape, bool)
    for query_stats, corpus_stats in zip(queries.levels, corpus.levels, strict=True):
        # A full matrix multiplication is cheaper than gathering pairs, unless few remain.
        if np.count_nonzero(is_candidate) * query_stats.shape[1] > is_candidate.size:
            is_candidate &= query_stats @ corpus_stats[batch].T >= min_products
        else:
            query_idx, corpus_idx = np.nonzero(is_candidate)
            products = np.einsum(
                "ij,ij->i", query_stats[query_idx], corpus_stats[batch][corpus_idx]
            )
            is_candidate[query_idx, corpus_idx] = (
                products >= min_products[query_idx, corpus_idx]
            )
    query_idx, corpus_idx = np.nonzero(is_candidate)
    return query_idx, corpus_idx + batch.start


def _exact_costs(
    queries: _Block,
    corpus: _Block,
    query_idx: np.ndarray,
    corpus_idx: np.ndarray,
    metric: str,
) -> np.ndarray:
    dtype = corpus.vectors.dtype
    n_dims = corpus.vectors.shape[1]
    costs = np.empty(len(query_idx), dtype)
    batch_size = _COMPONENTS_PER_BATCH // n_dims + 1
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        left = queries.vectors[query_idx[batch]]
        right = corpus.vectors[corpus_idx[batch]]
        squared_norm_bound = (
            queries.squares[query_idx[batch]].max()
            + corpus.squares[corpus_idx[batch]].max()
        )
        may_overflow = dtype.kind == "i" and squared_norm_bound > _LONG.max / 4
        if may_overflow:
            left = left.astype(object)
            right = right.astype(object)
        terms = (left - right) ** 2 if metric == SQUARED_DISTANCE else -left * right
        total = terms.sum(axis=1)
        costs[batch] = np.clip(total, -_LONG.max, _LONG.max) if may_overflow else total
    return costs
