"""Compute connected components by randomized contraction.

Each node is merged into the node with the lowest hash among itself and its neighbours. This shrinks
the graph by a constant factor per iteration regardless of its shape, so even a long chain converges
in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hazeline.sources.scratch import materialize_as_parquet

_PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the undirected edge list ``(a, b)`` with its connected ``component``.

    Each label is the id of a node in that component, so it never collides with an id outside it.
    """
    edges = materialize_as_parquet(_normalize_edges(edges), "edges")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize_as_parquet(
            _select_merge_targets(edges, turn=len(mappings)), "merges"
        )
        mappings.append(mapping)
        edges = materialize_as_parquet(
            _normalize_edges(relabel(relabel(edges, "a", mapping), "b", mapping)),
            "edges",
        )

    if not mappings:
        return edges.toDF("node", "component")
    # Later mappings cover fewer nodes, so resolve them first.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their merge targets, leaving unmapped ids unchanged."""
    joined = df.join(mapping.toDF("_from", "_to"), col(column) == col("_from"), "left")
    return joined.withColumn(column, coalesce("_to", column)).drop("_from", "_to")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _select_merge_targets(edges: DataFrame, turn: int) -> DataFrame:
    # Two iterations with the same hash order contract a star graph of any size, whereas reseeding
    # the hash would only halve it.
    rank_a, rank_b = (
        xxhash64(lit(turn // _PASSES_PER_ORDER), endpoint) for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("component"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(
        min_by("component", "rank").alias("component")
    )
