"""Cluster colocated catalog entries with different station ids into sites.

Pairwise comparison of nearby stations would be quadratic at a dense site. Instead, space is split
into grid cells small enough that all stations in a cell are linked. Neighbouring cells are merged
if any pair across them is linked, which a sample pair usually confirms or their bounding boxes
rule out. Unresolved cell pairs are compared exhaustively if one is small, and subdivided otherwise.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
)

from hazeline.config import SAME_SITE_M
from hazeline.functions.geo import AXES, chord_m, grid_cell, has_position, to_point
from hazeline.functions.logic import null_as_false
from hazeline.functions.numeric import descending_sort_key
from hazeline.operators.components import connected_components
from hazeline.operators.joins import grid_join, join_summary
from hazeline.sources.scratch import materialize

# With at most this many distinct points in one of the cells, an exhaustive comparison is linear.
_SMALL_CELL_THRESHOLD = 32
# After this many subdivisions, cells are far smaller than the precision of any coordinate.
_MAX_SUBDIVISIONS = 32
# Cells more than this many steps apart on an axis are beyond the link distance.
_NEIGHBOUR_STEPS = 2


def colocated_station_groups(
    stations: DataFrame, max_distance_m: float = SAME_SITE_M
) -> DataFrame:
    """Group stations into sites, transitively linking those at most ``max_distance_m`` apart.

    Each station gets its site's id (the lowest station id), size and most recently seen member.
    """
    members = _with_site_label(stations, chord_m(max_distance_m))
    recency = struct("last_seen_utc", descending_sort_key(col("location_id")))
    sites = members.groupBy("label").agg(
        F.min("location_id").alias("site_id"),
        count("*").alias("site_size"),
        max_by("location_id", recency).alias("freshest_location_id"),
    )
    return join_summary(members, sites, ["label"]).drop("label", "last_seen_utc")


def _with_site_label(stations: DataFrame, max_chord_m: float) -> DataFrame:
    cell_size = 0.99 * max_chord_m / math.sqrt(3)
    coords = col("latitude"), col("longitude")
    located = stations.where(has_position(*coords)).withColumn(
        "point", to_point(*coords)
    )
    with_cell = located.withColumn("cell", grid_cell(col("point"), cell_size)).select(
        "*", "cell.*"
    )
    cell_nodes = with_cell.groupBy(*AXES).agg(F.min("location_id").alias("node"))
    with_node = materialize(
        join_summary(with_cell, cell_nodes, AXES).select(
            "location_id", "last_seen_utc", "node", "point"
        )
    )

    points = with_node.select("node", "point").distinct()
    components = connected_components(
        _find_linked_cells(points, cell_size, max_chord_m)
    )
    labelled = with_node.join(components, "node", "left").select(
        "location_id", "last_seen_utc", coalesce("component", "node").alias("label")
    )
    unlocated = stations.where(~null_as_false(has_position(*coords))).select(
        "location_id", "last_seen_utc", col("location_id").alias("label")
    )
    return materialize(labelled.unionByName(unlocated))


def _find_linked_cells(
    points: DataFrame, cell_size: float, max_chord_m: float
) -> DataFrame:
    """Return the edges ``(a, b)`` between linked cells, each identified by its ``node``."""
    boxes = _build_bounding_boxes(points, cell_size)
    a, b = col("a"), col("b")
    pairs = grid_join(
        boxes.toDF("a"), a["cell"], boxes.toDF("b"), b["cell"], _NEIGHBOUR_STEPS
    )
    pairs = pairs.where(a["node"] < b["node"])

    samples_linked = _distance(a["sample"], b["sample"]) <= max_chord_m
    nodes = a["node"].alias("node_a"), b["node"].alias("node_b")
    edges = []
    for depth in range(_MAX_SUBDIVISIONS + 1):
        pairs = materialize(
            pairs.where(_min_box_distance(a, b) <= max_chord_m).select(*nodes, "a", "b")
        )
        is_small = (least(a["size"], b["size"]) <= _SMALL_CELL_THRESHOLD) | lit(
            depth == _MAX_SUBDIVISIONS
        )
        matched_pairs = _join_linked_points(
            pairs.where(~samples_linked & is_small), points, cell_size, max_chord_m
        )
        edges.append(
            pairs.where(samples_linked)
            .unionByName(matched_pairs)
            .select("node_a", "node_b")
        )

        unresolved = pairs.where(~samples_linked & ~is_small)
        if unresolved.isEmpty():
            break
        cell_size /= 2
        unresolved = unresolved.join(
            edges[-1].distinct(), ["node_a", "node_b"], "left_anti"
        )
        pairs = _subdivide_box_pairs(
            unresolved, _build_bounding_boxes(points, cell_size)
        )
    return reduce(DataFrame.union, edges).toDF("a", "b")


def _build_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Build one ``box`` per grid cell with its point count, a sample point and the points' bounds."""
    point = col("point")
    cells = points.groupBy("node", grid_cell(point, cell_size).alias("cell")).agg(
        count("*").alias("size"),
        F.min(point).alias("sample"),
        struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
    )
    return cells.select(struct("*").alias("box"))


def _subdivide_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace both boxes of each pair with their child boxes at half the cell size."""
    for side in "ab":
        is_child = col(side)["cell"] == grid_cell(col("box")["cell"], 2)
        pairs = (
            pairs.join(child_boxes, is_child).drop(side).withColumnRenamed("box", side)
        )
    return pairs.select("a", "b")


def _join_linked_points(
    pairs: DataFrame, points: DataFrame, cell_size: float, max_chord_m: float
) -> DataFrame:
    """Return each box pair once per pair of linked points across the two boxes."""
    point_pairs = pairs
    for side in "ab":
        members = points.select(col("point").alias(f"point_{side}"))
        is_in_cell = col(side)["cell"] == grid_cell(col(f"point_{side}"), cell_size)
        point_pairs = point_pairs.join(members, is_in_cell)
    is_linked = _distance(col("point_a"), col("point_b")) <= max_chord_m
    return point_pairs.where(is_linked).select(*pairs.columns)


def _distance(p: Column, q: Column) -> Column:
    return _vector_norm([p[axis] - q[axis] for axis in AXES])


def _min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum possible distance between a point in box ``a`` and a point in box ``b``."""
    return _vector_norm(
        [
            greatest(
                a["low"][axis] - b["high"][axis],
                b["low"][axis] - a["high"][axis],
                lit(0),
            )
            for axis in AXES
        ]
    )


def _vector_norm(vector: list[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)
