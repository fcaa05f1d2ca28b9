"""Group dense stations into small patches so a spatial search can accept or prune whole patches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    floor,
    lit,
    shiftright,
    size,
    struct,
    transform,
)

from hazeline.functions.geo import (
    distance_m,
    grid_cell,
    has_position,
    to_point,
    z_order_key,
)
from hazeline.operators.ordering import number_rows
from hazeline.sources.scratch import materialize

DENSE_CELL_THRESHOLD = 2000
MAX_PATCH_SIZE = 64

_CELLS_PER_RADIUS = 8


def has_dense_cell(stations: DataFrame, radius_m: float) -> bool:
    """Return whether any radius-wide grid cell has more than ``DENSE_CELL_THRESHOLD`` stations."""
    coords = (col("latitude"), col("longitude"))
    cells = stations.where(has_position(*coords)).groupBy(
        grid_cell(to_point(*coords), radius_m + 1)
    )
    return not cells.count().where(col("count") > DENSE_CELL_THRESHOLD).isEmpty()


def max_spread_m(radius_m: float) -> float:
    """Return an upper bound on patch spread, larger than the diagonal of a patch's grid cell."""
    return 2 * (radius_m + 1) / _CELLS_PER_RADIUS


def group_into_patches(
    stations: DataFrame, radius_m: float, max_size: int = MAX_PATCH_SIZE
) -> DataFrame:
    """Return one row per patch with its ``members``, a position and their ``spread_m`` around it.

    A patch holds up to ``max_size`` consecutive stations on a Z-order curve, so denser areas yield
    more compact patches. If no cell is dense, each station forms its own patch.
    """
    coords = (col("latitude"), col("longitude"))
    located = stations.where(has_position(*coords)).select(
        *coords, struct("*").alias("station")
    )
    if not has_dense_cell(stations, radius_m):
        singletons = located.select(*coords, array("station").alias("members"))
        return singletons.withColumn("spread_m", lit(0.0))

    sort_keys = [z_order_key(*coords), "station.location_id"]
    numbered = number_rows(located, sort_keys, "place", start=0).rows
    cell = grid_cell(to_point(*coords), (radius_m + 1) / _CELLS_PER_RADIUS)
    middle_member = col("members")[shiftright(size("members"), 1)]
    distances = transform(
        "members",
        lambda member: distance_m(*coords, member["latitude"], member["longitude"]),
    )
    return materialize(
        numbered.groupBy(cell, floor(col("place") / max_size))
        .agg(collect_list("station").alias("members"))
        .select(
            *(middle_member[name].alias(name) for name in ("latitude", "longitude")),
            "members"
        )
        # Add 1 mm of tolerance for rounding error in the triangle inequality.
        .withColumn("spread_m", array_max(distances) + 0.001)
    )
