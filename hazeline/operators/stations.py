"""Discover, select and audit the monitoring stations for each city."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from hazeline.config import (
    ACTIVE_WITHIN,
    PM25_PARAMETER_ID,
    SEARCH_RADIUS_M,
    STATIONS_PER_CITY,
)
from hazeline.functions.geo import distance_m, has_position, to_point
from hazeline.functions.logic import null_as_false
from hazeline.functions.times import time_literal
from hazeline.operators.joins import salted_grid_join
from hazeline.operators.patches import (
    MAX_PATCH_SIZE,
    group_into_patches,
    has_dense_cell,
    max_spread_m,
)
from hazeline.sources.scratch import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_CENTRE_COLUMNS = ["centre_latitude", "centre_longitude"]
_NEARBY_STATION_COLUMNS = ["city", "location_id", "name", "last_seen_utc", "distance_m"]


def active_stations(
    stations: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Return stations that last reported at most ``max_age`` before ``as_of`` (UTC)."""
    return stations.where(_is_active(as_of, max_age))


def stations_near(
    registry: DataFrame,
    stations: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    parameter_id: int = PM25_PARAMETER_ID,
) -> DataFrame:
    """Join each city to stations within ``radius_m`` of its centre that measure the parameter."""
    pairs = _join_within_radius(
        registry, stations.where(_has_parameter(parameter_id)), radius_m
    )
    return pairs.select(*_NEARBY_STATION_COLUMNS)


def mark_active(
    df: DataFrame, as_of: datetime, max_age: timedelta = ACTIVE_WITHIN
) -> DataFrame:
    """Add an ``is_active`` flag based on ``last_seen_utc``; null timestamps count as inactive."""
    return df.withColumn("is_active", null_as_false(_is_active(as_of, max_age)))


def top_stations(candidates: DataFrame, limit: int = STATIONS_PER_CITY) -> DataFrame:
    """Return the ``limit`` nearest stations per city with ``station_rank``; lower ids win ties."""
    return _top_n_per_group(candidates, ["city"], ["distance_m", "location_id"], limit)


def discover_stations(
    registry: DataFrame,
    stations: DataFrame,
    radius_m: float = SEARCH_RADIUS_M,
    limit: int = STATIONS_PER_CITY,
    parameter_id: int = PM25_PARAMETER_ID,
) -> DataFrame:
    """Return each city's ``limit`` nearest stations within ``radius_m`` that measure the parameter.

    In dense areas, stations are grouped into spatial patches to avoid joining a city to all of
    them. A patch with at least ``limit`` stations gives an upper bound on the distance of the last
    result, and only patches within that bound are exploded. Stations with identical coordinates
    tie for every city, so only those with the lowest ids are considered.
    """
    candidates = stations.where(_has_parameter(parameter_id))
    if not has_dense_cell(candidates, radius_m):
        return top_stations(
            stations_near(registry, candidates, radius_m, parameter_id), limit
        )

    candidates = _top_n_per_group(
        candidates, _COORDINATE_COLUMNS, ["location_id"], limit
    )
    projected = candidates.select(
        "location_id", "name", "last_seen_utc", *_COORDINATE_COLUMNS
    )
    patches = group_into_patches(projected, radius_m, max(limit, MAX_PATCH_SIZE))
    padded_radius_m = radius_m + max_spread_m(radius_m)
    distance = col("distance_m")
    spread = col("spread_m")
    upper_bound = F.min(when(size("members") >= limit, distance + spread))
    bounded_cities = materialize(
        _join_within_radius(registry, patches, padded_radius_m)
        .groupBy("city", *_CENTRE_COLUMNS)
        .agg(least(upper_bound, lit(radius_m)))
        .toDF("city", *_COORDINATE_COLUMNS, "bound")
    )
    exploded = (
        _join_within_radius(bounded_cities, patches, padded_radius_m, "bound")
        .where(distance - spread <= col("bound"))
        .select("city", *_CENTRE_COLUMNS, "bound", inline("members"))
        .withColumn("distance_m", _distance_from_centre())
    )
    return top_stations(
        exploded.where(distance <= col("bound")).select(*_NEARBY_STATION_COLUMNS), limit
    )


def select_city_station(
    registry: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    max_age: timedelta = ACTIVE_WITHIN,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Recommend a primary and a backup from each city's nearby active PM2.5 stations, by recency.

    A patch entirely within the radius contributes its size and its two most recently seen stations
    without per-station distance checks.
    """
    eligible = active_stations(stations, as_of, max_age).where(
        _has_parameter(PM25_PARAMETER_ID)
    )
    staleness = (time_literal(as_of) - col("last_seen_utc")).alias("silence")
    patches = group_into_patches(
        eligible.select(staleness, "location_id", *_COORDINATE_COLUMNS), radius_m
    )
    sorted_patches = patches.withColumn("members", sort_array("members"))

    def is_within_radius(member: Column) -> Column:
        return (
            distance_m(
                *map(col, _CENTRE_COLUMNS),
                *(member[name] for name in _COORDINATE_COLUMNS),
            )
            <= radius_m
        )

    distance = col("distance_m")
    spread = col("spread_m")
    members_if_contained = when(distance + spread <= radius_m, col("members"))
    first, second = col("first"), col("second")
    city_primary = F.min(first).over(Window.partitionBy("city"))
    recommendations = (
        _join_within_radius(registry, sorted_patches, radius_m + max_spread_m(radius_m))
        .where(distance - spread <= radius_m)
        .withColumn(
            "near",
            members_if_contained.otherwise(F.filter("members", is_within_radius)),
        )
        .select("city", size("near"), get("near", 0), get("near", 1))
        .toDF("city", "size", "first", "second")
        .withColumn("runner_up", when(first == city_primary, second).otherwise(first))
        .groupBy("city")
        .agg(
            F.sum("size").alias("candidates"),
            F.min(first)["location_id"].alias("primary_location_id"),
            F.min("runner_up")["location_id"].alias("backup_location_id"),
        )
    )
    return registry.join(recommendations, "city", "left").select(
        "city",
        coalesce("candidates", lit(0)).alias("candidates"),
        "primary_location_id",
        "backup_location_id",
        null_as_false(col("primary_location_id") == col("location_id")).alias(
            "keeps_current"
        ),
    )


def audit_registry(
    registry: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    max_age: timedelta = ACTIVE_WITHIN,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Report the first failed check for each city's configured station, or ``ok``."""
    configured = _with_centre(registry).where(col("location_id").isNotNull())
    joined = configured.join(
        stations.withColumn("listed", lit(True)), "location_id", "left"
    )
    distance = col("distance_m")
    finding = (
        when(col("listed").isNull(), "not_in_catalog")
        .when(~null_as_false(_has_parameter(PM25_PARAMETER_ID)), "no_pm25")
        .when(~null_as_false(_is_active(as_of, max_age)), "stale")
        .when(distance.isNull(), "no_coordinates")
        .when(distance > radius_m, "too_far")
        .otherwise("ok")
    )
    return joined.withColumn("distance_m", _distance_from_centre()).select(
        "city", "location_id", "last_seen_utc", "distance_m", finding.alias("finding")
    )


def _join_within_radius(
    registry: DataFrame, locations: DataFrame, radius_m: float, *extra_cols
) -> DataFrame:
    """Join ``locations`` to cities in range, adding ``city``, ``extra_cols`` and ``distance_m``."""
    centre = (col("centre_latitude"), col("centre_longitude"))
    position = (col("latitude"), col("longitude"))
    cities = (
        _with_centre(registry)
        .select("city", *centre, *extra_cols)
        .where(has_position(*centre))
    )
    valid_locations = locations.where(has_position(*position))
    # The extra metre covers rounding in the grid coordinates.
    pairs = salted_grid_join(
        cities, to_point(*centre), valid_locations, to_point(*position), radius_m + 1
    )
    with_distance = pairs.withColumn("distance_m", _distance_from_centre())
    return with_distance.where(col("distance_m") <= radius_m)


def _top_n_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``station_rank``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("station_rank", rank).where(col("station_rank") <= limit)


def _with_centre(registry: DataFrame) -> DataFrame:
    return registry.withColumnsRenamed(
        {name: f"centre_{name}" for name in _COORDINATE_COLUMNS}
    )


def _distance_from_centre() -> Column:
    return distance_m(*map(col, [*_CENTRE_COLUMNS, *_COORDINATE_COLUMNS]))


def _has_parameter(parameter_id: int) -> Column:
    return array_contains("parameter_ids", parameter_id)


def _is_active(as_of: datetime, max_age: timedelta) -> Column:
    return col("last_seen_utc") >= time_literal(as_of - max_age)
