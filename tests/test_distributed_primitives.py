"""Check distributed row numbering, medians and spatial searches against brute-force results."""

import math
import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lit, spark_partition_id

from hazeline.functions.geo import EARTH_RADIUS_M
from hazeline.operators.components import connected_components
from hazeline.operators.medians import exact_median
from hazeline.operators.ordering import number_rows, order_series, rank_ties
from hazeline.operators.sites import colocated_station_groups
from hazeline.operators.stations import (
    discover_stations,
    select_city_station,
    stations_near,
)
from tests.builders import registry, stations
from tests.compare import collect_rows, session_settings, collect_sorted_rows

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_rows_are_numbered_across_partitions(spark):
    numbered, row_count = number_rows(
        spark.range(1000), [desc("id")], "number", start=5
    )
    assert row_count == 1000
    assert numbered.select(spark_partition_id()).distinct().count() > 1
    assert collect_rows(numbered) == [(999 - n, 5 + n) for n in range(1000)]


def test_ties_share_rank_across_partitions(spark):
    levels = [None] * 3 + [7] * 400 + list(range(200))
    df = spark.createDataFrame(list(enumerate(levels)), "key int, level int")
    numbered = number_rows(df, [desc_nulls_first("level"), "key"], "rank").rows
    ranked = rank_ties(numbered, "level", "rank")
    preceding_counts = [
        0 if v is None else sum(w is None or w > v for w in levels) for v in levels
    ]
    assert collect_sorted_rows(ranked, "key", "rank") == [
        (key, n + 1) for key, n in enumerate(preceding_counts)
    ]


def test_series_are_ordered_by_code_point_with_nulls_last(spark):
    expected = [("B", 1), ("B", None), ("a", 1), ("ﬁ", 1), ("🌲", 1), (None, 1)]
    df = spark.createDataFrame(expected[::-1], "city string, reading_date int")
    assert collect_rows(order_series(df)) == expected


def test_medians_are_exact(spark):
    rng = random.Random(1)
    pools = [
        [-5.0, -0.0, 0.0, 1e9],
        [7.0],
        [50 + n / 1e4 for n in range(99)],
        range(-900, 900),
    ]
    sizes = (1, 2, 3, 4, 301, 302)
    groups = [
        [float(v) for v in rng.choices(pool, k=size)]
        for pool in pools
        for size in sizes
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    medians = exact_median(
        spark.createDataFrame(rows, "number int, v double"), ["number"], "v"
    )
    assert collect_sorted_rows(medians) == [
        (n, len(g), statistics.median(g)) for n, g in enumerate(groups)
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = spark.range(500).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    star = spark.range(1001, 3000).select(lit(1000).alias("a"), col("id").alias("b"))
    components = connected_components(chain.union(star)).groupBy("component")
    component_stats = components.agg(
        F.min("node").alias("first"), F.count("*").alias("nodes")
    )
    assert collect_sorted_rows(component_stats, "first", "nodes") == [
        (0, 501),
        (1000, 2000),
    ]


def pairwise_distances(origins, positions) -> np.ndarray:
    (from_lat, from_lon), (lat, lon) = (
        np.radians(origins).T[:, :, None],
        np.radians(positions).T,
    )
    lon_term = np.cos(from_lat) * np.cos(lat) * np.sin((from_lon - lon) / 2) ** 2
    haversine = np.sin((from_lat - lat) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def test_pruned_station_search_matches_brute_force(spark):
    rng = random.Random(3)
    positions = [
        (rng.gauss(10, 200 * DEGREES_PER_METRE), rng.gauss(70, 200 * DEGREES_PER_METRE))
        for _ in range(4000)
    ]
    positions += [(10.1, 70.0)] * 2500 + [(10.4, 70.0), (10.45, 70.0)]
    centres = [(10 + lat_offset / 100, 70.0) for lat_offset in (0, 1, 3, 9, 30, 40, 90)]
    cities = registry(
        spark, [(str(i), None, None, *centre) for i, centre in enumerate(centres)]
    )
    catalog = stations(
        spark,
        [(location_id, *position) for location_id, position in enumerate(positions)],
    )

    expected = [
        (str(city), rank, station)
        for city, distances in enumerate(pairwise_distances(centres, positions))
        for rank, station in enumerate(
            np.argsort(distances, kind="stable")[:20], start=1
        )
        if distances[station] <= 25_000
    ]
    actual = discover_stations(cities, catalog)
    assert (
        collect_sorted_rows(actual, "city", "station_rank", "location_id") == expected
    )


@pytest.mark.parametrize("away_m", [0, 15_000, 25_000])
def test_skewed_spatial_join_is_balanced_and_complete(spark, away_m):
    rng = np.random.default_rng(away_m)
    as_of = datetime(2026, 7, 14)
    positions = rng.normal((10, 70), 1000 * DEGREES_PER_METRE, (12_000, 2)).tolist()
    centres = rng.normal(
        (10 + away_m * DEGREES_PER_METRE, 70), 1000 * DEGREES_PER_METRE, (600, 2)
    ).tolist()
    staleness_hours = rng.integers(0, 100, len(positions))
    last_seen = [as_of - timedelta(hours=hours) for hours in staleness_hours.tolist()]
    cities = registry(
        spark, [(f"{n:03}", None, None, *centre) for n, centre in enumerate(centres)]
    )
    catalog = stations(
        spark, [(n, *position, last_seen[n]) for n, position in enumerate(positions)]
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_counts = collect_rows(
            stations_near(cities, catalog).groupBy(spark_partition_id()).count()
        )
        candidates = discover_stations(cities, catalog)
        nearest = collect_sorted_rows(candidates, "city", "station_rank", "location_id")
        selected = collect_sorted_rows(select_city_station(cities, catalog, as_of))

    distances = pairwise_distances(centres, positions)
    within_radius = distances <= 25_000
    assert sum(count for _, count in partition_counts) == within_radius.sum()
    assert max(count for _, count in partition_counts) <= within_radius.sum() / 10
    assert nearest == [
        (f"{city:03}", rank, station)
        for city, order in enumerate(np.argsort(distances)[:, :20])
        for rank, station in enumerate(order[within_radius[city, order]], start=1)
    ]
    by_recency = np.argsort(staleness_hours, kind="stable")
    assert selected == [
        (
            f"{city:03}",
            mask.sum(),
            *[*by_recency[mask[by_recency]][:2], None, None][:2],
            False,
        )
        for city, mask in enumerate(within_radius)
    ]


def brute_force_sites(positions) -> list[int]:
    adjacency = pairwise_distances(positions, positions) <= 100
    site_ids = np.arange(len(positions))
    while (
        (min_ids := np.where(adjacency, site_ids, len(site_ids)).min(axis=1))
        != site_ids
    ).any():
        site_ids = min_ids
    return site_ids.tolist()


def test_dense_sites_are_grouped_with_centimetre_precision(spark):
    rng = random.Random(2)
    positions = []
    # Use pairs of dense diagonal lines of stations so bounding boxes cannot determine connectivity.
    for longitude, gap_m in (
        (10, 100.05),
        (20, 99.95),
        (180 - 30 * DEGREES_PER_METRE, 99.95),
    ):
        for shift_m in (0, gap_m / math.sqrt(2)):
            for offset_m in (rng.uniform(0, 25) for _ in range(200)):
                station_lon = longitude + (offset_m + shift_m) * DEGREES_PER_METRE
                positions.append(
                    (
                        (offset_m - shift_m) * DEGREES_PER_METRE,
                        (station_lon + 180) % 360 - 180,
                    )
                )
    positions += [(45, 45)] * 300 + [
        (90 - 40 * DEGREES_PER_METRE, longitude) for longitude in (0, 180)
    ]

    catalog = stations(
        spark,
        [(location_id, *position) for location_id, position in enumerate(positions)],
    )
    expected = brute_force_sites(positions)
    assert len(set(expected)) == 6
    sites = colocated_station_groups(catalog)
    assert collect_sorted_rows(sites, "location_id", "site_id") == list(
        enumerate(expected)
    )
