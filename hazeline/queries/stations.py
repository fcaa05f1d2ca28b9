"""Queries for the station catalog and the health of the stations supplying raw readings.

``as_of`` is the UTC timestamp of the catalog snapshot.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.config import ACTIVE_WITHIN, CATALOG_AS_OF
from hazeline.operators import sites, station_health, stations
from hazeline.plans import upserts
from hazeline.queries.inputs import load_payloads
from hazeline.schemas import RAW_AIR, REGISTRY, STATIONS
from hazeline.sources.store import create_scratch_store
from hazeline.sources.tables import load


def active_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = CATALOG_AS_OF
) -> DataFrame:
    """Return the stations that reported in the week before the catalog snapshot."""
    return stations.active_stations(
        load(spark, data_dir, STATIONS), as_of, ACTIVE_WITHIN
    )


def stations_near(
    spark: SparkSession, data_dir: str, as_of: datetime = CATALOG_AS_OF
) -> DataFrame:
    """Return the PM2.5 stations within 25 km of each city, marked as active or stale."""
    nearby = stations.stations_near(*_load_registry_and_catalog(spark, data_dir))
    return stations.mark_active(nearby, as_of).drop("name", "last_seen_utc")


def discover_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's 20 nearest PM2.5 stations within 25 km, with last-seen timestamps."""
    return stations.discover_stations(*_load_registry_and_catalog(spark, data_dir))


def top_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = CATALOG_AS_OF
) -> DataFrame:
    """Find the nearest stations as in ``discover_stations``, considering only active ones."""
    active = active_stations(spark, data_dir, as_of)
    return stations.discover_stations(load(spark, data_dir, REGISTRY), active)


def select_city_station(
    spark: SparkSession, data_dir: str, as_of: datetime = CATALOG_AS_OF
) -> DataFrame:
    """Recommend a primary and a backup station for each city."""
    return stations.select_city_station(
        *_load_registry_and_catalog(spark, data_dir), as_of
    )


def audit_registry(
    spark: SparkSession, data_dir: str, as_of: datetime = CATALOG_AS_OF
) -> DataFrame:
    """Check that each configured station exists, measures PM2.5, is active and is near its city."""
    return stations.audit_registry(*_load_registry_and_catalog(spark, data_dir), as_of)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located catalog stations into sites and return each station's site."""
    return sites.colocated_station_groups(load(spark, data_dir, STATIONS))


def refresh_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed station responses into a stored catalog and return the updated catalog."""
    store = create_scratch_store(spark)
    upserts.import_stations(load(spark, data_dir, STATIONS), store)
    return upserts.refresh_station_catalog(load_payloads(spark, data_dir), store)


def station_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per city and poll, falling back to a backup station when needed."""
    raw_air = load(spark, data_dir, RAW_AIR)
    registry = load(spark, data_dir, REGISTRY)
    return station_health.station_failover(raw_air, registry)


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for every station that has supplied readings for a city."""
    raw_air = load(spark, data_dir, RAW_AIR)
    registry = load(spark, data_dir, REGISTRY)
    return station_health.station_scorecard(raw_air, registry)


def frozen_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least one day in which a station returned no new measurement."""
    return station_health.find_frozen_stations(load(spark, data_dir, RAW_AIR))


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a station reported the same value with advancing timestamps."""
    return station_health.find_stuck_value_runs(load(spark, data_dir, RAW_AIR))


def station_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily mean with its city's median."""
    return station_health.station_peer_deviation(load(spark, data_dir, RAW_AIR))


def _load_registry_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, REGISTRY), load(spark, data_dir, STATIONS)
