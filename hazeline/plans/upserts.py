"""Maintain tables incrementally by upserting each load into the affected partitions."""

from functools import partial

from pyspark.sql import DataFrame

from hazeline.operators import accounting, catalog, marts, measurements, totals
from hazeline.operators.joins import filter_join
from hazeline.operators.totals import CITY_DAY_KEY
from hazeline.plans.day_totals import apply_changes_to_totals
from hazeline.schemas import RAW_AIR, STATIONS, require_schema
from hazeline.session import run_concurrently
from hazeline.sources.loads import Loads, take_changes
from hazeline.sources.parts import PartitionedTable, by_bucket, by_date
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Store

MEASUREMENTS = PartitionedTable(
    "measurements", measurements.MEASUREMENT_KEY, {"recorded_at": by_date}
)
UNIDENTIFIED_ROWS = PartitionedTable(
    "unidentified_rows", ["inserted_at", "id"], {"inserted_at": by_date}
)
INCREMENTAL_TRENDS = PartitionedTable(
    "incremental_trends", CITY_DAY_KEY, {"reading_date": by_date}
)
CATALOG = PartitionedTable(STATIONS, ["location_id"], {"location_id": by_bucket})


def upsert_measurements(load: DataFrame, store: Store) -> None:
    """Upsert a load of raw air rows into the deduplicated measurements table.

    Rows missing a city, station or timestamp go to ``unidentified_rows``. The upsert is idempotent,
    and loads may arrive in any order.
    """
    unidentified = require_schema(load, RAW_AIR).where(
        ~measurements.has_measurement_key()
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            [
                partial(_merge_measurements, commit, load),
                partial(UNIDENTIFIED_ROWS.upsert, commit, unidentified),
            ],
        )


def update_trends(raw_air: Loads, store: Store) -> DataFrame:
    """Merge unprocessed loads into the stored trends, including late data of any age.

    Only the affected date partitions are written, and a rerun writes nothing. Returns the full
    table with the ``outcome`` of this update for each city-day.
    """
    table_name = INCREMENTAL_TRENDS.name
    prior_snapshot = store.snapshot()
    with store.commit() as commit:
        if changes := take_changes(commit, table_name, raw_air):
            affected_keys = apply_changes_to_totals(
                commit, INCREMENTAL_TRENDS, raw_air, changes, _totals_to_trends
            )
        else:
            affected_keys = commit.read(table_name, [])
    trends = commit.read(table_name).select(
        *CITY_DAY_KEY, "avg_pm25", "max_pm25", "num_readings", "likely_sensor_error"
    )
    prior_trends = (
        prior_snapshot.read(table_name)
        if table_name in prior_snapshot
        else affected_keys.limit(0)
    )
    changed = filter_join(trends, affected_keys, CITY_DAY_KEY, "semi")
    outcomes = {
        "kept": filter_join(trends, affected_keys, CITY_DAY_KEY, "anti"),
        "updated": filter_join(changed, prior_trends, CITY_DAY_KEY, "semi"),
        "inserted": filter_join(changed, prior_trends, CITY_DAY_KEY, "anti"),
    }
    return accounting.stack(outcomes, label="outcome").select(
        *trends.columns, "outcome"
    )


def import_stations(stations: DataFrame, store: Store) -> None:
    """Upsert a provider's station catalog into the store by ``location_id``."""
    with store.commit() as commit:
        CATALOG.upsert(commit, require_schema(stations, STATIONS))


def refresh_station_catalog(payloads: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest station responses into the stored catalog; stations are never deleted.

    Returns the full catalog with the ``outcome`` of this refresh for each station.
    """
    with store.commit() as commit:
        updates = catalog.extract_station_updates(payloads)
        changed = materialize(catalog.apply_updates(commit.read(STATIONS), updates))
        CATALOG.upsert(commit, changed.drop("outcome"))
    outcomes = changed.select("location_id", "outcome")
    return (
        store.read(STATIONS)
        .join(outcomes, "location_id", "left")
        .fillna({"outcome": "kept"})
    )


def _merge_measurements(commit: Commit, load: DataFrame) -> None:
    versions = MEASUREMENTS.with_stored(
        commit, measurements.to_measurement_versions(load)
    )
    MEASUREMENTS.upsert(commit, materialize(measurements.merge_versions(versions)))


def _totals_to_trends(day_totals: DataFrame) -> DataFrame:
    """Derive trends from totals, retaining the sums and counts for later incremental merges."""
    mean = totals.mean_of("pm25").cast("double")
    return marts.pollution_trends(day_totals.withColumn("avg_pm25", mean))
