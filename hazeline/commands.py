"""Batch and streaming jobs exposed by the CLI, run against a data directory and a store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeline.config import HOLDOUT_FROM, RECENT_SINCE
from hazeline.learning.examples import build_daily_features, build_next_day_examples
from hazeline.plans import (
    backup,
    dashboard,
    feed,
    ingest,
    models,
    raw_tables,
    scheduled,
    training,
    upserts,
    warehouses,
)
from hazeline.schemas import (
    DUMP_LINES,
    PAYLOADS,
    RAW_AIR,
    RAW_TABLES,
    RAW_WEATHER,
    REGISTRY,
    SENSOR_FEED,
    STATIONS,
    require_schema,
)
from hazeline.sources import jdbc
from hazeline.sources.dump_files import read_lines
from hazeline.sources.loads import Loads
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Store
from hazeline.sources.tables import (
    load,
    load_with_file_schema,
    load_raw_tables,
    resolve_table_path,
    read_table_stream,
)
from hazeline.streaming import daily, monitors
from hazeline.streaming import ingest as live_ingest


@dataclass(frozen=True)
class Workspace:
    """Input directory, output store and options for a batch or streaming job."""

    spark: SparkSession
    data_dir: str
    store: Store
    dump_dir: str | None = None
    since: date = RECENT_SINCE
    holdout_from: date = HOLDOUT_FROM
    every: timedelta | None = None
    files_per_batch: int | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table, preferring the store's version so that jobs can be chained."""
        snapshot = self.store.snapshot()
        if name in snapshot:
            return require_schema(snapshot.read(name), name)
        return load(self.spark, self.data_dir, name)

    def loads(self, name: str) -> Loads:
        """Return a raw table's loads (directories or files), preferring the store's version."""
        snapshot = self.store.snapshot()
        if name in snapshot:
            return Loads.in_store(snapshot, name)
        return Loads.in_folder(self.spark, self.data_dir, name)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return both raw tables, keyed by name."""
        return {name: self.table(name) for name in RAW_TABLES}

    def arrivals(self, name: str) -> DataFrame:
        """Read an input table's directory as a file stream."""
        path = resolve_table_path(self.spark, self.data_dir, name)
        return read_table_stream(self.spark, path, name, self.files_per_batch)


def import_raw(work: Workspace) -> None:
    """Initialize the store's raw tables from the input directory, preserving ids and load times."""
    raw_tables.import_raw_tables(load_raw_tables(work.spark, work.data_dir), work.store)


def migrate_raw(work: Workspace) -> None:
    """Append the input directory's raw tables to the store with new ids and a new load time."""
    raw_tables.copy_raw_tables(load_raw_tables(work.spark, work.data_dir), work.store)


def ingest_polls(work: Workspace) -> None:
    """Load new air and weather polls into the raw tables."""
    ingest.ingest_polls(work.table(PAYLOADS), work.table(REGISTRY), work.store)


def ingest_pollutants(work: Workspace) -> None:
    """Load the four tracked pollutants from new air polls."""
    ingest.ingest_pollutants(work.table(PAYLOADS), work.table(REGISTRY), work.store)


def build_models(work: Workspace) -> bool:
    """Fully refresh the six models and run the data tests."""
    model_dfs = models.build_models(
        work.table(RAW_AIR), work.table(RAW_WEATHER), work.store
    )
    return models.run_data_tests(
        model_dfs[models.STAGING], model_dfs[models.TRENDS], work.store
    )


def scheduled_run(work: Workspace) -> bool:
    """Load new polls, update the models incrementally and run the data tests."""
    paths = (
        resolve_table_path(work.spark, work.data_dir, table)
        for table in (PAYLOADS, REGISTRY)
    )
    locations = scheduled.Locations(*paths, work.store.root)
    return scheduled.scheduled_run(work.spark, locations).tests_passed


def refresh_dashboard(work: Workspace) -> None:
    """Publish all dashboard panels, using the store's marts if available."""
    if models.TRENDS in work.store.snapshot():
        dashboard.refresh_from_models(work.store, work.since)
    else:
        raw_air = work.table(RAW_AIR)
        raw_weather = work.table(RAW_WEATHER)
        dashboard.refresh_dashboard(raw_air, raw_weather, work.store, work.since)


def validate_feed(work: Workspace) -> None:
    """Validate new sensor messages and quarantine invalid ones."""
    messages = load_with_file_schema(work.spark, work.data_dir, SENSOR_FEED)
    feed.validate_feed(messages, work.table(STATIONS), work.store)


def refresh_catalog(work: Workspace) -> None:
    """Merge the landed station responses into the station catalog."""
    if STATIONS not in work.store.snapshot():
        upserts.import_stations(work.table(STATIONS), work.store)
    upserts.refresh_station_catalog(work.table(PAYLOADS), work.store)


def upsert_measurements(work: Workspace) -> None:
    """Upsert raw air rows into the deduplicated measurements table."""
    upserts.upsert_measurements(work.table(RAW_AIR), work.store)


def update_trends(work: Workspace) -> None:
    """Merge newly loaded air rows into the incremental trends table."""
    upserts.update_trends(work.loads(RAW_AIR), work.store)


def archive_by_day(work: Workspace) -> None:
    """Archive new raw rows by measurement date."""
    raw_tables.store_raw_by_day(map(work.loads, RAW_TABLES), work.store)


def export_dump(work: Workspace) -> None:
    """Export the raw tables as a text dump to a new directory at --dump."""
    backup.export_dump(work.raw_tables(), work.dump_dir)


def restore_dump(work: Workspace) -> None:
    """Restore the raw tables from the text files at --dump, defaulting to the dump_lines table."""
    lines = (
        read_lines(work.spark, work.dump_dir)
        if work.dump_dir
        else work.table(DUMP_LINES)
    )
    backup.restore_dump(lines, work.store)


def backfill(work: Workspace) -> None:
    """Backfill missing measurements in the store's raw air table from the dump_lines table."""
    backup.backfill_from_dump(work.table(DUMP_LINES), work.store)


def load_warehouse(work: Workspace) -> None:
    """Append missing raw rows to the warehouse at spark.hazeline.warehouse.url."""
    warehouses.load_raw_tables(
        work.raw_tables(), jdbc.get_configured_warehouse(work.spark)
    )


def import_warehouse(work: Workspace) -> None:
    """Initialize the store's raw tables from the warehouse, preserving ids and load times."""
    tables = warehouses.read_raw_tables(
        work.spark, jdbc.get_configured_warehouse(work.spark)
    )
    raw_tables.import_raw_tables(tables, work.store)


def warehouse_marts(work: Workspace) -> None:
    """Rebuild and overwrite the warehouse's four marts from its raw tables."""
    warehouses.publish_marts(work.spark, jdbc.get_configured_warehouse(work.spark))


def migrate_warehouse(work: Workspace) -> None:
    """Append the raw tables at spark.hazeline.source_warehouse.url to the target warehouse."""
    source = jdbc.get_configured_warehouse(work.spark, jdbc.SOURCE_SETTINGS_PREFIX)
    warehouses.migrate(work.spark, source, jdbc.get_configured_warehouse(work.spark))


def train_models(work: Workspace) -> None:
    """Train, save and evaluate the level, spike and per-city models."""
    raw_air = work.table(RAW_AIR)
    raw_weather = work.table(RAW_WEATHER)
    examples = materialize(
        build_next_day_examples(raw_air, raw_weather, work.holdout_from)
    )
    training.train_level_model(examples, work.store)
    training.train_spike_model(examples, work.store)
    training.train_city_models(examples, work.store)


def publish_outlook(work: Workspace) -> None:
    """Publish each city's next-day forecast using models trained on all available data."""
    features_df = build_daily_features(work.table(RAW_AIR), work.table(RAW_WEATHER))
    training.publish_outlook(features_df, work.store)


def live_polls(work: Workspace) -> StreamingQuery:
    """Stream poll responses into the raw tables."""
    payloads = work.arrivals(PAYLOADS)
    registry = work.table(REGISTRY)
    return live_ingest.stream_ingest(payloads, registry, work.store, work.every)


def live_run(work: Workspace) -> StreamingQuery:
    """Stream poll responses into the raw tables and update both dashboard marts from them."""
    payloads = work.arrivals(PAYLOADS)
    registry = work.table(REGISTRY)
    return live_ingest.stream_ingest(
        payloads, registry, work.store, work.every, with_marts=True
    )


def live_feed(work: Workspace) -> StreamingQuery:
    """Ingest PM2.5 messages from the sensor feed as raw rows."""
    messages = work.arrivals(SENSOR_FEED)
    registry = work.table(REGISTRY)
    return live_ingest.stream_feed_ingest(messages, registry, work.store, work.every)


def live_trends(work: Workspace) -> StreamingQuery:
    """Update the daily trends as new data arrives."""
    return daily.stream_daily_trends(work.arrivals(RAW_AIR), work.store, work.every)


def live_pollution_weather(work: Workspace) -> StreamingQuery:
    """Update the pollution and weather mart as new data arrives."""
    air = work.arrivals(RAW_AIR)
    weather = work.arrivals(RAW_WEATHER)
    return daily.stream_pollution_weather(air, weather, work.store, work.every)


def live_status(work: Workspace) -> StreamingQuery:
    """Update each city's status as new data arrives."""
    return daily.stream_current_status(work.arrivals(RAW_AIR), work.store, work.every)


def live_alerts(work: Workspace) -> StreamingQuery:
    """Emit health alerts from the sensor feed."""
    messages = work.arrivals(SENSOR_FEED)
    registry = work.table(REGISTRY)
    return monitors.stream_threshold_alerts(messages, registry, work.store, work.every)


def live_outages(work: Workspace) -> StreamingQuery:
    """Detect sensor outages and recoveries."""
    return monitors.stream_sensor_outages(
        work.arrivals(SENSOR_FEED), work.store, work.every
    )


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


JOBS = _index_by_name(
    import_raw,
    migrate_raw,
    ingest_polls,
    ingest_pollutants,
    build_models,
    scheduled_run,
    refresh_dashboard,
    validate_feed,
    refresh_catalog,
    upsert_measurements,
    update_trends,
    archive_by_day,
    export_dump,
    restore_dump,
    backfill,
    load_warehouse,
    import_warehouse,
    warehouse_marts,
    migrate_warehouse,
    train_models,
    publish_outlook,
)
STREAMS = _index_by_name(
    live_polls,
    live_run,
    live_feed,
    live_trends,
    live_pollution_weather,
    live_status,
    live_alerts,
    live_outages,
)
