"""Queries that replay historical data through the streaming jobs.

Each input table is split into micro-batches, and the stream is stopped and restarted between
them. Each query returns the contents of the sink table after the final batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import accounting
from hazeline.operators.polls import AIR, WEATHER
from hazeline.plans.day_totals import live_trends_with_weather
from hazeline.plans.ingest import FEED_TABLES, drop_load_metadata
from hazeline.plans.raw_tables import import_raw_tables
from hazeline.queries.inputs import load_payloads
from hazeline.schemas import PAYLOADS, RAW_AIR, RAW_WEATHER, REGISTRY, SENSOR_FEED
from hazeline.sources.store import create_scratch_store
from hazeline.sources.tables import load, load_raw_tables
from hazeline.streaming import daily, ingest, monitors
from hazeline.streaming.replay import replay, split_by_time

_NUM_MICRO_BATCHES = 3
_ARRIVAL_COLUMN = {
    RAW_AIR: "inserted_at",
    RAW_WEATHER: "inserted_at",
    PAYLOADS: "fetched_at",
    SENSOR_FEED: "received_utc",
}


def live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw tables, stream in the API responses, and return both marts joined."""
    store = create_scratch_store(spark)
    registry = load(spark, data_dir, REGISTRY)
    import_raw_tables(load_raw_tables(spark, data_dir), store)
    start_stream = partial(
        ingest.stream_ingest, registry=registry, store=store, with_marts=True
    )
    replay(start_stream, _load_micro_batches(spark, data_dir, PAYLOADS))
    return live_trends_with_weather(store.snapshot())


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds from a single stream of API responses and return the raw rows."""
    return accounting.stack(_ingest(spark, data_dir, AIR, WEATHER), label="feed")


def stream_ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API responses and return the raw PM2.5 rows."""
    return _ingest(spark, data_dir, AIR)[AIR]


def stream_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of API responses and return the raw weather rows."""
    return _ingest(spark, data_dir, WEATHER)[WEATHER]


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor feed stream and return the raw PM2.5 rows."""
    store = create_scratch_store(spark)
    registry = load(spark, data_dir, REGISTRY)
    start_stream = partial(ingest.stream_feed_ingest, registry=registry, store=store)
    replay(start_stream, _load_micro_batches(spark, data_dir, SENSOR_FEED))
    return store.read(RAW_AIR).select(
        "message_id", "city", "location_id", "value", "recorded_at"
    )


def stream_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends mart, updated incrementally as raw rows arrive."""
    store = create_scratch_store(spark)
    replay(
        partial(daily.stream_daily_trends, store=store),
        _load_micro_batches(spark, data_dir, RAW_AIR),
    )
    return store.read(daily.LIVE_TRENDS.name)


def stream_pollution_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollution and weather mart, updated incrementally from both raw streams."""
    store = create_scratch_store(spark)
    air_batches = _load_micro_batches(spark, data_dir, RAW_AIR)
    weather_batches = _load_micro_batches(spark, data_dir, RAW_WEATHER)
    replay(
        partial(daily.stream_pollution_weather, store=store),
        air_batches,
        weather_batches,
    )
    return store.read(daily.LIVE_POLLUTION_WEATHER.name)


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest unflagged PM2.5 level and category, updated as raw rows arrive."""
    store = create_scratch_store(spark)
    replay(
        partial(daily.stream_current_status, store=store),
        _load_micro_batches(spark, data_dir, RAW_AIR),
    )
    status = store.read(daily.LIVE_STATUS.name)
    return status.select("city", "reading_date", "avg_pm25", "aqi_category")


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health alerts triggered by the sensor feed stream."""
    store = create_scratch_store(spark)
    registry = load(spark, data_dir, REGISTRY)
    start_stream = partial(
        monitors.stream_threshold_alerts, registry=registry, store=store
    )
    replay(start_stream, _load_micro_batches(spark, data_dir, SENSOR_FEED))
    return store.read(monitors.ALERTS.name)


def stream_sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and closed outages detected in the sensor feed stream."""
    store = create_scratch_store(spark)
    start_stream = partial(monitors.stream_sensor_outages, store=store)
    replay(start_stream, _load_micro_batches(spark, data_dir, SENSOR_FEED))
    return store.read(monitors.OUTAGES.name)


def _ingest(spark: SparkSession, data_dir: str, *feeds: str) -> dict[str, DataFrame]:
    store = create_scratch_store(spark)
    registry = load(spark, data_dir, REGISTRY)
    start_stream = partial(
        ingest.stream_ingest, registry=registry, store=store, feeds=feeds
    )
    replay(start_stream, _load_micro_batches(spark, data_dir, PAYLOADS))
    return {feed: drop_load_metadata(store.read(FEED_TABLES[feed])) for feed in feeds}


def _load_micro_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    df = (
        load_payloads(spark, data_dir)
        if table == PAYLOADS
        else load(spark, data_dir, table)
    )
    return split_by_time(df, _ARRIVAL_COLUMN[table], _NUM_MICRO_BATCHES)
