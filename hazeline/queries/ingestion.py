"""Queries for ingesting landed API responses and sensor feed messages into the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, percentile_approx

from hazeline.operators import alerts, feed, outages, polls, provider_health, responses
from hazeline.operators.polls import AIR, WEATHER
from hazeline.plans import feed as feed_jobs
from hazeline.plans import ingest, scheduled
from hazeline.plans.raw_tables import import_raw_tables
from hazeline.queries.inputs import load_payloads
from hazeline.schemas import REGISTRY, SENSOR_FEED, STATIONS
from hazeline.sources.scratch import new_scratch_path
from hazeline.sources.store import create_scratch_store
from hazeline.sources.tables import (
    load,
    load_with_file_schema,
    load_raw_tables,
    resolve_table_path,
)

_READING_COLUMNS = (
    "poll_id",
    "location_id",
    "sensor_id",
    "value",
    "observed_utc",
    "recorded_at",
)


def parse_station_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensors listed in the station responses."""
    return responses.parse_station_sensors(load_payloads(spark, data_dir))


def pm25_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sensors that measure PM2.5."""
    sensors = parse_station_sensors(spark, data_dir)
    return responses.pm25_sensors(sensors).drop("parameter_name", "is_pm25")


def parse_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest-reading responses into typed readings."""
    return responses.parse_latest_readings(load_payloads(spark, data_dir))


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weather responses into typed observations."""
    return responses.parse_weather(load_payloads(spark, data_dir))


def readings_for_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped PM2.5 sensor readings for each poll and station."""
    matched = polls.readings_for_sensors(_load_requests(spark, data_dir, AIR))
    return matched.select("poll_id", "location_id", inline("candidates"))


def freshest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest PM2.5 reading for each poll and station."""
    return polls.extract_air_readings(_load_requests(spark, data_dir, AIR)).select(
        *_READING_COLUMNS
    )


def attach_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities requested in each poll, with the station or weather query used."""
    return _load_city_requests(spark, data_dir).select(
        "poll_id", "city", "feed", "target"
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities for which a poll produced no row, with the rejection reason."""
    return polls.ingest_rejects(_load_city_requests(spark, data_dir))


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the air quality polls into a raw table and return the stored readings."""
    return _ingest(spark, data_dir, AIR)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather polls into a raw table and return the stored observations."""
    return _ingest(spark, data_dir, WEATHER)


def ingest_all_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest PM2.5, PM10, NO2 and O3 into a raw table and return the stored readings."""
    store = create_scratch_store(spark)
    payloads = load_payloads(spark, data_dir)
    registry = load(spark, data_dir, REGISTRY)
    ingest.ingest_pollutants(payloads, registry, store)
    return ingest.drop_load_metadata(store.read(ingest.RAW_POLLUTANTS))


def scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polls in two batches, run the scheduled pipeline after each, and return trends."""
    store = create_scratch_store(spark)
    import_raw_tables(load_raw_tables(spark, data_dir), store)
    landing_path = new_scratch_path(spark, "landing")
    locations = scheduled.Locations(
        landing_path, resolve_table_path(spark, data_dir, REGISTRY), store.root
    )

    payloads = load_payloads(spark, data_dir)
    median_poll_id = payloads.agg(percentile_approx("poll_id", 0.5)).first()[0]
    is_first_batch = col("poll_id") <= median_poll_id
    for batch in (payloads.where(is_first_batch), payloads.where(~is_first_batch)):
        batch.write.parquet(landing_path, mode="append")
        scheduled.scheduled_run(spark, locations)
    return scheduled.trends_with_weather_counts(store)


def request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, errors, timeouts and retries per source and hour."""
    return provider_health.request_health(load_payloads(spark, data_dir))


def dead_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed sensors that stopped reporting long before the others at their station."""
    return provider_health.dead_sensors(load_payloads(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types from each source, and when each was first seen."""
    return provider_health.payload_schema_drift(load_payloads(spark, data_dir))


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each sensor feed message and return the stored validation results."""
    store = create_scratch_store(spark)
    messages = load_with_file_schema(spark, data_dir, SENSOR_FEED)
    feed_jobs.validate_feed(messages, load(spark, data_dir, STATIONS), store)
    return feed_jobs.read_verdicts(store).select("message_id", "location_id", "verdict")


def daily_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sensor feed into daily metrics per city for four pollutants."""
    messages = load(spark, data_dir, SENSOR_FEED)
    registry = load(spark, data_dir, REGISTRY)
    return feed.daily_pollutants(messages, registry)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all health alerts from the stored messages in a single batch."""
    messages = load(spark, data_dir, SENSOR_FEED)
    registry = load(spark, data_dir, REGISTRY)
    return alerts.threshold_alerts(messages, registry)


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect all sensor outages from the stored messages in a single batch."""
    return outages.sensor_outages(load(spark, data_dir, SENSOR_FEED))


def _load_requests(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    return polls.build_poll_requests(
        polls.filter_by_feeds(load_payloads(spark, data_dir), feeds)
    )


def _load_city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _load_requests(spark, data_dir, AIR, WEATHER)
    return polls.attach_city(requests, load(spark, data_dir, REGISTRY))


def _ingest(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    store = create_scratch_store(spark)
    payloads = load_payloads(spark, data_dir)
    registry = load(spark, data_dir, REGISTRY)
    ingest.ingest_polls(payloads, registry, store, [feed_name])
    return ingest.drop_load_metadata(store.read(ingest.FEED_TABLES[feed_name]))
