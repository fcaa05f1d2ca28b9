"""Transform poll responses into raw rows or per-city rejection reasons.

A *request* is one poll's query for one target: a station, which needs two responses, or a
weather query. Merging a request's responses into one row takes a single shuffle. Matching
readings to sensors and selecting the latest one then happens within that row.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from hazeline.config import LOCAL_UTC_OFFSET, PM25
from hazeline.functions.json_fields import json_array, json_as_text
from hazeline.functions.logic import all_of
from hazeline.operators import responses
from hazeline.operators.responses import (
    HTTP_OK,
    LATEST_SOURCE,
    STATION_SOURCE,
    WEATHER_SOURCE,
)

AIR = "air"
WEATHER = "weather"
FEED_SOURCES = {AIR: (STATION_SOURCE, LATEST_SOURCE), WEATHER: (WEATHER_SOURCE,)}

POLL_KEY = ["poll_id", "feed"]
REQUEST_KEY = [*POLL_KEY, "target"]

_SOURCES = (STATION_SOURCE, LATEST_SOURCE, WEATHER_SOURCE)
_DEFAULT_ERROR_MESSAGE = "unknown error"


def filter_by_feeds(payloads: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Filter payloads to the given feeds and add a ``feed`` column."""
    sources = [source for feed in feeds for source in FEED_SOURCES[feed]]
    return payloads.where(col("source").isin(sources)).withColumn(
        "feed", _feed_from_source()
    )


def get_poll_load_times(feed_payloads: DataFrame) -> DataFrame:
    """Return the latest fetch time per poll and feed as ``inserted_at``.

    Unlike the current time, this distinguishes polls loaded together and is stable across reruns.
    """
    return feed_payloads.groupBy(*POLL_KEY).agg(
        F.max("fetched_at").alias("inserted_at")
    )


def build_poll_requests(
    payloads: DataFrame, utc_offset: timedelta = LOCAL_UTC_OFFSET
) -> DataFrame:
    """Return one row per request with its final ``station``, ``latest`` and ``weather`` responses."""
    return merge_requests(parse_responses(payloads, utc_offset))


def parse_responses(
    payloads: DataFrame, utc_offset: timedelta = LOCAL_UTC_OFFSET
) -> DataFrame:
    """Parse each payload into a request row, populating only its own source's response column."""
    document = col("document")
    source = col("source")
    sensors = transform(
        json_array(document, responses.SENSORS_PATH),
        lambda sensor: struct(*responses.sensor_fields(sensor)),
    )
    readings = transform(
        json_array(document, responses.READINGS_PATH),
        lambda reading: struct(*responses.reading_fields(reading)),
    )
    fields_by_source = {
        STATION_SOURCE: [sensors.alias("sensors")],
        LATEST_SOURCE: [readings.alias("readings")],
        WEATHER_SOURCE: [
            col("status_code").eqNullSafe(HTTP_OK).alias("succeeded"),
            json_as_text(document, "$.message").alias("message"),
            responses.weather_observation(document, utc_offset).alias("observation"),
        ],
    }
    with_target = payloads.withColumn("feed", _feed_from_source()).withColumn(
        "target", _request_target(col("feed"))
    )
    return responses.with_parsed_body(
        with_target.where(col("target").isNotNull())
    ).select(
        *REQUEST_KEY,
        "fetched_at",
        *(
            when(source == name, struct("payload_id", *fields)).alias(name)
            for name, fields in fields_by_source.items()
        ),
    )


def merge_requests(requests: DataFrame) -> DataFrame:
    """Keep the response with the highest ``payload_id`` per request and source.

    A retry replaces the earlier attempt even if the retry failed. The merge is idempotent and
    order-independent.
    """
    return requests.groupBy(*REQUEST_KEY).agg(*_latest_response_aggregates())


def get_updated_requests(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` responses into ``existing`` requests and return the new or changed ones."""
    combined = existing.withColumn("known", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    id_cols = (col(name)["payload_id"] for name in _SOURCES)
    is_unchanged = all_of(
        F.max(id_col).eqNullSafe(F.max(when(col("known"), id_col)))
        for id_col in id_cols
    )
    merged = combined.groupBy(*REQUEST_KEY).agg(
        *_latest_response_aggregates(), is_unchanged.alias("as_before")
    )
    return merged.where(~col("as_before")).drop("as_before")


def attach_city(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each request to every city configured with its target.

    The city name comes from the registry because providers may use a different one. The registry
    grows with the number of cities, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    city_feeds = registry.withColumn("feed", explode(array(lit(AIR), lit(WEATHER))))
    city_targets = city_feeds.select(
        "feed", _request_target(col("feed")).alias("target"), "city"
    )
    return requests.join(city_targets, ["feed", "target"])


def readings_for_sensors(
    requests: DataFrame, pollutants: Sequence[str] = (PM25,)
) -> DataFrame:
    """Return the timestamped sensor readings per air request and pollutant as ``candidates``."""
    sensors = (
        struct(lit(name).alias("pollutant"), _sensor_ids(name).alias("sensor_ids"))
        for name in pollutants
    )
    air_requests = requests.where(col("feed") == AIR).select(
        "*", inline(array(*sensors))
    )
    return air_requests.withColumns(
        {
            "location_id": col("target").try_cast("long"),
            "candidates": _candidate_readings(col("sensor_ids")),
        }
    ).drop("feed", "target", "sensor_ids", *_SOURCES)


def freshest_reading(candidates: DataFrame) -> DataFrame:
    """Select the latest candidate by UTC time, regardless of age. Ties go to the first listed.

    Stations keep listing sensors that have been inactive for years, so the first match is often stale.
    """
    latest = array_compact(array(_latest_candidate(col("candidates"))))
    return candidates.select("*", inline(latest)).drop("candidates")


def extract_air_readings(
    requests: DataFrame, pollutants: Sequence[str] = (PM25,)
) -> DataFrame:
    """Extract at most one reading per air request and pollutant, keeping other request columns."""
    return freshest_reading(readings_for_sensors(requests, pollutants))


def extract_weather_readings(requests: DataFrame) -> DataFrame:
    """Extract the observations from successful weather requests, keeping other request columns."""
    response = col(WEATHER_SOURCE)
    accepted = requests.where(
        response["succeeded"] & response["observation"].isNotNull()
    )
    return accepted.select("*", f"{WEATHER_SOURCE}.observation.*").drop(
        "feed", "target", *_SOURCES
    )


def evaluate_requests(city_requests: DataFrame) -> DataFrame:
    """Convert each city's request to a raw row, or to a rejection ``reason`` and ``detail``."""
    pm25_ids = col("pm25_ids")
    reading = col("reading")
    weather = col(WEATHER_SOURCE)
    air_reason = (
        when(pm25_ids.isNull(), "malformed")
        .when(array_size(pm25_ids) == 0, "no_pm25_sensor")
        .when(col(LATEST_SOURCE)["readings"].isNull(), "malformed")
        .when(reading.isNull(), "no_reading")
    )
    is_air = col("feed") == AIR
    is_api_error = ~weather["succeeded"]
    observation = weather["observation"]
    weather_reason = when(is_api_error, "api_error").when(
        observation.isNull(), "malformed"
    )
    measures = ("temperature", "humidity", "wind_speed", "weather_description")
    columns = {
        "reason": when(is_air, air_reason).otherwise(weather_reason),
        "detail": when(
            is_api_error, coalesce(weather["message"], lit(_DEFAULT_ERROR_MESSAGE))
        ),
        "location_id": when(is_air, col("target").try_cast("long")),
        "value": reading["value"],
        "recorded_at": coalesce(reading["recorded_at"], observation["recorded_at"]),
        **{name: observation[name] for name in measures},
    }
    with_sensor_ids = city_requests.withColumn("pm25_ids", _sensor_ids(PM25))
    with_reading = with_sensor_ids.withColumn(
        "reading", _latest_candidate(_candidate_readings(pm25_ids))
    )
    return with_reading.withColumns(columns).drop(
        "target", "pm25_ids", "reading", *_SOURCES
    )


def filter_accepted(city_outcomes: DataFrame, feed: str) -> DataFrame:
    """Return the accepted outcomes for a feed, which become its raw rows."""
    return city_outcomes.where(col("reason").isNull() & (col("feed") == feed))


def filter_rejected(city_outcomes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected outcomes, which produce no raw row."""
    failures = city_outcomes.where(col("reason").isNotNull())
    return failures.select(
        "poll_id", "city", "feed", "reason", "detail", *extra_columns
    )


def ingest_rejects(city_requests: DataFrame) -> DataFrame:
    """Return the rejection reason for each polled city that got no PM2.5 or weather row."""
    return filter_rejected(evaluate_requests(city_requests))


def reject_late_responses(feed_payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Convert late-arriving responses for closed polls into rejects for the affected cities."""
    with_target = feed_payloads.select(
        *POLL_KEY, _request_target(col("feed")).alias("target"), "payload_id"
    )
    detail = concat(lit("payload "), col("payload_id").cast("string"))
    late_responses = attach_city(with_target.distinct(), registry)
    return filter_rejected(
        late_responses.withColumns({"reason": lit("late_response"), "detail": detail})
    )


def _latest_response_aggregates() -> list[Column]:
    return [max_by(name, f"{name}.payload_id").alias(name) for name in _SOURCES]


def _latest_candidate(candidates: Column) -> Column:
    ranked = transform(
        candidates,
        lambda reading, pos: struct(
            reading["observed_utc"], -pos, reading.alias("reading")
        ),
    )
    return array_max(ranked)["reading"]


def _feed_from_source() -> Column:
    source = col("source")
    return coalesce(
        *(when(source.isin(*names), feed) for feed, names in FEED_SOURCES.items())
    )


def _request_target(feed: Column) -> Column:
    station = col("location_id").cast("string")
    query = col("weather_query")
    return when(feed == AIR, station).when(feed == WEATHER, query)


def _sensor_ids(pollutant: str) -> Column:
    sensors = col(STATION_SOURCE)["sensors"]
    return F.filter(sensors, lambda sensor: sensor["parameter_name"] == pollutant)[
        "sensor_id"
    ]


def _candidate_readings(sensor_ids: Column) -> Column:
    return F.filter(
        col(LATEST_SOURCE)["readings"],
        lambda reading: reading["observed_utc"].isNotNull()
        & reading["recorded_at"].isNotNull()
        & array_contains(sensor_ids, reading["sensor_id"]),
    )
