"""Parse landed HTTP responses into typed values.

Invalid JSON bodies and fields of the wrong type parse to null; neither fails the job.
Bodies are parsed in the stage that reads them, so only the typed values are shuffled.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    try_parse_json,
    when,
)

from hazeline.config import LOCAL_UTC_OFFSET, PM25
from hazeline.functions.json_fields import (
    is_json_null,
    json_array,
    json_as_text,
    json_integer,
    json_number,
    json_string,
    json_value,
)
from hazeline.functions.logic import all_of, prevent_pushdown, null_as_false
from hazeline.functions.times import (
    from_epoch_seconds,
    iso_utc,
    iso_wall_clock,
    to_local,
)

STATION_SOURCE = "station"
LATEST_SOURCE = "latest"
WEATHER_SOURCE = "weather"
HTTP_OK = 200

SENSORS_PATH = "$.results[0].sensors"
READINGS_PATH = "$.results"

_END_OF_BODY_SENTINEL = "nothing follows the body"


def with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Add ``document``: the parsed body, or null unless the whole body is one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the body is
    wrapped in an array with a sentinel as the second element. Parsing bodies with duplicate keys
    requires calling ``session.allow_duplicate_json_keys`` first.
    """
    wrapped = try_parse_json(
        concat(lit("["), "body", lit(f',"{_END_OF_BODY_SENTINEL}"]'))
    )
    pair = col("_pair")
    document = when(
        json_as_text(pair, "$[1]") == _END_OF_BODY_SENTINEL, json_value(pair, "$[0]")
    )
    parsed = payloads.withColumn("_pair", wrapped).withColumn(
        "document", prevent_pushdown(document)
    )
    return parsed.drop("_pair")


def sensor_fields(sensor: Column) -> list[Column]:
    """Extract the typed fields from one entry in a station's sensor list."""
    return [
        json_integer(sensor, "$.id").alias("sensor_id"),
        json_string(sensor, "$.parameter.name").alias("parameter_name"),
    ]


def reading_fields(reading: Column) -> list[Column]:
    """Extract the typed fields from one entry in a station's list of latest readings."""
    return [
        json_integer(reading, "$.sensorsId").alias("sensor_id"),
        json_number(reading, "$.value").alias("value"),
        iso_utc(json_as_text(reading, "$.datetime.utc")).alias("observed_utc"),
        iso_wall_clock(json_as_text(reading, "$.datetime.local")).alias("recorded_at"),
    ]


def weather_observation(
    document: Column, utc_offset: timedelta = LOCAL_UTC_OFFSET
) -> Column:
    """Return the observation in a weather body, or null if a field is missing or has the wrong type.

    Explicit JSON nulls are accepted because the provider uses them for unavailable values.
    """

    def parse_local_time(source: Column, path: str) -> Column:
        return to_local(from_epoch_seconds(json_integer(source, path)), utc_offset)

    fields = {
        "temperature": ("$.main.temp", json_number),
        "humidity": (
            "$.main.humidity",
            lambda source, path: json_integer(source, path, "int"),
        ),
        "wind_speed": ("$.wind.speed", json_number),
        "weather_description": ("$.weather[0].description", json_string),
        "recorded_at": ("$.dt", parse_local_time),
    }
    values = {
        path: parse(document, path).alias(name)
        for name, (path, parse) in fields.items()
    }
    field_checks = (
        value.isNotNull() | is_json_null(document, path)
        for path, value in values.items()
    )
    return when(all_of(field_checks), struct(*values.values()))


def explode_latest_readings(payloads: DataFrame) -> DataFrame:
    """Explode ``latest`` responses into one row per entry, without deduplicating."""
    entries = _explode_entries(payloads, LATEST_SOURCE, READINGS_PATH)
    return entries.select("*", *reading_fields(col("entry"))).drop("entry")


def parse_latest_readings(payloads: DataFrame) -> DataFrame:
    """Parse ``latest`` responses into one typed row per sensor reading, with UTC and local time."""
    return explode_latest_readings(payloads).distinct()


def parse_station_sensors(payloads: DataFrame) -> DataFrame:
    """Return one row per sensor listed in the first result of each ``station`` response."""
    entries = _explode_entries(payloads, STATION_SOURCE, SENSORS_PATH)
    sensors = entries.select("*", *sensor_fields(col("entry"))).drop("entry").distinct()
    return sensors.withColumn("is_pm25", null_as_false(col("parameter_name") == PM25))


def pm25_sensors(sensors: DataFrame, parameter: str = PM25) -> DataFrame:
    """Filter sensors by exact parameter name. A station may have several matches."""
    return sensors.where(col("parameter_name") == parameter)


def parse_weather(
    payloads: DataFrame, utc_offset: timedelta = LOCAL_UTC_OFFSET
) -> DataFrame:
    """Return one typed row per successful and complete ``weather`` response."""
    is_successful = (col("source") == WEATHER_SOURCE) & (col("status_code") == HTTP_OK)
    observations = array_compact(
        array(weather_observation(col("document"), utc_offset))
    )
    responses = with_parsed_body(payloads.where(is_successful))
    return responses.select(
        "payload_id", "poll_id", "weather_query", inline(observations)
    ).distinct()


def _explode_entries(payloads: DataFrame, source: str, path: str) -> DataFrame:
    entries = posexplode(json_array(col("document"), path)).alias("pos", "entry")
    responses = with_parsed_body(payloads.where(col("source") == source))
    return responses.select("payload_id", entries, "poll_id", "location_id")
