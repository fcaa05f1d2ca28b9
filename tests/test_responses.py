"""Parsing is strict about JSON syntax and types. The damaged bodies are made up for the tests."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from hazeline.functions.times import iso_utc, iso_wall_clock
from hazeline.operators import provider_health, responses
from tests.builders import Landing, station_body, weather_body
from tests.compare import collect_rows, collect_sorted_rows


def make_payloads(spark, source: str, bodies):
    landing = Landing()
    for body in bodies:
        landing.add(1, source, "Alder,ZZ" if source == "weather" else 1, body)
    return landing.frame(spark)


def test_only_fully_valid_json_bodies_produce_rows(spark):
    valid_body = station_body((7, "pm25"))
    malformed_bodies = [
        valid_body + suffix for suffix in ("}", "]", ",1", " x", valid_body)
    ]
    malformed_bodies += [
        valid_body[:-1],
        valid_body.replace('"', "'"),
        valid_body.replace("7", "07"),
        f"[{valid_body}]",
    ]
    sensors_df = responses.parse_station_sensors(
        make_payloads(spark, "station", [f" {valid_body}\n", *malformed_bodies])
    )
    assert collect_rows(sensors_df, "payload_id", "sensor_id") == [(1, 7)]


def test_duplicate_json_key_uses_last_value(spark):
    body = '{"results": [{"sensors": [{"id": 1, "id": 2}]}]}'
    sensors_df = responses.parse_station_sensors(
        make_payloads(spark, "station", [body])
    )
    assert collect_rows(sensors_df, "sensor_id", "parameter_name", "is_pm25") == [
        (2, None, False)
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    entries = [
        {"sensorsId": 2**63 - 1, "value": "12"},
        {"sensorsId": "7", "value": 1e-3},
        {"sensorsId": 7.5, "value": True},
        {"sensorsId": 2**63, "value": 1e15},
        5,
    ]
    payloads_df = make_payloads(spark, "latest", [json.dumps({"results": entries})])
    assert collect_sorted_rows(
        responses.parse_latest_readings(payloads_df), "pos", "sensor_id", "value"
    ) == [
        (0, 2**63 - 1, None),
        (1, None, Decimal("0.001")),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]


def test_iso_timestamps(spark):
    cases = {
        "2026-06-02T02:00:00+05:30": ("2026-06-02 02:00:00", "2026-06-01 20:30:00"),
        "2026-06-02T02:00:00.25Z": ("2026-06-02 02:00:00.25", "2026-06-02 02:00:00.25"),
        "2026-06-02T02:00-0030": ("2026-06-02 02:00:00", "2026-06-02 02:30:00"),
        "2026-06-02T02:00:00+01": ("2026-06-02 02:00:00", "2026-06-02 01:00:00"),
        "2026-06-02T02:00:00": ("2026-06-02 02:00:00", "2026-06-02 02:00:00"),
    }
    for invalid_text in (
        "2026",
        "now",
        "2026-02-30T00:00:00Z",
        "2026-06-02T02:00:00Z\n",
        "",
    ):
        cases[invalid_text] = (None, None)
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed_columns = (
        parse(col("text")).cast("string") for parse in (iso_wall_clock, iso_utc)
    )
    assert {
        row[0]: row[1:] for row in input_df.select("text", *parsed_columns).collect()
    } == cases


def test_weather_keeps_explicit_nulls_and_rejects_missing_or_invalid_fields(spark):
    bodies = [
        weather_body(speed=None),
        weather_body(dt=None),
        weather_body(humidity=60.5),
        weather_body(humidity=2**40),
        weather_body(dt=10**18),
        weather_body(description=7),
        weather_body().replace("speed", "gust"),
    ]
    observations_df = responses.parse_weather(make_payloads(spark, "weather", bodies))
    assert collect_sorted_rows(
        observations_df, "payload_id", "wind_speed", "recorded_at"
    ) == [
        (1, None, datetime(2026, 7, 15, 1, 30)),
        (2, 3, None),
    ]


def collect_field_types(value, path=None) -> set[tuple[str, str]]:
    """Recursively collect the (path, JSON type) pairs in a parsed JSON value."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    field_types = (
        set() if path is None else {(path, type_names.get(type(value), "number"))}
    )
    if isinstance(value, dict):
        for key, member in value.items():
            field_types |= collect_field_types(
                member, key if path is None else f"{path}.{key}"
            )
    elif isinstance(value, list):
        for element in value:
            field_types |= collect_field_types(element, f"{path}[]")
    return field_types


def test_schema_drift_finds_every_path_at_any_depth(spark):
    bodies = [
        '{"a": 1, "a": {"b": null}, "A": [1, "x", [true], {}, -2.5e3, 1e999], "": {"": 0}}',
        json.dumps(
            {'k"1": 2': 'v": "3', "pm2.5": ["\\", ":", 'a\\"', "9"], "é": "x" * 200_000}
        ),
        '{"deep" :' + '[{"d":' * 12 + "0" + "}]" * 12 + "}",
        '{"a" : "other" , "b": ["x" , "y"]}',
        "{}",
    ]
    expected = {}
    for body in bodies:
        for field in collect_field_types(json.loads(body)):
            expected[field] = expected.get(field, 0) + 1

    payloads_df = make_payloads(spark, "latest", [*bodies, "[1]", '{"cut": '])
    drift_df = provider_health.payload_schema_drift(payloads_df.union(payloads_df))
    assert {
        (r.field_path, r.json_type): r.payload_count for r in drift_df.collect()
    } == expected
