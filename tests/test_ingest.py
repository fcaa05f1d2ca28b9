"""Polls become raw rows or rejects, once and whole. All responses are made up for the tests."""

from datetime import datetime

import pytest

from hazeline.operators import polls
from hazeline.plans import feed, ingest
from hazeline.schemas import RAW_AIR, RAW_WEATHER, SENSOR_FEED, SchemaError
from hazeline.sources.store import Commit
from tests.builders import (
    Landing,
    air,
    frame,
    latest_body,
    message,
    registry,
    station_body,
    stations,
    weather,
)
from tests.compare import assert_tables_equal, collect_sorted_rows


@pytest.fixture
def cities(spark):
    return registry(
        spark, [("Alder", 1, "Old Alder,ZZ"), ("Birch", 2, "Birch,ZZ"), ("Cedar", 2)]
    )


def fail_after_write(monkeypatch, table: str) -> None:
    """Patch ``Commit.append`` to raise immediately after writing the files for ``table``."""
    original_append = Commit.append

    def failing_append(commit, name, *args, **kwargs):
        result = original_append(commit, name, *args, **kwargs)
        if name == table:
            raise InterruptedError
        return result

    monkeypatch.setattr(Commit, "append", failing_append)


def test_selects_sensor_with_latest_reading_and_breaks_ties_by_list_order(spark):
    sensors = station_body(
        (1, "pm25"), (2, "pm25"), (3, "pm25"), (4, "pm10"), (5, "PM25")
    )
    readings = latest_body((1, 900, 0), (3, 30, 5), (2, 20, 5), (4, 40, 9), (5, 50, 9))
    landing = Landing().add(1, "station", 1, sensors).add(1, "latest", 1, readings)
    selected = polls.extract_air_readings(
        polls.build_poll_requests(landing.frame(spark)), ["pm25", "pm10", "o3"]
    )
    assert collect_sorted_rows(
        selected, "pollutant", "sensor_id", "value", "recorded_at"
    ) == [
        ("pm10", 4, 40, datetime(2026, 7, 14, 14, 30)),
        ("pm25", 3, 30, datetime(2026, 7, 14, 10, 30)),
    ]


def test_parsing_does_not_modify_session_config(spark):
    session = spark.newSession()
    polls.build_poll_requests(Landing().add_reading(1, 1, 10).frame(session))
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_records_reject_reason_for_each_skipped_city(spark, store, cities):
    landing = Landing().add(1, "latest", 1, latest_body((7, 10, 1)))
    landing.add(2, "station", 1, station_body((7, "pm10")))
    landing.add_reading(3, 1, 10).add(3, "latest", 1, None, status=None)
    landing.add(4, "station", 1, station_body((7, "pm25"))).add(
        4, "latest", 1, latest_body()
    )
    landing.add(5, "weather", "Old Alder,ZZ", '{"message": "slow down"}', status=429)
    landing.add(6, "weather", "Old Alder,ZZ", "<html>", status=502)
    landing.add(7, "weather", "Old Alder,ZZ", "{}")

    reject_counts = ingest.ingest_polls(landing.frame(spark), cities, store)

    assert collect_sorted_rows(
        store.read(ingest.REJECTS), "poll_id", "reason", "detail"
    ) == [
        (1, "malformed", None),
        (2, "no_pm25_sensor", None),
        (3, "malformed", None),
        (4, "no_reading", None),
        (5, "api_error", "slow down"),
        (6, "api_error", "unknown error"),
        (7, "malformed", None),
    ]
    assert (
        reject_counts["air", "malformed"] == reject_counts["weather", "api_error"] == 2
    )
    assert store.read(RAW_AIR).isEmpty() and store.read(RAW_WEATHER).isEmpty()


def test_late_arriving_response_is_rejected_once(spark, store, cities):
    payloads = Landing().add_reading(1, 1, 10).add_reading(1, 2, 20).frame(spark)
    assert ingest.ingest_polls(payloads.where("location_id = 2"), cities, store) == {}
    assert ingest.ingest_polls(payloads, cities, store) == {("air", "late_response"): 2}
    assert ingest.ingest_polls(payloads, cities, store) == {}
    late_rejects = collect_sorted_rows(store.read(ingest.REJECTS), "city", "detail")
    assert late_rejects == [("Alder", "payload 1"), ("Alder", "payload 2")]
    assert collect_sorted_rows(store.read(RAW_AIR), "city") == [("Birch",), ("Cedar",)]


def test_messages_are_accepted_unchanged_or_quarantined_once(spark, store):
    valid = [message(1, 0, "2026-07-12"), message(2, 900, "2020-01-01", "2026-07-12")]
    invalid = [
        message(3, 1, "2026-07-12", unit="ppb"),
        message(4, 1, "2026-07-13", "2026-07-12"),
    ]
    catalog = stations(spark, [(1, 0, 0)])

    counts = feed.validate_feed(
        frame(spark, SENSOR_FEED, (valid + invalid) * 2), catalog, store
    )
    assert counts == {"ok": 2, "bad_unit": 1, "future_time": 1}
    assert (
        feed.validate_feed(frame(spark, SENSOR_FEED, valid + invalid), catalog, store)
        == {}
    )
    assert_tables_equal(
        store.read(feed.ACCEPTED_MESSAGES.name), frame(spark, SENSOR_FEED, valid)
    )
    assert collect_sorted_rows(
        store.read(feed.QUARANTINED_MESSAGES.name), "message_id"
    ) == [(3,), (4,)]


def test_feed_schema_mismatch_fails_before_any_write(spark, store):
    mismatched_df = (
        frame(spark, SENSOR_FEED, []).drop("value").withColumnRenamed("unit", "value")
    )
    with pytest.raises(
        SchemaError, match=r"value is string, not decimal.*unit is missing"
    ):
        feed.validate_feed(mismatched_df, stations(spark, []), store)
    assert list(store.snapshot()) == []
