"""Tests for time-bucketed operators, using cases that cross bucket boundaries."""

import random
import re
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest

from hazeline.operators import load_health, marts, reports, station_health
from hazeline.operators.weather_effects import readings_with_weather
from tests.builders import air, weather
from tests.compare import get_physical_plan, collect_rows, collect_sorted_rows


def timestamp_at(hours: float, microseconds: int = 0) -> datetime:
    return datetime(2026, 6, 1) + timedelta(hours=hours, microseconds=microseconds)


def test_stuck_run_spans_days_and_gaps_but_ends_at_null(spark):
    values_by_hour = {22: 5, 23: 5, 24: 5, 60: 5, 200: 5, 201: 5, 202: None, 203: 5}
    values_by_hour |= dict.fromkeys(range(204, 210), 7) | {
        210: 5,
        216: 5,
        217: 5,
        218: 5,
        219: 5,
    }
    rows = [("Alder", 99, timestamp_at(24))] + [
        ("Alder", value, timestamp_at(hour)) for hour, value in values_by_hour.items()
    ]
    assert collect_sorted_rows(
        station_health.find_stuck_value_runs(air(spark, rows))
    ) == [
        (1, timestamp_at(22), timestamp_at(201), 5, 6),
        (1, timestamp_at(204), timestamp_at(209), 7, 6),
    ]


@pytest.mark.parametrize("min_length", [1, 3, 6])
def test_stuck_runs_match_sequential_reference_implementation(spark, min_length):
    rng = random.Random(3)
    values = [5] * 8 + [7, None]
    rows = [
        ("Alder", rng.choice(values), timestamp_at(rng.randrange(150) * hours), hours)
        for hours in (1, 7, 30)
        for _ in range(300)
    ]
    deduplicated_readings = sorted(
        {(station, time): value for _, value, time, station in rows}.items()
    )
    expected = []
    for (station, value), run in groupby(
        deduplicated_readings, lambda item: (item[0][0], item[1])
    ):
        times = [time for (_, time), _ in run]
        if value is not None and len(times) >= min_length:
            expected.append((station, times[0], times[-1], value, len(times)))
    runs_df = station_health.find_stuck_value_runs(air(spark, rows), min_length)
    assert sorted(collect_rows(runs_df)) == expected


@pytest.mark.parametrize("size", [200, 400])
def test_stuck_runs_scale_partitions_with_row_count_and_avoid_aggregation(
    spark, monkeypatch, size
):
    monkeypatch.setattr(station_health, "_SORTED_ROWS_PER_TASK", 10)
    raw_df = air(spark, [("Alder", hour, timestamp_at(hour)) for hour in range(size)])
    plan = get_physical_plan(station_health.find_stuck_value_runs(raw_df))
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == [str(size // 10)] * 2
    assert "Aggregate" not in plan and plan.count("Sort [") == 2


def test_late_row_does_not_reset_frozen_station_detection(spark):
    recorded_hour_by_poll = {
        1: 0,
        2: 2,
        20: 2,
        25: -900,
        26: -800,
        27: 27,
        30: 27,
        31: 31,
        54: 31,
    }
    raw_df = air(
        spark,
        [
            (None, 1, timestamp_at(recorded_hour), 1, timestamp_at(poll_hour))
            for poll_hour, recorded_hour in recorded_hour_by_poll.items()
        ]
        * 2,
    )
    assert collect_rows(station_health.find_frozen_stations(raw_df)) == [
        (1, timestamp_at(2), timestamp_at(2), timestamp_at(26), 4, False)
    ]

    short_threshold_df = station_health.find_frozen_stations(raw_df, timedelta(hours=3))
    expected = [
        (timestamp_at(2), False),
        (timestamp_at(27), False),
        (timestamp_at(31), True),
    ]
    assert (
        collect_sorted_rows(short_threshold_df, "frozen_at", "is_ongoing") == expected
    )


def test_poll_gap_must_strictly_exceed_target_interval(spark):
    poll_times = [
        timestamp_at(0),
        timestamp_at(1.5),
        timestamp_at(3, 1),
        timestamp_at(3.1),
        timestamp_at(50),
    ]
    gaps_df = load_health.find_poll_gaps(
        air(spark, [("Alder", None, None, 1, poll_time) for poll_time in poll_times])
    )
    assert collect_sorted_rows(gaps_df, "gap_start", "gap_minutes") == [
        (timestamp_at(1.5), 90),
        (timestamp_at(3.1), 2814),
    ]


def test_coverage_lists_empty_days_up_to_the_last_load(spark):
    rows = [
        (1, timestamp_at(1), 1),
        (1, timestamp_at(1.5), 2),
        (1, timestamp_at(23), None),
        (None, timestamp_at(30), 1),
        (1, timestamp_at(50), 1),
    ]
    coverage_df = load_health.daily_coverage(
        air(spark, [("Alder", *r, timestamp_at(80)) for r in rows])
    )
    days = collect_rows(
        coverage_df.orderBy("reading_date"), "hours_covered", "station_count"
    )
    assert days == [(2, 2), (0, 0), (1, 1), (0, 0)]


def test_weather_join_has_inclusive_three_hour_tolerance_and_breaks_ties_by_latest_row(
    spark,
):
    weather_df = weather(
        spark,
        [
            ("Alder", 20, 50, 3, timestamp_at(22)),
            ("Alder", None, 60, 3, timestamp_at(22)),
        ],
    )
    raw_df = air(
        spark,
        [
            ("Alder", 1, time)
            for time in (
                timestamp_at(22, -1),
                timestamp_at(22),
                timestamp_at(25),
                timestamp_at(25, 1),
                None,
            )
        ],
    )
    assert collect_sorted_rows(
        readings_with_weather(raw_df, weather_df), "id", "temperature", "humidity"
    ) == [
        (1, None, None),
        (2, None, 60),
        (3, None, 60),
        (4, None, None),
        (5, None, None),
    ]


def test_episode_ends_when_day_is_missing_invalid_or_not_above_threshold(spark):
    pm25_by_day = {0: 130, 1: 150, 3: 130, 4: 900, 5: 130, 6: 120, 7: 121, 8: None}
    raw_df = air(
        spark,
        [("Alder", pm25, timestamp_at(24 * day)) for day, pm25 in pm25_by_day.items()],
    )
    episodes_df = reports.pollution_episodes(
        marts.filter_usable_days(marts.build_trends_from_raw(raw_df))
    )
    assert collect_sorted_rows(episodes_df, "start_date", "days", "is_ongoing") == [
        (date(2026, 6, 1), 2, False),
        (date(2026, 6, 4), 1, False),
        (date(2026, 6, 6), 1, False),
        (date(2026, 6, 8), 1, True),
    ]
