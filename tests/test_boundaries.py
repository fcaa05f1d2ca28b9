"""Test query boundary values and tie-breaking on synthetic rows against hand-computed results."""

import math
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from hazeline.config import MASS_UNIT
from hazeline.functions.geo import EARTH_RADIUS_M
from hazeline.queries.index import all_queries
from hazeline.schemas import (
    PAYLOADS,
    RAW_AIR,
    RAW_WEATHER,
    REGISTRY,
    SENSOR_FEED,
    STATIONS,
)
from tests import builders
from tests.builders import Landing, message
from tests.compare import collect_sorted_rows

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)
INPUTS = {
    "air": (RAW_AIR, builders.air),
    "weather": (RAW_WEATHER, builders.weather),
    "cities": (REGISTRY, builders.registry),
    "stations": (STATIONS, builders.stations),
    "payloads": (PAYLOADS, partial(builders.frame, table=PAYLOADS)),
    "feed": (SENSOR_FEED, partial(builders.frame, table=SENSOR_FEED)),
}
JUST_ACTIVE = "2026-07-07 00:00:00"
JUST_STALE = "2026-07-06 23:59:59.999999"
# Stations are placed around the intersection of the equator and the antimeridian.
CATALOG = [
    (1, 24_999.999 * DEGREES_PER_METRE, 180, "2026-07-10"),
    (2, 25_000.001 * DEGREES_PER_METRE, 180, "2026-07-13"),
    (3, 0, -180 + 100 * DEGREES_PER_METRE, "2026-07-10", (2, 2)),
    (4, 0, 180, JUST_ACTIVE),
    (5, 0, 180, JUST_STALE),
    (6, 0, 180, "2026-07-13", (1, 3)),
    (7, 999, 180, "2026-07-13"),
    (8, 0, 180, None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given rows and collects the sorted result.

    The result contains the named columns, or all columns if none are given.
    """

    def run_query(name, *columns, **inputs):
        for input_name, rows in inputs.items():
            table, build_df = INPUTS[input_name]
            pq.write_table(
                build_df(spark, rows=rows).toArrow(), tmp_path / f"{table}.parquet"
            )
        return collect_sorted_rows(all_queries()[name](spark, str(tmp_path)), *columns)

    return run_query


def june(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2026, 6, 1, hour, minute) + timedelta(day - 1)


def daily_series(pm25_by_day: dict[int, float], city: str = "Alder") -> list[tuple]:
    return [(city, pm25, june(day)) for day, pm25 in pm25_by_day.items()]


def test_find_nearby_stations(run):
    cities = [("Alder", None, None, 0, 180), ("Birch", None)]
    assert run("stations_near", cities=cities, stations=CATALOG) == [
        ("Alder", 1, approx(24_999.999, abs=1e-6), True),
        ("Alder", 3, approx(100), True),
        *(("Alder", station, 0, station == 4) for station in (4, 5, 8)),
    ]


def test_filter_active_stations(run):
    active = run("active_stations", "location_id", stations=CATALOG)
    assert active == [(1,), (2,), (3,), (4,), (6,), (7,)]


def test_select_city_station(run):
    cities = [
        ("Alder", 1, None, 0, 180),
        ("Birch", 1, None, 50_000 * DEGREES_PER_METRE, 180),
        ("Cedar", None),
    ]
    assert run("select_city_station", cities=cities, stations=CATALOG) == [
        ("Alder", 3, 1, 3, True),
        ("Birch", 1, 2, None, False),
        ("Cedar", 0, None, None, False),
    ]


def test_audit_registry(run):
    cities = [
        (str(station), station, None, 0, 180) for station in (*range(1, 10), None)
    ]
    findings = run(
        "audit_registry", "location_id", "finding", cities=cities, stations=CATALOG
    )
    expected = "ok too_far ok ok stale no_pm25 no_coordinates stale not_in_catalog"
    assert findings == list(enumerate(expected.split(), 1))


def test_station_failover(run):
    # Each poll is a list of (station, value, hour) readings. The city's primary station is 5.
    polls = [
        [(5, 10, 1), (6, 500, 2), (7, 500.000001, 3), (8, -0.000001, 3)],
        [(4, 10, 1), (5, 0, 1), (6, 30, 1)],
        [(7, 10, 1), (6, 20, 1), (6, 21, 1), (5, None, 9)],
        [(None, 10, 1)],
    ]
    rows = [
        ("Alder", value, june(1, hour), station, june(2 + poll_index))
        for poll_index, readings in enumerate(polls)
        for station, value, hour in readings
    ]
    assert run("station_failover", air=rows, cities=[("Alder", 5)]) == [
        ("Alder", june(2), 6, 500, june(1, 2), 2, True),
        ("Alder", june(3), 5, 0, june(1, 1), 3, False),
        ("Alder", june(4), 6, 21, june(1, 1), 2, True),
    ]


def test_station_scorecard(run):
    values = [None, -0.000001, 0, 500, 500.000001]
    rows = [
        ("Alder", value, june(1 + n // 3), 1, june(5 + n))
        for n, value in enumerate(values)
    ]
    rows += [
        ("Birch", 1, None, 1, june(3)),
        (None, 1, june(1)),
        ("Alder", 1, june(1), None),
    ]
    assert run("station_scorecard", air=rows, cities=[("Alder", 1), ("Birch", 2)]) == [
        ("Alder", 1, june(5), june(9), 5, 2, june(2), 1, 1, 1, True),
        ("Birch", 1, june(3), june(3), 1, 0, None, 0, 0, 0, False),
    ]


def test_station_peer_deviation(run):
    readings_by_day = {1: [10, 20], 2: [-5, 0, 9], 3: [10, 20, 30, 1000]}
    rows = [
        ("Alder", v, june(day), n)
        for day in readings_by_day
        for n, v in enumerate([*readings_by_day[day], None])
    ]
    columns = ("station_count", "station_pm25", "city_median_pm25", "ratio")
    assert run("station_peer_deviation", *columns, air=rows) == [
        *((3, pm25, 0, None) for pm25 in readings_by_day[2]),
        *((4, pm25, 25, pm25 / 25) for pm25 in readings_by_day[3]),
    ]


def test_request_health(run):
    landing = Landing().add(1, "latest", 1, None, None, june(1, 8, 59))
    landing.add(1, "latest", 1, "", 200, june(1, 9)).add(
        1, "latest", 2, "", 429, june(1, 9)
    )
    landing.add(2, "latest", 1, "", 201, june(1, 9, 59))
    landing.add(1, "weather", None, "", 200, june(1, 9))
    landing.add(1, "weather", None, "", 500, june(1, 9))
    assert run("request_health", payloads=landing.rows * 2) == [
        ("latest", june(1, 8), 1, 0, 0, 1, 0, 0),
        ("latest", june(1, 9), 3, 1, 1, 0, 1, 1),
        ("weather", june(1, 9), 2, 1, 0, 0, 1, 1),
    ]


def test_find_stale_sensors(run):
    readings = [
        (1, 1, "07-01T00:00:00"),
        (1, 2, "06-01T00:00:00"),
        (1, 2, "01-01T00:00:00"),
    ]
    readings += [
        (1, 3, "05-31T23:59:59"),
        (1, 4, "05-30T00:00:01"),
        (2, 5, "01-01T00:00:00"),
    ]
    landing = Landing()
    for station, sensor, time in readings:
        entry = f'{{"sensorsId": {sensor}, "datetime": {{"utc": "2026-{time}Z"}}}}'
        landing.add(1, "latest", station, f'{{"results": [{entry}]}}', status=500)
    stale_sensors = run(
        "dead_sensors", "sensor_id", "days_behind", payloads=landing.rows
    )
    assert stale_sensors == [(3, 30), (4, 31)]


def test_aggregate_daily_pollutants(run):
    before_midnight = june(1, 18, 29)
    local_midnight = june(1, 18, 30)
    feed = [
        message(2, 10, before_midnight),
        message(1, 99, before_midnight),
        message(3, None, before_midnight),
    ]
    feed += [message(4, -1, local_midnight), message(5, 901, local_midnight, sensor=12)]
    feed += [
        message(6, 7, local_midnight, sensor=13, unit="ppb"),
        message(7, 5, local_midnight, station=2, sensor=14),
    ]
    assert run("daily_pollutants", feed=feed * 2, cities=[("Alder", 1)]) == [
        ("Alder", date(2026, 6, 1), "pm25", MASS_UNIT, 10, 10, 1),
        ("Alder", date(2026, 6, 2), "pm25", "ppb", 7, 7, 1),
        ("Alder", date(2026, 6, 2), "pm25", MASS_UNIT, 450, 901, 2),
    ]


def test_repeat_bias(run):
    readings = [(1, 1, 70), (1, 1, 40), (1, 2, 20), (2, 1, 10), (2, 1, 10), (2, 2, 40)]
    rows = [("Alder", value, june(day, hour), None) for day, hour, value in readings]
    rows += [("Alder", 251, june(3)), ("Alder", None, june(3))]
    assert run("repeat_bias", air=rows) == [
        ("Alder", date(2026, 6, 1), 3, 2, approx(130 / 3), 30, True),
        ("Alder", date(2026, 6, 2), 3, 2, 20, 25, False),
        ("Alder", date(2026, 6, 3), 2, 1, 251, None, False),
    ]


def test_city_freshness(run):
    now = datetime.fromisoformat(builders.LOADED_AT)
    ages = {"Alder": timedelta(minutes=90, seconds=59), "Birch": timedelta(minutes=91)}
    result = run(
        *("city_freshness", "city", "feed", "age_minutes", "is_stale"),
        air=[(city, None, now - age, 9, june(30, 23)) for city, age in ages.items()],
        weather=[("Birch", 1, 1, 1, now)],
        cities=[("Alder", 1, "Alder,ZZ"), ("Birch", 2), ("Cedar", None)],
    )
    assert result == [
        ("Alder", "air", 90, False),
        ("Alder", "weather", None, True),
        ("Birch", "air", 91, True),
    ]


def test_backtest_trend_forecast(run):
    rows = daily_series({0: 400, 1: 10, 2: 20, 3: 30, 4: 40, 5: 47, 6: 501, 7: 70})
    rows += daily_series({1: 30, 2: 20, 3: 10, 4: 0, 5: 2}, "Birch")
    rows += daily_series({1: 1, 2: 2, 3: 3, 4: 4}, "Cedar")
    assert run("backtest_trend_forecast", air=rows) == [
        ("Alder", 1, approx(3), approx(7)),
        ("Birch", 1, approx(2), approx(2)),
    ]


def test_next_day_weather_correlations(run):
    rows = daily_series({2: 10, 3: 20, 4: 30, 5: 501}) + daily_series(
        {2: 50, 3: 40}, "Birch"
    )
    weather_rows = [
        ("Alder", 20 + day / 1000, 10 * day, 9 - day, june(day)) for day in (1, 2, 3, 4)
    ]
    weather_rows += [("Birch", 20, None, day, june(day)) for day in (1, 2)]
    pooled_wind_corr = np.corrcoef([8, 7, 6, 1, 2], [10, 20, 30, 50, 40])[0, 1]
    assert run("next_day_weather_correlations", air=rows, weather=weather_rows) == [
        (None, 5, approx(pooled_wind_corr), approx(1), None),
        ("Alder", 3, approx(-1), approx(1), None),
        ("Birch", 2, None, None, None),
    ]


def test_spike_rate_by_weather(run):
    conditions = [(70, 5.004), (70, 5), (71, 5.005), (None, 9), (71, 1)]
    weather_rows = [
        ("Alder", 20, *pair, june(day)) for day, pair in enumerate(conditions, 1)
    ]
    rows = daily_series({2: 120, 3: 121, 4: 500, 5: 300, 6: 501})
    assert run("spike_rate_by_weather", air=rows, weather=weather_rows) == [
        (False, False, 2, 1, 0.5, 120.5),
        (True, True, 1, 1, 1, 500),
    ]


def test_monthly_city_report(run):
    pm25_values = [
        threshold + offset
        for threshold in (15, 30, 60, 90, 120, 250)
        for offset in (0, 0.5)
    ]
    rows = (
        daily_series({0: 7, 20: 501, 21: None} | dict(enumerate(pm25_values, 1)))
        + daily_series({1: 15}) * 9
    )
    assert run("monthly_city_report", air=rows) == [
        ("Alder", date(2026, 5, 1), 1, 7, 0, 1, 0, 0, 0, 0, 0),
        ("Alder", date(2026, 6, 1), 12, approx(1133 / 12), 11, 3, 2, 2, 2, 2, 1),
    ]


def test_rolling_trend(run):
    rows = daily_series({1: 10, 2: 501, 7: 20, 8: 30, 30: 40, 31: 50})
    assert run(
        "rolling_trend", "avg_pm25", "days_7", "avg_7", "days_30", "avg_30", air=rows
    ) == [
        (10, 1, 10, 1, 10),
        (20, 2, 15, 2, 15),
        (30, 2, 25, 3, 20),
        (40, 1, 40, 4, 25),
        (50, 2, 45, 4, 35),
    ]


def test_hourly_profile(run):
    rows = [
        ("Alder", value, june(1, 0, 59), None)
        for value in (0, 60, 60, 61, 500, 501, -1)
    ]
    rows.append(("Alder", 5, june(1, 1)))
    assert run("hourly_profile", air=rows) == [
        ("Alder", 0, 4, 155.25, 0.5),
        ("Alder", 1, 1, 5, 1),
    ]


def test_flagged_cities(run):
    rows = daily_series({1: 500, 2: 501, 4: 700}) * 2 + daily_series({1: 500}, "Birch")
    rows += [("Alder", 600, None), (None, 500.5, None)]
    assert run("flagged_cities", air=rows) == [
        (None, 1, 1, None, None, 500.5),
        ("Alder", 5, 3, date(2026, 6, 2), date(2026, 6, 4), 700),
    ]


def test_weather_violations(run):
    measurements = [
        (-90, 0, 0),
        (60, 100, 115),
        (-90.1, 101, None),
        (60.1, None, -0.1),
        (0, -1, 115.1),
    ]
    weather_rows = [
        *(("Alder", *values, june(1)) for values in measurements),
        (None, 0, 0, 0, None),
    ]
    assert run("weather_violations", "id", "check_name", weather=weather_rows) == [
        *((3, "possible_humidity"), (3, "possible_temperature")),
        *((4, "possible_temperature"), (4, "possible_wind_speed")),
        *((5, "possible_humidity"), (5, "possible_wind_speed")),
        *((6, "not_null_city"), (6, "not_null_recorded_at")),
    ]
