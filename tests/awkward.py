"""Generate a complete set of synthetic input tables with many edge cases.

The data includes band boundaries, rounding ties, timestamps at midnight and in a DST gap, tied and
duplicate keys, and nulls in every nullable column. Some response bodies and dump lines are
deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hazeline import schemas
from hazeline.config import MASS_UNIT
from hazeline.sources.tables import table_path
from tests.builders import arrow_table, weather_body

CITIES = [
    "Alder",
    "alder",
    " Alder",
    "",
    "Bir\tch\\n",
    "Céd\nar",
    "Céd\nar",
    "\\N",
    "ﬁr",
    "🌲",
]
STATION_IDS = [-(2**63), -1, 0, 1, 2, 3, 2**63 - 1]
QUERIES = ["A,ZZ", "a,ZZ", "1", ""]
PM25_LEVELS = [
    0,
    15,
    30,
    30.05,
    30.1,
    39.99,
    40,
    50,
    60,
    90,
    120,
    120.000001,
    130,
    250,
    250.01,
    500,
]
# Start of each generated time range. New York's DST gap (02:00 to 03:00) is on the first date.
SPAN_STARTS = [datetime(2026, 3, 8), datetime(2026, 5, 30), datetime(2026, 7, 7)]
MIN_DECIMAL = "-999999999999.999999"
EXTREME_TIMESTAMPS = [
    "0001-01-02",
    "1582-10-10 03:00",
    "1969-12-31 23:59:59.5",
    "9999-12-30",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"results": [',
    "[]",
    "null",
    "{}",
    '{"results": {"a": 1}}',
]


def write_tables(data_dir: Path, seed: int = 0) -> None:
    """Write every input table to ``data_dir``."""
    rng = random.Random(seed)
    generators = {
        schemas.RAW_AIR: _generate_air_rows,
        schemas.RAW_WEATHER: _generate_weather_rows,
        schemas.REGISTRY: _generate_registry_rows,
        schemas.STATIONS: _generate_station_rows,
        schemas.PAYLOADS: _generate_payload_rows,
        schemas.SENSOR_FEED: _generate_feed_rows,
        schemas.DUMP_LINES: _generate_dump_lines,
    }
    for table, generate_rows in generators.items():
        rows = list(generate_rows(rng))
        rng.shuffle(rows)
        pq.write_table(arrow_table(table, rows), table_path(str(data_dir), table))


def write_empty_tables(data_dir: Path) -> None:
    for table in schemas.SCHEMAS:
        pq.write_table(arrow_table(table, []), table_path(str(data_dir), table))


def _maybe_null(rng, value, null_rate=0.05):
    return None if rng.random() < null_rate else value


def _random_time(rng, days=6) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 250_000]))
    return (
        rng.choice(SPAN_STARTS)
        + timedelta(minutes=30 * rng.randrange(48 * days))
        + jitter
    )


def _generate_air_rows(rng):
    for row_id in rng.sample(range(10**6), 3000):
        city = rng.choice(CITIES)
        station = rng.choice(STATION_IDS)
        recorded_at = _random_time(rng)
        value = rng.choice(
            PM25_LEVELS + [-0.25, -999] if rng.random() < 0.1 else PM25_LEVELS
        )
        if station == 1 and rng.random() < 0.97:
            value = 130
        if city in CITIES[:2] and rng.random() < 0.02:
            value = 500.000001
        else:
            city = _maybe_null(rng, city)
        value = {"🌲": None, "ﬁr": 65.1, "": 65.1}.get(
            city, _maybe_null(rng, value, 0.02)
        )
        inserted_at = recorded_at + timedelta(
            minutes=rng.choice([-30, 0, 90, 90, 1440, 4320])
        )
        if station == 2:
            recorded_at = rng.choice(SPAN_STARTS) + timedelta(
                days=rng.randrange(2), hours=2.5
            )
        yield row_id, city, _maybe_null(rng, station), value, _maybe_null(
            rng, recorded_at
        ), inserted_at
    for row_id, recorded_at in enumerate(EXTREME_TIMESTAMPS, 10**6):
        yield row_id, " Alder", 3, rng.choice(
            [MIN_DECIMAL, 0.000001]
        ), recorded_at, _random_time(rng)


def _generate_weather_rows(rng):
    for row_id in rng.sample(range(10**6), 700):
        city = rng.choice(CITIES[1:])
        yield (
            row_id,
            _maybe_null(rng, city),
            _maybe_null(rng, rng.choice([20, 20.01, -20, -20.01, 301.15])),
            _maybe_null(rng, rng.choice([69, 70, 71, 140])),
            _maybe_null(
                rng, 3.3 if city == " Alder" else rng.choice([5, 5.004, 5.005, 6, -1])
            ),
            _maybe_null(
                rng,
                rng.choice(
                    ["", " mist ", "a\tb\r\nc", "\\N", "\\\\t", "धुंध" * 12_000]
                ),
            ),
            _maybe_null(rng, _random_time(rng)),
            _random_time(rng),
        )
    for row_id, recorded_at in enumerate(EXTREME_TIMESTAMPS * 3, 10**6):
        yield row_id, " Alder", MIN_DECIMAL, 2**31 - 1, 3.3, "", recorded_at, _random_time(
            rng
        )


def _random_position(rng, spread: float):
    latitude, longitude = rng.choice(
        [(0, 0), (12, 77), (70, 180), (90, 0), (-89.9999, 45)]
    )
    latitude = min(
        max(latitude + spread * rng.choice([0, rng.uniform(-1, 1)]), -90), 90
    )
    longitude = (
        longitude + spread * rng.choice([0, rng.uniform(-1, 1)]) + 180
    ) % 360 - 180
    if abs(latitude) > 89:
        longitude = rng.uniform(-180, 180) if abs(latitude) < 90 else 0
    return rng.choice([latitude] * 20 + [None, 999, float("nan")]), _maybe_null(
        rng, longitude
    )


def _generate_registry_rows(rng):
    for city in CITIES[:-1] + [f"Candidate {n}" for n in range(12)]:
        station = rng.choice(STATION_IDS + [999])
        query = rng.choice(QUERIES)
        yield city, _maybe_null(rng, station, 0.2), _maybe_null(
            rng, query, 0.2
        ), *_random_position(rng, 0.2)


def _generate_station_rows(rng):
    last_seen = [
        None,
        "2019-01-01",
        "2026-07-06 23:59:59.999999",
        "2026-07-07",
        "2026-07-14",
    ]
    for station in STATION_IDS[:-2] + STATION_IDS[-1:] + list(range(10, 400)):
        parameter_ids = rng.choice(
            [None, [], [1], [None, 1], [2], [2], [2, 2], [None, 1, 2]]
        )
        position = _random_position(rng, rng.choice([0.3, 0.003]))
        yield station, _maybe_null(
            rng, f" site {station % 7}"
        ), *position, parameter_ids, rng.choice(last_seen)


def _maybe_wrong_type(rng, value):
    invalid_values = [None, str(value), True, [value], {"v": value}]
    return rng.choice(invalid_values) if rng.random() < 0.08 else value


def _random_iso_time(rng) -> dict | None:
    hour = rng.randrange(1, 4)
    utc = rng.choice(
        [f"2026-03-08T0{hour}:30:00Z"] * 6 + [f"2026-03-08T0{hour}:30:00-01:00"]
    )
    edge_cases = ["pending", "2026", "2026-02-30T00:00:00Z", "2019-01-01T00:00:00Z"]
    utc = rng.choice([utc] * 12 + edge_cases)
    local = f"2026-03-08T02:{rng.randrange(60):02}:00.5+05:30"
    return _maybe_null(
        rng,
        {"utc": _maybe_wrong_type(rng, utc), "local": _maybe_wrong_type(rng, local)},
    )


def _random_body(rng, source: str) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(
            MALFORMED_BODIES + ['{"message": "slow down"}', '{"message": null}']
        )
    if source == "weather":
        fields = (-3.25, 71, 6, "a\tb", 1772917200 + rng.randrange(3) * 1800)
        body = weather_body(*(_maybe_wrong_type(rng, field) for field in fields))
    elif source == "station":
        names = ["pm25", "pm25", "PM25", "pm10", "no2", "o3", "co"]
        sensors = [
            {
                "id": _maybe_wrong_type(rng, 2**60 + rng.randrange(5)),
                "parameter": _maybe_null(
                    rng,
                    {
                        "id": _maybe_wrong_type(rng, rng.randrange(4)),
                        "name": rng.choice(names),
                    },
                ),
            }
            for _ in range(rng.randrange(6))
        ]
        result = {
            "name": _maybe_wrong_type(rng, "Depot"),
            "coordinates": _maybe_null(
                rng, {"latitude": _maybe_wrong_type(rng, 1.5), "longitude": 2}, 0.3
            ),
            "sensors": _maybe_wrong_type(rng, sensors),
            "datetimeLast": _maybe_null(rng, {"utc": "2026-07-08T00:00:00Z"}, 0.3),
        }
        body = json.dumps({"results": [result, {"sensors": sensors[:1]}]}, indent=1)
    else:
        readings = [
            {
                "sensorsId": _maybe_wrong_type(rng, 2**60 + rng.randrange(5)),
                "value": _maybe_wrong_type(rng, rng.choice(PM25_LEVELS + [-999, 1e3])),
                "datetime": _random_iso_time(rng),
            }
            for _ in range(rng.randrange(7))
        ]
        stale = {
            "sensorsId": 9,
            "value": 1,
            "datetime": {"utc": "2022-10-31T01:45:00Z"},
        }
        body = json.dumps(
            {"results": [_maybe_null(rng, entry) for entry in [stale, *readings]]}
        )
    return body + rng.choice([""] * 20 + [" \n", "}", " trailing text"])


def _generate_payload_rows(rng):
    for payload_id in range(600):
        source = rng.choice(["station", "latest", "weather"])
        row = (
            payload_id,
            rng.randrange(16),
            source,
            _maybe_null(
                rng, rng.choice(STATION_IDS), 0.9 if source == "weather" else 0.05
            ),
            _maybe_null(rng, rng.choice(QUERIES), 0.05 if source == "weather" else 0.9),
            rng.choice([200] * 12 + [None, 404, 429, 500]),
            _random_body(rng, source),
            _random_time(rng, days=1),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_feed_rows(rng):
    for message_id in range(1500):
        observed_at = _random_time(rng, days=3)
        row = (
            message_id,
            _maybe_null(rng, rng.choice(STATION_IDS)),
            _maybe_null(rng, rng.randrange(25)),
            _maybe_null(rng, rng.choice(["pm25"] * 8 + ["PM25", "pm10", "no2", "co"])),
            _maybe_null(rng, rng.choice(PM25_LEVELS + [-1, 501])),
            _maybe_null(rng, rng.choice([MASS_UNIT] * 6 + ["ppb", "μg/m³"])),
            _maybe_null(rng, observed_at),
            rng.choice(
                [
                    observed_at,
                    observed_at + timedelta(hours=8),
                    _random_time(rng, days=3),
                ]
            ),
        )
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_dump_lines(rng):
    def random_field(valid: list[str], malformed: list[str]) -> str:
        return rng.choice(malformed if rng.random() < 0.06 else [*valid, *valid, "\\N"])

    def random_text() -> str:
        return random_field(
            ["Alder", "", r"a\tb", r"a\\tb", r"\\\n", r"\\N", "\\x\\", r"\r\n"], ["\t"]
        )

    def random_int() -> str:
        return random_field(
            ["2", "-1", "007"], ["1.0", "+1", " 1", "", "9" * 20, "3000000000", "１"]
        )

    def random_decimal() -> str:
        valid = ["53.0", "-0.25", "7", "-7.1234565"]
        return random_field(valid, ["12,5", "1e3", ".5", "5.", "NaN", "1" + "0" * 12])

    def random_timestamp() -> str:
        return random_field(
            ["2026-03-08 02:30:00", "2026-05-30 02:30:00", "2026-05-11 00:01:46.7498"],
            ["2026-", "2026-05-11", "2026-02-30 00:00:00", "2026-05-11 24:00:00"]
            + ["2026-05-11T00:00"],
        )

    noise_lines = ["", "--", "\\.", "COPY public.raw_weather (id) FROM stdin;", "12"]
    noise_lines.append("-1\ta\t1\t1\t\\N\t\\N")
    for line_no in range(500):
        table_fields = rng.choice(
            [
                [random_int(), random_decimal()],
                [random_decimal(), random_int(), random_decimal(), random_text()],
            ]
        )
        data_line = "\t".join(
            [
                str(rng.randrange(50)),
                random_text(),
                *table_fields,
                random_timestamp(),
                random_timestamp(),
            ]
        )
        yield line_no, rng.choice(noise_lines) if rng.random() < 0.1 else data_line
