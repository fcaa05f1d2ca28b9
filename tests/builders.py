"""Builders for small test tables. All cities, stations, responses and readings are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hazeline import schemas
from hazeline.config import MASS_UNIT

LOADED_AT = "2026-07-01 00:00:00"


def arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in column order, coercing decimals and ISO timestamps."""
    schema = to_arrow_schema(schemas.SCHEMAS[table])
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), schemas.SCHEMAS[table])


def air(spark: SparkSession, rows, first_id: int = 1) -> DataFrame:
    """Build a raw air quality DataFrame with sequential IDs.

    Each row is ``(city, value, recorded_at[, location_id[, inserted_at]])``.
    """

    def make_row(
        row_id, city, value, recorded_at, location_id=1, inserted_at=LOADED_AT
    ):
        return row_id, city, location_id, value, recorded_at, inserted_at

    return frame(
        spark, schemas.RAW_AIR, [make_row(i, *r) for i, r in enumerate(rows, first_id)]
    )


def weather(spark: SparkSession, rows, first_id: int = 1) -> DataFrame:
    """Build a raw weather DataFrame with sequential IDs.

    Each row is ``(city, temperature, humidity, wind_speed, recorded_at[, description])``.
    """

    def make_row(
        row_id, city, temperature, humidity, wind_speed, recorded_at, description="haze"
    ):
        return (
            row_id,
            city,
            temperature,
            humidity,
            wind_speed,
            description,
            recorded_at,
            LOADED_AT,
        )

    return frame(
        spark,
        schemas.RAW_WEATHER,
        [make_row(i, *r) for i, r in enumerate(rows, first_id)],
    )


def registry(spark: SparkSession, rows) -> DataFrame:
    """Build a city registry DataFrame.

    Each row is ``(city, location_id[, weather_query[, latitude, longitude]])``.
    """
    return frame(
        spark, schemas.REGISTRY, [(*row, None, None, None)[:5] for row in rows]
    )


def stations(spark: SparkSession, rows) -> DataFrame:
    """Build a stations DataFrame.

    Each row is ``(location_id, latitude, longitude[, last_seen_utc[, parameter_ids]])``.
    """

    def make_row(
        location_id, latitude, longitude, last_seen="2026-07-13", parameter_ids=(2,)
    ):
        return (
            location_id,
            f"site {location_id}",
            latitude,
            longitude,
            parameter_ids,
            last_seen,
        )

    return frame(spark, schemas.STATIONS, [make_row(*r) for r in rows])


def message(
    message_id,
    value,
    observed_at,
    received_at=None,
    station=1,
    sensor=11,
    unit=MASS_UNIT,
) -> tuple:
    """Build a PM2.5 sensor feed row."""
    return (
        message_id,
        station,
        sensor,
        "pm25",
        value,
        unit,
        observed_at,
        received_at or observed_at,
    )


def station_body(*sensors: tuple, **fields) -> str:
    """Build a station response body from ``(sensor_id, parameter_name)`` pairs."""
    parameter_ids = {"pm10": 1, "pm25": 2, "no2": 3, "o3": 4}
    sensor_records = [
        {"id": sensor_id, "parameter": {"id": parameter_ids.get(name), "name": name}}
        for sensor_id, name in sensors
    ]
    return json.dumps({"results": [{"sensors": sensor_records, **fields}]})


def latest_body(*readings: tuple) -> str:
    """Build a latest-reading response body for 14 July 2026.

    Each reading is ``(sensor_id, value, utc_hour)``.
    """
    results = [
        {
            "sensorsId": sensor_id,
            "value": value,
            "datetime": {
                "utc": f"2026-07-14T{hour:02}:00:00Z",
                "local": f"2026-07-14T{hour + 5:02}:30:00+05:30",
            },
        }
        for sensor_id, value, hour in readings
    ]
    return json.dumps({"results": results})


def weather_body(
    temp=25.5, humidity=60, speed=3, description="haze", dt=1784059200
) -> str:
    """Build a weather response body. The default time is 20:00 UTC on 14 July 2026."""
    return json.dumps(
        {
            "main": {"temp": temp, "humidity": humidity},
            "wind": {"speed": speed},
            "weather": [{"description": description}],
            "dt": dt,
        }
    )


class Landing:
    """Builder for payload rows that assigns sequential IDs in insertion order."""

    def __init__(self):
        self.rows = []
        self._ids = count(1)

    def add(
        self, poll_id, source, target, body, status=200, fetched_at=None
    ) -> "Landing":
        station, query = (None, target) if source == "weather" else (target, None)
        payload_id = next(self._ids)
        fetched_at = fetched_at or datetime(2026, 7, 15, poll_id % 24, payload_id % 60)
        self.rows.append(
            (payload_id, poll_id, source, station, query, status, body, fetched_at)
        )
        return self

    def add_reading(self, poll_id, station, value, hour=1) -> "Landing":
        """Add the station and latest-reading responses for a station with one PM2.5 sensor."""
        self.add(poll_id, "station", station, station_body((7, "pm25")))
        return self.add(poll_id, "latest", station, latest_body((7, value, hour)))

    def frame(self, spark: SparkSession) -> DataFrame:
        return frame(spark, schemas.PAYLOADS, self.rows)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value
