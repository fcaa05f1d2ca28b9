"""Input table names and schemas. All columns are nullable so invalid rows reach quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_AIR = "raw_air_quality"
RAW_WEATHER = "raw_weather"
REGISTRY = "city_registry"
STATIONS = "stations"
PAYLOADS = "payloads"
SENSOR_FEED = "sensor_feed"
DUMP_LINES = "dump_lines"
RAW_TABLES = (RAW_AIR, RAW_WEATHER)

MEASURE_TYPE = DecimalType(18, 6)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    RAW_AIR: _build_schema(
        id=LongType(),
        city=StringType(),
        location_id=LongType(),
        value=MEASURE_TYPE,
        recorded_at=TimestampNTZType(),
        inserted_at=TimestampNTZType(),
    ),
    RAW_WEATHER: _build_schema(
        id=LongType(),
        city=StringType(),
        temperature=MEASURE_TYPE,
        humidity=IntegerType(),
        wind_speed=MEASURE_TYPE,
        weather_description=StringType(),
        recorded_at=TimestampNTZType(),
        inserted_at=TimestampNTZType(),
    ),
    REGISTRY: _build_schema(
        city=StringType(),
        location_id=LongType(),
        weather_query=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
    STATIONS: _build_schema(
        location_id=LongType(),
        name=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        parameter_ids=ArrayType(IntegerType()),
        last_seen_utc=TimestampNTZType(),
    ),
    PAYLOADS: _build_schema(
        payload_id=LongType(),
        poll_id=LongType(),
        source=StringType(),
        location_id=LongType(),
        weather_query=StringType(),
        status_code=IntegerType(),
        body=StringType(),
        fetched_at=TimestampNTZType(),
    ),
    SENSOR_FEED: _build_schema(
        message_id=LongType(),
        location_id=LongType(),
        sensor_id=LongType(),
        pollutant=StringType(),
        value=MEASURE_TYPE,
        unit=StringType(),
        observed_utc=TimestampNTZType(),
        received_utc=TimestampNTZType(),
    ),
    DUMP_LINES: _build_schema(line_no=LongType(), line_text=StringType()),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def require_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table``, or raise a SchemaError listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
    return df.select(*SCHEMAS[table].names)
