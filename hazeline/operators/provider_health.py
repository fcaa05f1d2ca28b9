"""Provider health metrics from landed responses: request errors, stale sensors and schema drift."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    min_by,
    parse_json,
    regexp_replace,
    struct,
    transform,
)

from hazeline.functions.json_fields import json_array, json_object, json_type
from hazeline.functions.logic import all_not_null
from hazeline.functions.times import hour_start, periods_between
from hazeline.operators.joins import join_summary
from hazeline.operators.responses import (
    HTTP_OK,
    explode_latest_readings,
    with_parsed_body,
)
from hazeline.sources.scratch import materialize

HTTP_RATE_LIMITED = 429

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LEVELS_PER_PASS = 6


def request_health(payloads: DataFrame) -> DataFrame:
    """Count requests per source and hour by outcome, along with the number of retries."""
    request_key = ["poll_id", "source", "location_id", "weather_query"]
    hour = hour_start(col("fetched_at")).alias("hour_start")
    requests = payloads.select(
        "payload_id", *request_key, "status_code", hour
    ).distinct()

    # Compute retries as requests minus first attempts. This avoids ranking every attempt, so it
    # stays cheap in a retry storm.
    first_attempts = requests.groupBy(*request_key).agg(
        min_by("hour_start", "payload_id").alias("hour_start")
    )
    combined = requests.unionByName(first_attempts, allowMissingColumns=True)
    status = col("status_code")
    is_request = all_not_null("payload_id")
    return combined.groupBy("source", "hour_start").agg(
        count_if(is_request).alias("requests"),
        count_if(status == HTTP_OK).alias("succeeded"),
        count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
        count_if(is_request & status.isNull()).alias("timed_out"),
        count_if(~status.isin(HTTP_OK, HTTP_RATE_LIMITED)).alias("failed"),
        (count_if(is_request) - count_if(~is_request)).alias("retries"),
    )


def dead_sensors(
    payloads: DataFrame, max_lag: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find listed sensors whose last reading lags their station's by more than ``max_lag``."""
    readings = explode_latest_readings(payloads.where(col("location_id").isNotNull()))
    sensors = materialize(
        readings.where(col("sensor_id").isNotNull())
        .groupBy("location_id", "sensor_id")
        .agg(F.max("observed_utc").alias("last_observed_utc"))
    )
    sensor_last = col("last_observed_utc")
    station_last = col("station_last_utc")
    stations = sensors.groupBy("location_id").agg(
        F.max(sensor_last).alias("station_last_utc")
    )
    joined = join_summary(sensors, stations, ["location_id"])
    stale = joined.where(station_last - sensor_last > lit(max_lag))
    return stale.withColumn(
        "days_behind", periods_between(sensor_last, station_last, timedelta(days=1))
    )


def payload_schema_drift(payloads: DataFrame) -> DataFrame:
    """Report each source's JSON paths and types, with payload counts and first and last fetch times.

    Billions of bodies share a few hundred JSON shapes, so payloads are aggregated by shape first
    and only the distinct shapes are flattened.
    """
    parsed = with_parsed_body(payloads.where(col("status_code") == HTTP_OK))
    objects = parsed.where(col("document").isNotNull() & col("body").rlike(r"\A\s*\{"))
    shape = _mask_json_values(col("body")).alias("shape")
    shapes = (
        objects.select("payload_id", "source", "fetched_at", shape)
        .distinct()
        .groupBy("source", "shape")
        .agg(
            F.min("payload_id").alias("example_id"),
            count("*").alias("payload_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    fields = _fields(shapes.withColumn("node", parse_json("shape")).drop("shape"))
    return (
        fields.distinct()
        .groupBy("source", "field_path", "json_type")
        .agg(
            F.sum("payload_count").alias("payload_count"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )


def _mask_json_values(json_text: Column) -> Column:
    """Replace string values in valid JSON with empty strings and numbers with 0, preserving keys."""
    string_pattern = rf'({_JSON_STRING})\s*+(:)|(?=(")){_JSON_STRING}'
    strings_masked = regexp_replace(json_text, string_pattern, "$1$2$3$3")
    number_pattern = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)[\d-][\d.eE+-]*+'
    return regexp_replace(strings_masked, number_pattern, r"$1\0")


def _fields(roots: DataFrame) -> DataFrame:
    """Flatten ``node`` into one row per nested value, with its ``field_path`` and ``json_type``.

    Each pass expands a few levels of nesting. Passes repeat until every ``node`` is expanded.
    """
    passthrough_columns = [name for name in roots.columns if name != "node"]
    null_string = lit(None).cast("string")
    nodes = roots.withColumns({"field_path": null_string, "json_type": null_string})
    expand_level = inline(_expand_json_node())
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select(*passthrough_columns, expand_level)
        nodes = materialize(nodes)
        if nodes.where(col("node").isNotNull()).isEmpty():
            return nodes.where(col("field_path").isNotNull()).drop("node")


def _expand_json_node() -> Column:
    path, node = col("field_path"), col("node")

    def build_entry(
        field_path: Column, field_type: Column, pending_node: Column
    ) -> Column:
        return struct(
            field_path.alias("field_path"),
            field_type.alias("json_type"),
            pending_node.alias("node"),
        )

    def build_child(field_path: Column, value: Column) -> Column:
        return build_entry(field_path, json_type(value), value)

    members = transform(
        map_entries(json_object(node, "$")),
        lambda member: build_child(
            concat_ws(".", path, member["key"]), member["value"]
        ),
    )
    elements = transform(
        json_array(node, "$"),
        lambda element: build_child(concat(path, lit("[]")), element),
    )
    parent_entry = build_entry(path, col("json_type"), lit(None).cast("variant"))
    return concat(array(parent_entry), coalesce(members, elements, array()))
