"""Validate and aggregate messages pushed by stations.

Each message holds one measurement. Redelivered messages are exact duplicates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from hazeline import config
from hazeline.functions.logic import null_as_false, all_not_null
from hazeline.functions.numeric import exact_mean
from hazeline.functions.times import to_local
from hazeline.schemas import SENSOR_FEED, require_schema

ACCEPTED = "ok"

_REQUIRED = ("location_id", "sensor_id", "pollutant", "value", "unit", "observed_utc")


def join_registry(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each row once per city configured with its station, dropping unregistered stations."""
    return df.join(registry.select("city", "location_id"), "location_id")


def validate_messages(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate messages and set ``verdict`` to the first failed validation rule, or ``ok``.

    String comparisons are exact. High and late values pass, because the marts flag them downstream.
    Raises a SchemaError if a column is missing or has the wrong type.
    """
    messages = require_schema(feed, SENSOR_FEED).distinct()
    pollutant = col("pollutant")
    unit = col("unit")
    is_gas = pollutant.isin(*config.GASES)
    verdict = (
        when(~all_not_null(*_REQUIRED), "missing_field")
        .when(col("listed").isNull(), "unknown_station")
        .when(~is_gas & ~pollutant.isin(*config.PARTICLES), "unknown_pollutant")
        .when(
            (unit != config.MASS_UNIT) & ~(is_gas & (unit == config.GAS_UNIT)),
            "bad_unit",
        )
        .when(col("value") < 0, "negative_value")
        .when(col("observed_utc") > col("received_utc"), "future_time")
        .otherwise(ACCEPTED)
    )
    station_lookup = stations.select("location_id", lit(True).alias("listed"))
    joined = messages.join(station_lookup, "location_id", "left")
    return joined.select(*messages.columns, verdict.alias("verdict"))


def validate_pm25_messages(
    feed: DataFrame,
    registry: DataFrame,
    utc_offset: timedelta = config.LOCAL_UTC_OFFSET,
) -> DataFrame:
    """Return each distinct PM2.5 message once per city, with its local time and a ``verdict``.

    Messages with the verdict ``ok`` can be loaded into the raw air table.
    """
    verdict = (
        when(~all_not_null("value", "observed_utc"), "missing_field")
        .when(~null_as_false(col("unit") == config.MASS_UNIT), "bad_unit")
        .when(col("value") < 0, "negative_value")
        .otherwise(ACCEPTED)
    )
    messages = feed.where(col("pollutant") == config.PM25).distinct()
    return join_registry(messages, registry).withColumns(
        {"recorded_at": to_local(col("observed_utc"), utc_offset), "verdict": verdict}
    )


def daily_pollutants(
    feed: DataFrame,
    registry: DataFrame,
    pollutants: Sequence[str] = config.TRACKED_POLLUTANTS,
    utc_offset: timedelta = config.LOCAL_UTC_OFFSET,
) -> DataFrame:
    """Compute the daily mean, maximum and count per city, pollutant and unit.

    A correction supersedes the original message. Each city has one configured station, so the
    aggregation runs per station and city names are joined afterwards.
    """
    complete_messages = feed.where(col("pollutant").isin(*pollutants)).dropna()
    payload = struct("location_id", "pollutant", "unit", "value")
    latest_messages = complete_messages.groupBy("sensor_id", "observed_utc").agg(
        max_by(payload, "message_id").alias("content")
    )
    local_date = to_local(col("observed_utc"), utc_offset).cast("date")
    group_cols = ["reading_date", "pollutant", "unit"]
    station_days = (
        latest_messages.select(local_date.alias("reading_date"), "content.*")
        .groupBy("location_id", *group_cols)
        .agg(
            exact_mean(col("value")).alias("avg_value"),
            F.max("value").alias("max_value"),
            count("*").alias("num_readings"),
        )
    )
    return join_registry(station_days, registry).select(
        "city", *group_cols, "avg_value", "max_value", "num_readings"
    )
