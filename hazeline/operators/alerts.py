"""Raise health alerts when a reading exceeds the threshold and the previous reading did not.

The first reading of a day is compared with the last reading of the station's previous day with
data; all others are compared within the same day. Partitioning by day avoids skew from high-volume
stations, and lets a stream recompute only the days affected by late or corrected messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    lag,
    lit,
    max_by,
    min_by,
)

from hazeline.config import ALERT_PM25, PM25
from hazeline.functions.labels import is_plausible
from hazeline.functions.logic import null_as_false, all_not_null
from hazeline.functions.times import day_of
from hazeline.operators.feed import join_registry

STATION_DAY_KEY = ["observed_date", "location_id"]

_TRANSITION_COLUMNS = [
    "location_id",
    "observed_utc",
    "value",
    "previous_value",
    "highest_sent",
]


def alert_messages(feed: DataFrame) -> DataFrame:
    """Select the columns needed for alerts from plausible PM2.5 messages, dropping nulls."""
    pm25_messages = feed.where((col("pollutant") == PM25) & is_plausible(col("value")))
    day = day_of("observed_utc").alias("observed_date")
    return pm25_messages.select(
        day, "location_id", "observed_utc", "message_id", "value"
    ).dropna()


def latest_readings(messages: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the latest ``value`` and the highest sent."""
    return messages.groupBy(*STATION_DAY_KEY, "observed_utc").agg(
        max_by("value", "message_id").alias("value"),
        F.max("value").alias("highest_sent"),
    )


def day_boundary_readings(readings: DataFrame) -> DataFrame:
    """Return each station-day's first reading, with the day's last value as ``closing_value``."""
    return readings.groupBy(*STATION_DAY_KEY).agg(
        F.min("observed_utc").alias("observed_utc"),
        min_by("value", "observed_utc").alias("value"),
        min_by("highest_sent", "observed_utc").alias("highest_sent"),
        max_by("value", "observed_utc").alias("closing_value"),
    )


def adjacent_days(station_days: DataFrame, calendars: DataFrame) -> DataFrame:
    """Return each station-day along with that station's previous and next ``days`` with data."""
    day = col("observed_date")
    previous_day = array_max(F.filter("days", lambda other: other < day))
    next_day = array_min(F.filter("days", lambda other: other > day))
    exploded_days = explode(array_compact(array(previous_day, day, next_day))).alias(
        "observed_date"
    )
    return station_days.join(calendars, "location_id").select(
        exploded_days, "location_id"
    )


def intraday_transitions(readings: DataFrame) -> DataFrame:
    """Return all readings except each station-day's first, with their ``previous_value``."""
    station_day_window = Window.partitionBy(*STATION_DAY_KEY).orderBy("observed_utc")
    transitions = readings.withColumn(
        "previous_value", lag("value").over(station_day_window)
    )
    return transitions.where(all_not_null("previous_value")).select(
        *_TRANSITION_COLUMNS
    )


def get_cross_day_transitions(
    boundary_readings: DataFrame, changed: Column | None = None
) -> DataFrame:
    """Return each station-day's first reading with its ``previous_value``.

    By default, ``boundary_readings`` must cover all days of each station. If a ``changed``
    predicate is given, only the transitions that the changed days can affect are returned, and the
    input only needs to cover their ``adjacent_days``.
    """
    station_window = Window.partitionBy("location_id").orderBy("observed_date")
    is_affected = (
        lit(True) if changed is None else changed | lag(changed).over(station_window)
    )
    transitions = boundary_readings.withColumns(
        {
            "previous_value": lag("closing_value").over(station_window),
            "affected": is_affected,
        }
    )
    return transitions.where("affected").select(*_TRANSITION_COLUMNS)


def detect_threshold_crossings(
    transitions: DataFrame, registry: DataFrame, threshold: int = ALERT_PM25
) -> DataFrame:
    """Return the transitions that rise above ``threshold``, once for each city of the station."""
    crossings = transitions.where(
        (col("value") > threshold) & ~null_as_false(col("previous_value") > threshold)
    )
    return join_registry(crossings, registry).select(
        "city", "observed_utc", "value", "previous_value"
    )


def threshold_alerts(
    feed: DataFrame, registry: DataFrame, threshold: int = ALERT_PM25
) -> DataFrame:
    """Build an alert for each time a city's PM2.5 rose above ``threshold`` in a stored feed."""
    readings = latest_readings(alert_messages(feed))
    transitions = intraday_transitions(readings).union(
        get_cross_day_transitions(day_boundary_readings(readings))
    )
    return detect_threshold_crossings(transitions, registry, threshold)
