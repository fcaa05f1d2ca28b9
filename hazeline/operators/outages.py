"""Detect sensor outages as gaps between activity sessions (periods of continuous reporting).

Sessions are merged as intervals, which is order-independent and idempotent. A sensor has at most
one more session than it has outages, and sessions are the only state a streaming job needs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit

from hazeline.config import OUTAGE_AFTER
from hazeline.functions.times import minutes_between, time_bucket

SESSION_COLUMNS = ["sensor_id", "active_since", "silent_since"]


def build_activity_sessions(
    feed: DataFrame, max_gap: timedelta = OUTAGE_AFTER
) -> DataFrame:
    """Build one session per sensor and time bucket; a bucket is too short to contain an outage."""
    bucket = time_bucket(col("received_utc"), max_gap)
    grouped = feed.where(col("sensor_id").isNotNull()).groupBy("sensor_id", bucket)
    return grouped.agg(
        F.min("received_utc").alias("active_since"),
        F.max("received_utc").alias("silent_since"),
    ).select(*SESSION_COLUMNS)


def merge_sessions(sessions: DataFrame, max_gap: timedelta = OUTAGE_AFTER) -> DataFrame:
    """Merge sessions at most ``max_gap`` apart and add ``resumed_at``, the next session's start."""
    window = Window.partitionBy("sensor_id").orderBy("active_since", "silent_since")
    previous_end = F.max("silent_since").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        sessions.withColumn(
            "returns", col("active_since") - previous_end > lit(max_gap)
        )
        .withColumn("spell", count_if("returns").over(window))
        .groupBy("sensor_id", "spell")
        .agg(
            F.min("active_since").alias("active_since"),
            F.max("silent_since").alias("silent_since"),
        )
    )
    return merged.select(
        *SESSION_COLUMNS, lead("active_since").over(window).alias("resumed_at")
    )


def find_outages(
    sessions: DataFrame, as_of: Column, max_gap: timedelta = OUTAGE_AFTER
) -> DataFrame:
    """Find the outages that follow merged sessions.

    An ongoing outage has a null ``resumed_at`` and is measured up to ``as_of``.
    """
    start = col("silent_since")
    end = col("silent_until")
    gaps = sessions.withColumn("silent_until", coalesce("resumed_at", as_of))
    return gaps.where(end - start > lit(max_gap)).select(
        "sensor_id",
        start,
        "resumed_at",
        minutes_between(start, end).alias("silent_minutes"),
    )


def sensor_outages(feed: DataFrame, max_gap: timedelta = OUTAGE_AFTER) -> DataFrame:
    """Find all outages longer than ``max_gap`` in a stored feed, as of its latest message."""
    sessions = merge_sessions(build_activity_sessions(feed, max_gap), max_gap)
    return find_outages(sessions, feed.agg(F.max("received_utc")).scalar(), max_gap)
