"""Streaming detection of health alerts and sensor outages from pushed messages."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.config import ALERT_PM25, OUTAGE_AFTER
from hazeline.functions.times import time_literal
from hazeline.operators import alerts, outages
from hazeline.operators.alerts import STATION_DAY_KEY
from hazeline.operators.feed import join_registry
from hazeline.session import run_concurrently
from hazeline.sources.parts import PartitionedTable, by_bucket, by_date
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Store
from hazeline.streaming.sink import write_to_store

ALERTS = PartitionedTable(
    "threshold_alerts", ["observed_utc", "city"], {"observed_utc": by_date}
)
ALERT_MESSAGES = PartitionedTable(
    "alert_messages", STATION_DAY_KEY, {"observed_date": by_date}
)
ALERT_DAY_EDGES = PartitionedTable(
    "alert_day_edges", STATION_DAY_KEY, {"observed_date": by_date}
)
ALERT_CALENDARS = PartitionedTable(
    "alert_calendars", ["location_id"], {"location_id": by_bucket}
)

# Partition by the gap's end date so that gaps that closed before a batch are never read.
_GAP_KEY = ["resumed_at", "sensor_id"]
OUTAGES = PartitionedTable("sensor_outages", _GAP_KEY, {"resumed_at": by_date})
SPELLS = PartitionedTable(
    "sensor_spells", _GAP_KEY, {"resumed_at": by_date, "sensor_id": by_bucket}
)

_FEED_END = f"{OUTAGES.name}.feed_end"


def stream_threshold_alerts(
    feed: DataFrame,
    registry: DataFrame,
    store: Store,
    every: timedelta | None = None,
    level: int = ALERT_PM25,
) -> StreamingQuery:
    """Stream updates to ``threshold_alerts``.

    Late and corrected messages can insert, update or delete alerts. Each batch rereads the messages
    of the affected station-days, plus one row each for the previous and next day with data, which
    are looked up in the station's calendar.
    """

    def process_batch(commit: Commit, messages: DataFrame) -> None:
        readings = materialize(
            alerts.latest_readings(ALERT_MESSAGES.with_stored(commit, messages))
        )
        new_boundaries = alerts.day_boundary_readings(readings).withColumn(
            "version", lit(commit.version)
        )
        calendars, *_ = run_concurrently(
            store.spark,
            [
                partial(_extend_calendars, commit, readings),
                partial(ALERT_MESSAGES.add, commit, messages),
                partial(ALERT_DAY_EDGES.upsert, commit, new_boundaries),
            ],
        )
        boundaries = ALERT_DAY_EDGES.matching(
            commit, alerts.adjacent_days(new_boundaries, calendars)
        )
        cross_day = alerts.get_cross_day_transitions(
            boundaries, changed=col("version") == commit.version
        )
        transitions = alerts.intraday_transitions(readings).union(cross_day)
        # Only readings that exceeded the threshold in some version can have a new or stale alert.
        candidates = materialize(transitions.where(col("highest_sent") > level))
        crossings = alerts.detect_threshold_crossings(candidates, registry, level)
        ALERTS.upsert(commit, crossings, remove=join_registry(candidates, registry))

    return write_to_store(
        alerts.alert_messages(feed), store, ALERTS.name, process_batch, every
    )


def stream_sensor_outages(
    feed: DataFrame,
    store: Store,
    every: timedelta | None = None,
    max_silence: timedelta = OUTAGE_AFTER,
) -> StreamingQuery:
    """Stream updates to ``sensor_outages``.

    An outage opens when a sensor stops reporting and closes when it resumes. Time comes from feed
    timestamps, never the wall clock. Each batch recomputes the activity sessions of its sensors
    from its earliest message onward, and extends the open outages of all other sensors.
    """

    def process_batch(commit: Commit, messages: DataFrame) -> None:
        batch_start, batch_end = messages.agg(
            F.min("received_utc"), F.max("received_utc")
        ).first()
        prev_end = datetime.fromisoformat(
            commit.marks.get(_FEED_END, datetime.min.isoformat())
        )
        feed_end = max(prev_end, batch_end or prev_end)
        commit.marks[_FEED_END] = feed_end.isoformat()

        sessions = outages.build_activity_sessions(messages, max_silence)
        candidates = outages.merge_sessions(sessions, max_silence).limit(0)
        if SPELLS.name in commit:
            since = batch_start or feed_end
            resumed_at = col("resumed_at")
            recent = SPELLS.read_days(commit, since.date(), None, undated=True)
            candidates = recent.where(
                resumed_at.isNull() | (resumed_at >= time_literal(since))
            )
        active_ids = sessions.select("sensor_id").distinct()
        stale_sessions = materialize(
            candidates.join(active_ids, "sensor_id", "left_semi")
        )
        idle_sessions = candidates.where("resumed_at IS NULL").join(
            active_ids, "sensor_id", "left_anti"
        )

        sessions = sessions.unionByName(stale_sessions.select(*outages.SESSION_COLUMNS))
        sessions = materialize(outages.merge_sessions(sessions, max_silence))
        current_sessions = sessions.unionByName(idle_sessions)
        outages_df = outages.find_outages(
            current_sessions, time_literal(feed_end), max_silence
        )
        run_concurrently(
            store.spark,
            [
                partial(SPELLS.upsert, commit, sessions, remove=stale_sessions),
                partial(OUTAGES.upsert, commit, outages_df, remove=stale_sessions),
            ],
        )

    arrivals = feed.select("sensor_id", "received_utc")
    return write_to_store(arrivals, store, OUTAGES.name, process_batch, every)


def _extend_calendars(commit: Commit, readings: DataFrame) -> DataFrame:
    """Return all ``days`` with data for the batch's stations, upserting only changed calendars."""
    batch_days = readings.groupBy("location_id").agg(
        collect_set("observed_date").alias("days")
    )
    combined = batch_days.withColumn("known", lit(0))
    if ALERT_CALENDARS.name in commit:
        existing = ALERT_CALENDARS.matching(commit, batch_days)
        combined = combined.union(existing.withColumn("known", size("days")))
    days = array_distinct(flatten(collect_list("days"))).alias("days")
    calendars = materialize(
        combined.groupBy("location_id").agg(days, F.max("known").alias("known"))
    )
    ALERT_CALENDARS.upsert(
        commit, calendars.where(size("days") > col("known")).drop("known")
    )
    return calendars
