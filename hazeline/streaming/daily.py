"""Daily marts updated incrementally from streams of raw rows.

Spark's state store holds the totals for each city-day and emits those changed by a micro-batch.
There is no watermark because late data is never dropped: a reading from years ago still counts
toward its own day. The state has one small entry per row of the trends mart.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hazeline.config import RECENT_SINCE
from hazeline.functions.logic import all_not_null
from hazeline.functions.times import day_of
from hazeline.operators import marts, panels, totals
from hazeline.plans.day_totals import LIVE_POLLUTION_WEATHER, LIVE_TRENDS
from hazeline.session import run_concurrently
from hazeline.sources.parts import PartitionedTable, by_bucket, by_week
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Store
from hazeline.streaming.sink import write_to_store

LIVE_STATUS = PartitionedTable("live_status", ["city"], {"city": by_bucket})
# Partitioned so a batch rewrites only the affected weeks and a city lookup reads only one bucket.
STATUS_DAYS = PartitionedTable(
    "live_status_days",
    totals.CITY_DAY_KEY,
    {"reading_date": by_week, "city": by_bucket},
)

_DAILY_LEVEL_COLUMNS = [*totals.CITY_DAY_KEY, "avg_pm25"]


def stream_daily_trends(
    raw_air: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Stream updates to ``live_trends``; a late spike can flag a day that was already written."""
    trends = marts.build_trends_from_raw(raw_air)
    return write_to_store(trends, store, LIVE_TRENDS.name, LIVE_TRENDS.upsert, every)


def stream_pollution_weather(
    raw_air: DataFrame,
    raw_weather: DataFrame,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream updates to ``live_pollution_weather``, deleting days flagged as sensor errors.

    Both streams feed one aggregation, which avoids buffering raw rows in a stream-stream join.
    """
    air = totals.to_air_totals(marts.stage_air_quality(raw_air))
    combined = air.unionByName(
        totals.weather_terms(raw_weather), allowMissingColumns=True
    )

    def process_batch(commit: Commit, updated_totals: DataFrame) -> None:
        trends = marts.pollution_trends(totals.finalize_air_totals(updated_totals))
        joined = marts.pollution_weather(
            trends, totals.finalize_weather_totals(updated_totals)
        )
        flagged_days = trends.where("likely_sensor_error")
        LIVE_POLLUTION_WEATHER.upsert(commit, joined, remove=flagged_days)

    table_name = LIVE_POLLUTION_WEATHER.name
    return write_to_store(
        totals.merge_totals(combined), store, table_name, process_batch, every
    )


def stream_current_status(
    raw_air: DataFrame,
    store: Store,
    every: timedelta | None = None,
    since: date = RECENT_SINCE,
) -> StreamingQuery:
    """Stream updates to ``live_status``.

    If a late spike flags the current status day as a sensor error, the city falls back to its
    previous clean day, or is deleted if it has none. History is read only for flagged cities;
    otherwise the new status is derived from the previous status and the updated days.
    """

    def process_batch(commit: Commit, updated_days: DataFrame) -> None:
        flagged_cities = updated_days.where("likely_sensor_error").select("city")
        days = marts.clean_trends(updated_days).select(*_DAILY_LEVEL_COLUMNS)
        if LIVE_STATUS.name in commit:
            prev_status = LIVE_STATUS.matching(commit, updated_days)
            history = marts.clean_trends(
                STATUS_DAYS.matching(commit, flagged_cities, ["city"])
            )
            stored_days = _get_status_days(prev_status).union(
                history.select(*_DAILY_LEVEL_COLUMNS)
            )
            days = days.union(
                stored_days.join(updated_days, totals.CITY_DAY_KEY, "left_anti")
            )
        status = materialize(panels.health_advice(panels.latest_per_city(days)))
        run_concurrently(
            store.spark,
            [
                partial(LIVE_STATUS.upsert, commit, status, remove=flagged_cities),
                partial(STATUS_DAYS.upsert, commit, updated_days),
            ],
        )

    recent_trends = marts.build_trends_from_raw(
        raw_air.where(day_of("recorded_at") >= since)
    )
    return write_to_store(recent_trends, store, LIVE_STATUS.name, process_batch, every)


def _get_status_days(status: DataFrame) -> DataFrame:
    """Return the days that determine a status: the last clean day and the last with PM2.5 data."""
    last_day = status.select(
        "city", "reading_date", lit(None).cast("double").alias("avg_pm25")
    )
    last_level = status.where(all_not_null("avg_pm25")).select(
        "city", "level_date", "avg_pm25"
    )
    return last_day.union(last_level)
