"""Streaming tests for arrival order, batching, restarts and state between micro-batches."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from hazeline.plans.ingest import REJECTS, ingest_polls
from hazeline.queries.index import equivalent_sql
from hazeline.schemas import PAYLOADS, RAW_AIR, RAW_WEATHER, REGISTRY, SENSOR_FEED
from hazeline.sources import parts
from hazeline.sources.tables import load, read_table_stream
from hazeline.streaming import daily, ingest, monitors
from hazeline.streaming.replay import replay
from tests.builders import (
    Landing,
    air,
    frame,
    message,
    registry,
    weather,
)
from tests.compare import collect_rows

# Query name -> (stream function, source tables, output table, whether it needs the city registry).
STREAMS = {
    "stream_daily_trends": (
        daily.stream_daily_trends,
        [RAW_AIR],
        daily.LIVE_TRENDS.name,
        False,
    ),
    "stream_current_status": (
        daily.stream_current_status,
        [RAW_AIR],
        "live_status",
        False,
    ),
    "stream_pollution_weather": (
        daily.stream_pollution_weather,
        [RAW_AIR, RAW_WEATHER],
        daily.LIVE_POLLUTION_WEATHER.name,
        False,
    ),
    "stream_ingest_air_quality": (ingest.stream_ingest, [PAYLOADS], RAW_AIR, True),
    "stream_feed_ingest": (ingest.stream_feed_ingest, [SENSOR_FEED], RAW_AIR, True),
    "stream_threshold_alerts": (
        monitors.stream_threshold_alerts,
        [SENSOR_FEED],
        monitors.ALERTS.name,
        True,
    ),
    "stream_sensor_outages": (
        monitors.stream_sensor_outages,
        [SENSOR_FEED],
        monitors.OUTAGES.name,
        False,
    ),
}


class StreamHarness:
    """Write rows to landing directories and run a streaming query until all input is processed."""

    def __init__(self, spark, base_dir, start, tables):
        self.spark, self.start = spark, start
        self.landings = {table: base_dir / table for table in tables}
        for landing_dir in self.landings.values():
            landing_dir.mkdir()

    def deliver(self, **batches) -> None:
        for table, batch_df in batches.items():
            batch_df.write.parquet(str(self.landings[table]), mode="append")
        streams = [
            read_table_stream(self.spark, str(path), name)
            for name, path in self.landings.items()
        ]
        self.start(*streams).awaitTermination()


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, store, tmp_path
):
    with store.commit() as commit:
        commit.marks["live_trends.progress"] = {
            "stream_id": "an earlier one",
            "batch": 9,
        }
    harness = StreamHarness(
        spark, tmp_path, partial(daily.stream_daily_trends, store=store), [RAW_AIR]
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        harness.deliver(raw_air_quality=air(spark, [("Alder", 10, "2026-06-01")]))


def test_late_outliers_revert_status_to_previous_day_then_remove_city(
    spark, store, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, partial(daily.stream_current_status, store=store), [RAW_AIR]
    )

    def process_and_read_status(*rows):
        harness.deliver(raw_air_quality=air(spark, [("Alder", *row) for row in rows]))
        return collect_rows(
            store.read(daily.LIVE_STATUS.name), "reading_date", "aqi_category"
        )

    assert process_and_read_status((10, "2026-06-01"), (100, "2026-06-02")) == [
        (date(2026, 6, 2), "Poor")
    ]
    assert process_and_read_status((900, "2026-06-02")) == [(date(2026, 6, 1), "Good")]
    assert process_and_read_status((900, "2026-06-01")) == []


def test_joined_day_is_inserted_when_both_sides_arrive_and_deleted_when_flagged(
    spark, store, tmp_path
):
    start = partial(daily.stream_pollution_weather, store=store)
    harness = StreamHarness(spark, tmp_path, start, [RAW_AIR, RAW_WEATHER])

    def process_and_count_days(**batches):
        harness.deliver(**batches)
        return store.read(daily.LIVE_POLLUTION_WEATHER.name).count()

    assert (
        process_and_count_days(
            raw_weather=weather(spark, [("Alder", 20, 50, 6, "2021-03-01")])
        )
        == 0
    )
    assert (
        process_and_count_days(
            raw_air_quality=air(spark, [("Alder", 10, "2021-03-01")])
        )
        == 1
    )
    assert (
        process_and_count_days(
            raw_air_quality=air(spark, [("Alder", 900, "2021-03-01")])
        )
        == 0
    )


def test_reading_is_ingested_after_station_payload_and_retracted_after_failed_retry(
    spark, store, tmp_path
):
    start = partial(
        ingest.stream_ingest, registry=registry(spark, [("Alder", 1)]), store=store
    )
    harness = StreamHarness(spark, tmp_path, start, [PAYLOADS])
    station_payload, latest_payload, retry_payload = (
        Landing().add_reading(1, 1, 10).add(1, "latest", 1, None, None).rows
    )

    def process_and_read_outputs(*rows):
        harness.deliver(payloads=frame(spark, PAYLOADS, rows))
        return collect_rows(store.read(RAW_AIR), "value"), collect_rows(
            store.read(REJECTS), "reason"
        )

    assert process_and_read_outputs(latest_payload) == ([], [("malformed",)])
    assert process_and_read_outputs(station_payload) == ([(10,)], [])
    assert process_and_read_outputs(retry_payload, latest_payload) == (
        [],
        [("malformed",)],
    )


def test_replay_reads_single_partition_input_with_multiple_tasks(spark):
    input_df = spark.range(150_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS body"
    )
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            size for _, size in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    def start(stream_df):
        return (
            stream_df.writeStream.foreachBatch(record_partition_sizes)
            .trigger(availableNow=True)
            .start()
        )

    replay(start, [input_df])
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 150_000


def test_late_and_corrected_messages_move_an_alert_across_days(spark, store, tmp_path):
    registry_df = registry(spark, [("Alder", 1)])
    start = partial(monitors.stream_threshold_alerts, registry=registry_df, store=store)
    harness = StreamHarness(spark, tmp_path, start, [SENSOR_FEED])

    def process_and_read_alerts(*message_args):
        harness.deliver(sensor_feed=frame(spark, SENSOR_FEED, [message(*message_args)]))
        return collect_rows(
            store.read(monitors.ALERTS.name), "observed_utc", "value", "previous_value"
        )

    assert process_and_read_alerts(1, 150, "2026-07-14") == [
        (datetime(2026, 7, 14), 150, None)
    ]
    assert process_and_read_alerts(2, 130, "2026-07-10") == [
        (datetime(2026, 7, 10), 130, None)
    ]
    assert process_and_read_alerts(3, 120, "2026-07-10") == [
        (datetime(2026, 7, 14), 150, 120)
    ]


def test_outage_is_opened_closed_then_retracted_by_late_message(spark, store, tmp_path):
    start = partial(monitors.stream_sensor_outages, store=store)
    harness = StreamHarness(spark, tmp_path, start, [SENSOR_FEED])

    def process_and_read_outages(*events):
        rows = [
            message(hour, 1, datetime(2026, 7, 14, hour), sensor=sensor_id)
            for sensor_id, hour in events
        ]
        harness.deliver(sensor_feed=frame(spark, SENSOR_FEED, rows))
        outages_df = store.read(monitors.OUTAGES.name)
        return collect_rows(outages_df, "sensor_id", "resumed_at", "silent_minutes")

    assert process_and_read_outages((1, 0), (None, 9)) == [(1, None, 540)]
    assert process_and_read_outages((1, 16)) == [(1, datetime(2026, 7, 14, 16), 960)]
    assert process_and_read_outages((1, 8)) == []


def test_running_stream_quarantines_rejected_message_once(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    rows = [message(1, -1, "2026-07-14"), message(2, 5, "2026-07-14")]
    messages_df = frame(spark, SENSOR_FEED, rows)
    messages_df.write.parquet(landing_dir)
    feed_df = read_table_stream(spark, landing_dir, SENSOR_FEED)
    registry_df = registry(spark, [("Alder", 1)])
    query = ingest.stream_feed_ingest(
        feed_df, registry_df, store, every=timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        messages_df.write.parquet(landing_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.snapshot().marks["feed_ingest.progress"]["stream_id"] == query.id
    assert collect_rows(store.read(ingest.REJECTED_MESSAGES.name), "verdict") == [
        ("negative_value",)
    ]
    assert collect_rows(store.read(RAW_AIR), "recorded_at") == [
        (datetime(2026, 7, 14, 5, 30),)
    ]
