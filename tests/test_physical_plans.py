"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import greatest, lit

from hazeline.operators.joins import join_summary
from hazeline.operators.weather_effects import readings_with_weather
from hazeline.queries.index import all_queries
from tests.builders import weather
from tests.compare import get_physical_plan, session_settings

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(spark, data_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    settings["spark.sql.maxMetadataStringLength"] = "2000"
    with session_settings(spark, settings):
        yield lambda name: get_physical_plan(
            all_queries()[name](spark, str(data_root / "sf0.001"))
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_air_quality", 0),
        ("quality_violations", 0),
        ("pollution_trends", 1),
        ("aqi_categories", 1),
        ("pollution_weather", 2),
        ("current_status", 2),
        ("forecast_next_day", 2),
        ("backtest_trend_forecast", 2),
        ("pollution_episodes", 2),
        ("rolling_trend", 2),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange") == shuffles


def test_scan_pushes_down_date_filter_and_prunes_unused_columns(plan):
    scan = plan("city_leaderboard").partition("FileScan")[2]
    assert "GreaterThanOrEqual(recorded_at,2026-06-01T00:00)" in scan
    assert "inserted_at" not in scan and "location_id" not in scan


def test_all_required_columns_are_checked_in_one_scan(plan):
    assert plan("check_not_null").count("FileScan") == 1


def test_station_selection_joins_cities_to_stations_once(plan):
    assert len(re.findall(r"Join \[_cell_x", plan("select_city_station"))) == 1


@pytest.mark.parametrize(
    ("name", "checkpoints"),
    [("ingest_air_quality", 1), ("ingest_weather", 1), ("city_ranking", 1)],
)
def test_number_of_checkpoints(spark, plan, name, checkpoints):
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as spy:
        plan(name)
    assert spy.call_count == checkpoints


@pytest.mark.parametrize(
    "name", ["ingest_rejects", "freshest_reading", "parse_weather"]
)
def test_json_body_is_parsed_once(plan, name):
    assert plan(name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "city_ranking",
        "unflagged_city_days",
        "browse_trends",
        "ingest_rejects",
        "discover_stations",
        "select_city_station",
        "station_failover",
        "station_peer_deviation",
        "readings_with_weather",
        "threshold_alerts",
    ],
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_udf(plan, name):
    # Only global aggregates may shuffle to a single partition: they send one pre-aggregated row per task.
    single_partition_pattern = (
        r"SinglePartition.*\n(?!.*keys=\[\], functions=\[partial_)"
    )
    assert not re.search(
        f"{single_partition_pattern}|Broadcast|Cartesian|EvalPython", plan(name)
    )


def test_aqe_splits_skewed_partition_in_summary_join(spark):
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(29_900))
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_aqe_splits_skewed_partition_of_repeated_readings_in_weather_join(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "IF(id < 29900, 'Alder', string(id)) AS city",
        "1.5 AS value",
        "TIMESTAMP_NTZ '2026-06-01 08:00:00' AS recorded_at",
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        weather_df = weather(spark, [("Alder", 20, 50, 3, "2026-06-01 05:00:00")])
        joined_df = readings_with_weather(skewed_df, weather_df)
        assert sum(row.weather_id == 1 for row in joined_df.collect()) == 29_900
        assert "skew=true" in get_physical_plan(joined_df)
