"""Test batch jobs for idempotency, failure recovery, round trips and unintended side effects."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from hazeline.plans import backup, upserts
from hazeline.queries.index import equivalent_sql
from hazeline.schemas import DUMP_LINES, PAYLOADS, RAW_AIR, RAW_WEATHER, STATIONS
from hazeline.sources import jdbc
from hazeline.sources.dump_files import read_lines
from hazeline.sources.tables import load, load_raw_tables
from tests.builders import Landing, air, frame, station_body, stations, weather
from tests.compare import (
    assert_tables_equal,
    collect_rows,
    session_settings,
    collect_sorted_rows,
)


@pytest.fixture
def raw(spark, awkward_dir):
    return load_raw_tables(spark, str(awkward_dir))


@pytest.mark.parametrize("table", [PAYLOADS, RAW_WEATHER])
def test_loads_table_from_json_lines(spark, awkward_dir, tmp_path, table):
    source = load(spark, str(awkward_dir), table)
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    source.write.option("timestampNTZFormat", timestamp_format).json(
        str(tmp_path / f"{table}.json")
    )
    assert_tables_equal(load(spark, str(tmp_path), table), source)


def test_dump_round_trips_across_time_zones(spark, store, raw, tmp_path):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        backup.export_dump(raw, str(tmp_path / "dump"))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        backup.restore_dump(read_lines(spark, str(tmp_path / "dump")), store)
    for table, source in raw.items():
        assert_tables_equal(store.read(table).select(*source.columns), source)
    assert store.read(backup.MALFORMED_LINES).isEmpty()


def test_restore_quarantines_malformed_lines_and_skips_sql_statements(spark, store):
    # The SQL statement and malformed lines are synthetic test data.
    timestamps = "2026-05-11 00:00:00\t2026-05-11 00:01:00"
    lines = [
        f"1\tAlder\t5\t1.5\t{timestamps}",
        "DROP TABLE raw_weather;",
        "2\tAl",
        f"3\tAlder\t5\t1,5\t{timestamps}",
    ]
    lines_df = frame(spark, DUMP_LINES, list(enumerate(lines)))
    backup.restore_dump(lines_df, store)
    assert collect_rows(store.read(RAW_AIR), "line_no", "id") == [(0, 1)]
    malformed = collect_sorted_rows(
        store.read(backup.MALFORMED_LINES), "line_no", "damage"
    )
    assert malformed == [(2, "field_count"), (3, "unreadable_field")]
    with pytest.raises(ValueError, match="already has"):
        backup.restore_dump(lines_df, store)


def test_restore_rounds_to_six_decimal_places_and_accepts_negative_ids(spark, store):
    values = [
        "5.0",
        "7.1234567",
        "21.600000381469727",
        "-0.0000005",
        "999999999999.9999995",
    ]
    timestamps = "2026-05-11 00:00:00\t\\N"
    lines = [
        f"{n}\tAlder\t{max(n, 1)}\t{value}\t{timestamps}"
        for n, value in enumerate(values)
    ]
    backup.restore_dump(
        frame(spark, DUMP_LINES, [(0, "-7\t\\N\t9\t0.0000014\t\\N\t\\N")]), store
    )
    backup.backfill_from_dump(frame(spark, DUMP_LINES, list(enumerate(lines))), store)
    stored = collect_sorted_rows(store.read(RAW_AIR), "id", col("value").cast("double"))
    assert stored == [(-7, 0.000001), (1, 7.123457), (2, 21.6), (3, -0.000001)]


def test_jdbc_append_is_idempotent_on_task_retry(spark, monkeypatch):
    raw_air = air(spark, [("Alder", value, "2026-06-01") for value in range(20)])
    warehouse = jdbc.get_configured_warehouse(spark)
    original_insert = jdbc._insert

    def insert_with_simulated_retry(new_df, *args):
        monkeypatch.undo()
        original_insert(new_df.where("id < 5"), *args)
        original_insert(new_df, *args)

    monkeypatch.setattr(jdbc, "_insert", insert_with_simulated_retry)
    jdbc.jdbc_append(raw_air, warehouse, RAW_AIR)
    jdbc.jdbc_append(raw_air, warehouse, RAW_AIR)
    assert_tables_equal(jdbc.read_jdbc_table(spark, warehouse, RAW_AIR), raw_air)


def test_warehouse_uses_session_config_and_hides_credentials_in_repr(spark):
    # The URL and password are dummy values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/air",
        "password": "made-up",
        "connections": "3",
    }
    with session_settings(
        spark, {jdbc.SETTINGS_PREFIX + name: v for name, v in settings.items()}
    ):
        warehouse = jdbc.get_configured_warehouse(spark)
    assert warehouse == jdbc.Warehouse(settings["url"], {"password": "made-up"}, 3)
    assert "made-up" not in repr(warehouse)


def test_catalog_refresh_upserts_without_data_loss(spark, store):
    upserts.import_stations(stations(spark, [(1, 10, 70), (2, 20, 80)]), store)
    stale_body = station_body(
        (7, "o3"), name="New", datetimeLast={"utc": "2020-01-01T00:00:00Z"}
    )
    landing = Landing().add(1, "station", 1, stale_body)
    landing.add(2, "station", 1, '{"results": []}').add(2, "station", 3, station_body())

    outcomes = upserts.refresh_station_catalog(landing.frame(spark), store)
    assert collect_sorted_rows(outcomes, "location_id", "outcome") == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]
    upserts.refresh_station_catalog(landing.frame(spark), store)
    assert collect_sorted_rows(store.read(STATIONS)) == [
        (1, "New", 10, 70, [4], datetime(2026, 7, 13)),
        (2, "site 2", 20, 80, [2], datetime(2026, 7, 13)),
        (3, None, None, None, [], None),
    ]
