"""Tests that commits are atomic, files are immutable, and changes rewrite only affected partitions."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from hazeline.operators.joins import build_pushdown_filter
from hazeline.plans.day_totals import city_day_table
from hazeline.schemas import SchemaError
from hazeline.sources import parts, scratch
from hazeline.sources.parts import (
    MAX_FOLDERS_PER_PARTITION,
    PartitionedTable,
    by_bucket,
    by_date,
)
from hazeline.sources.store import ConcurrentWriteError
from tests.compare import get_physical_plan, collect_sorted_rows


def make_key_value_df(spark, *rows):
    values = ", ".join(
        f"({'NULL' if key is None else key}, '{value}')" for key, value in rows
    )
    return spark.sql(
        f"SELECT int(key) AS key, value FROM VALUES {values} AS t(key, value)"
    )


def test_commit_publishes_tables_and_progress_markers_atomically(spark, store):
    with store.commit() as commit:
        commit.append("left", make_key_value_df(spark, (1, "a")))
        commit.append("right", commit.read("left"))
        commit.marks["progress"] = 7
        assert list(store.snapshot()) == []
    assert list(store.snapshot()) == ["left", "right"]
    assert store.snapshot().marks == {"progress": 7}


def test_interrupted_commit_leaves_store_unchanged(spark, store):
    with store.commit() as commit:
        commit.append("log", make_key_value_df(spark, (1, "a")))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.append("log", make_key_value_df(spark, (2, "b")))
        raise InterruptedError
    assert collect_sorted_rows(store.read("log")) == [(1, "a")]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    with store.commit() as commit:
        commit.replace("panel", make_key_value_df(spark, (1, "old")))
    snapshot_df = store.read("panel")
    with store.commit() as commit:
        commit.replace("panel", make_key_value_df(spark, (1, "new")))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read("panel")),
    ) == ([(1, "old")], [(1, "new")])


def test_concurrent_writer_that_commits_last_fails(spark, store):
    with pytest.raises(ConcurrentWriteError), store.commit() as slow_commit:
        slow_commit.append("log", make_key_value_df(spark, (1, "slow")))
        with store.commit() as fast_commit:
            fast_commit.append("log", make_key_value_df(spark, (1, "fast")))
    assert collect_sorted_rows(store.read("log")) == [(1, "fast")]


def test_upserts_update_delete_and_reinsert_keys(spark, store):
    table = PartitionedTable("keyed", ["key"], {"key": by_bucket})
    with store.commit() as commit:
        table.upsert(
            commit,
            make_key_value_df(
                spark, (None, "a"), (1, "a"), (2, "a"), (3, "a"), (4, "a")
            ),
        )
        deletes_df = make_key_value_df(spark, (1, ""), (2, ""), (3, ""))
        table.upsert(
            commit, make_key_value_df(spark, (None, "b"), (1, "b")), remove=deletes_df
        )
        table.upsert(commit, make_key_value_df(spark, (3, "c")))
    assert collect_sorted_rows(store.read("keyed")) == [
        (None, "b"),
        (1, "b"),
        (3, "c"),
        (4, "a"),
    ]
    assert "Exchange" not in get_physical_plan(store.read("keyed"))

    lookup_df = make_key_value_df(spark, (None, "?"), (2, "?"), (3, "?"))
    assert collect_sorted_rows(table.matching(store.snapshot(), lookup_df)) == [
        (None, "b"),
        (3, "c"),
    ]
    assert collect_sorted_rows(table.unseen(store.snapshot(), lookup_df)) == [(2, "?")]


def test_single_day_read_uses_one_pruned_scan_of_few_files_after_200_loads(
    spark, store
):
    table = PartitionedTable("log", ["day", "load"], {"day": by_date})
    day = date(2026, 6, 2)
    for load in range(200):
        with store.commit() as commit:
            table.add(
                commit,
                spark.sql(f"SELECT DATE '2026-06-01' + {load % 3} day, {load} load"),
            )
    day_df = table.read_days(store.snapshot(), day, day)
    assert collect_sorted_rows(day_df) == [(day, load) for load in range(1, 200, 3)]
    assert get_physical_plan(day_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(day_df)
    assert len(day_df.inputFiles()) <= MAX_FOLDERS_PER_PARTITION
    assert all(f"part={day}/" in path for path in day_df.inputFiles())


def make_city_days(spark, num_cities, num_days, value):
    return spark.range(num_cities * num_days).selectExpr(
        f"string(id % {num_cities}) AS city",
        f"DATE '2026-06-01' + int(id DIV {num_cities}) AS reading_date",
        f"{value} AS value",
    )


def test_upsert_merges_daily_partitions_into_weekly_partition(spark, store):
    table = city_day_table("days")
    daily_table = PartitionedTable(table.name, table.key, {"reading_date": by_date})
    with store.commit() as commit:
        daily_table.replace(commit, make_city_days(spark, 1, 9, value=1))
        table.upsert(
            commit, make_city_days(spark, 1, 9, value=2).where("day(reading_date) = 3")
        )
    assert collect_sorted_rows(store.read("days"), "reading_date", "value") == [
        (date(2026, 6, day), 2 if day == 3 else 1) for day in range(1, 10)
    ]
    assert len(store.snapshot().folders("days")) == 3


def test_skewed_weekly_partition_is_written_by_multiple_tasks(
    spark, store, monkeypatch
):
    monkeypatch.setattr(parts, "_MIN_SHARE_ROWS", 100)
    table = city_day_table("days")
    city_days_df = make_city_days(spark, 1000, 280, value=1)
    with store.commit() as commit:
        table.replace(
            commit, city_days_df.where("city = '0' OR reading_date < DATE '2026-06-08'")
        )
    skewed_week_df = table.read_parts(store.snapshot(), {("2026-06-01",)})
    assert skewed_week_df.count() == 7000 and len(skewed_week_df.inputFiles()) > 1
    assert len(store.read("days").inputFiles()) == 39 + len(skewed_week_df.inputFiles())


def test_skewed_weekly_partitions_are_read_by_multiple_tasks(spark, store):
    table = city_day_table("days")
    city_days_df = make_city_days(spark, 1000, 280, value=1)
    with store.commit() as commit:
        table.replace(
            commit, city_days_df.where("city = '0' OR reading_date < DATE '2026-06-15'")
        )
    partition_counts_df = (
        table.read_parts(store.snapshot()).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 14 * 1000 + 266 and max(partition_sizes) < 8000


def test_snapshot_skips_incomplete_commit_directory(spark, store, tmp_path):
    with store.commit() as commit:
        commit.marks["progress"] = 1
    (tmp_path / "store" / "_commits" / "0000001").mkdir()
    assert store.snapshot().marks == {"progress": 1}


def test_schema_change_fails_on_append_and_succeeds_on_replace(spark, store):
    df = make_key_value_df(spark, (1, "a"))
    with store.commit() as commit:
        commit.append("log", df)
        for mismatched_df in (
            df.withColumn("value", lit(0)),
            df.withColumn("origin", lit(9)),
        ):
            with pytest.raises(SchemaError, match="log has"):
                commit.append("log", mismatched_df)
        commit.replace("log", mismatched_df)
    assert collect_sorted_rows(store.read("log")) == [(1, "a", 9)]


def test_pushdown_filter_excludes_days_between_distant_dates(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2020-01-01', DATE '2026-01-01')) AS day"
    )
    lookup_df = days_df.where("day IN (DATE '2020-01-01', DATE '2026-01-01')")
    filtered_df = days_df.where(build_pushdown_filter(lookup_df, "day"))
    assert collect_sorted_rows(filtered_df) == [
        (date(2020, 1, 1),),
        (date(2026, 1, 1),),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.new_scratch_path(configured_session, "store").startswith(
        "hdfs:///shared/store-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
