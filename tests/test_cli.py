"""Test the CLI end to end, from ingesting input files to querying the store with SQL."""

import shutil

import pytest

from hazeline import cli
from hazeline.schemas import RAW_AIR


@pytest.fixture
def places(data_root, store) -> list[str]:
    return ["--data", str(data_root / "sf0.001"), "--store", store.root]


def test_query_writes_parquet_output(spark, data_root, tmp_path):
    output = str(tmp_path / "ranking")
    args = [
        "query",
        "city_ranking",
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        output,
    ]
    assert cli.main(args) == 0
    assert spark.read.parquet(output).where("pollution_rank = 1").count() > 0


def test_jobs_load_incrementally_and_report_failed_data_tests(
    spark, store, places, capsys
):
    assert cli.main(["run", "import_raw", *places]) == 0
    imported_count = store.read(RAW_AIR).count()
    assert (
        cli.main(["run", "scheduled_run", "--database", "default", *places])
        == cli.TESTS_FAILED
    )
    assert spark.newSession().table("default.mart_city_ranking").count() > 0
    assert store.read(RAW_AIR).count() > imported_count

    assert (
        cli.main(["sql", "--store", store.root, "SELECT count(*) FROM stg_air_quality"])
        == 0
    )
    assert str(store.read(RAW_AIR).count()) in capsys.readouterr().out


def test_stream_processes_all_files_in_landing_directory(store, data_root, tmp_path):
    landing_dir = tmp_path / f"{RAW_AIR}.parquet"
    landing_dir.mkdir()
    for name in ("first.parquet", "second.parquet"):
        shutil.copyfile(data_root / "sf0.001" / landing_dir.name, landing_dir / name)
    path_args = ["--data", str(tmp_path), "--store", store.root]

    assert (
        cli.main(["stream", "live_trends", "--files-per-batch", "1", *path_args]) == 0
    )
    assert store.snapshot().version == 2
    assert store.read("live_trends").where("num_readings % 2 = 1").isEmpty()


def test_compact_merges_loads_and_preserves_row_count(store, places):
    for _ in range(2):
        assert cli.main(["run", "migrate_raw", *places]) == 0
    row_count = store.read(RAW_AIR).count()
    assert len(store.snapshot().folders(RAW_AIR)) == 2
    assert cli.main(["compact", "--store", store.root]) == 0
    assert (
        len(store.snapshot().folders(RAW_AIR)) == 1
        and store.read(RAW_AIR).count() == row_count
    )
