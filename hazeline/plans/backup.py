"""Back up, restore and backfill the raw tables using text dumps."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from hazeline.functions.times import day_of
from hazeline.operators import dump
from hazeline.operators.joins import build_pushdown_filter
from hazeline.operators.measurements import (
    extract_dump_measurements,
    find_missing_measurements,
)
from hazeline.plans.raw_tables import as_stored, start_raw_tables, with_new_ids
from hazeline.schemas import RAW_AIR, RAW_TABLES
from hazeline.session import run_concurrently
from hazeline.sources.dump_files import write_lines
from hazeline.sources.scratch import materialize, materialize_as_parquet
from hazeline.sources.store import Store

MALFORMED_LINES = "damaged_dump_lines"


def export_dump(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, str]:
    """Write each raw table as a text dump in a new subdirectory and return the paths by table."""
    paths = {table: f"{output_dir}/{table}" for table in tables}
    write_tasks = [
        partial(write_lines, dump.format_dump_lines(tables[t], t), paths[t])
        for t in tables
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)
    return paths


def restore_dump(lines: DataFrame, store: Store) -> None:
    """Restore a store's raw tables from dump lines, preserving ids and load timestamps.

    Malformed data lines go to ``damaged_dump_lines``. Statements in the dump are never executed.
    """
    parsed = materialize_as_parquet(dump.parse_dump(lines), "parsed-dump")
    tables = {table: dump.get_valid_rows(parsed, table) for table in RAW_TABLES}
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            [
                partial(start_raw_tables, commit, tables),
                partial(
                    commit.append, MALFORMED_LINES, dump.get_malformed_lines(parsed)
                ),
            ],
        )


def backfill_from_dump(lines: DataFrame, store: Store) -> DataFrame:
    """Append the dump's air measurements that are missing from the raw table and return them.

    Rows get new ids and keep the source database's ``inserted_at``, falling back to
    ``recorded_at``. The backfill is idempotent. Lines whose id is not plain digits did not come
    from the source database's id sequence and are skipped.
    """
    lines = lines.where(~col("line_text").startswith("-"))
    with store.commit() as commit:
        dump_rows = materialize(
            extract_dump_measurements(dump.load_copy_text(lines, RAW_AIR))
        )
        day = day_of("recorded_at").alias("day")
        existing = (
            commit.read(RAW_AIR)
            .select("*", day)
            .where(build_pushdown_filter(dump_rows.select(day), "day"))
        )
        missing = find_missing_measurements(dump_rows, existing)
        timestamped = missing.withColumn(
            "inserted_at", coalesce("inserted_at", "recorded_at")
        )
        new_rows = with_new_ids(commit, RAW_AIR, timestamped, ["line_no"])
        return (
            new_rows
            if new_rows.isEmpty()
            else commit.append(RAW_AIR, as_stored(new_rows, RAW_AIR))
        )
