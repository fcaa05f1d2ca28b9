"""Parquet storage for job output, with atomic multi-table commits.

A Parquet append is not atomic, but a poll must be stored in full and a dashboard must not mix data
from two refreshes. Each write therefore goes to a new folder, and a job commits by adding a small
manifest file that lists the folders of every table::

    <root>/<table>/<random name>[/part=<name>]/*.parquet
    <root>/_commits/<thousands>/<number>.json

A table is the union of the folders in the manifest, with no merge on read. A job that stops before
committing leaves the store unchanged. Files are never overwritten or deleted, so active readers
keep a consistent snapshot. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from hazeline.schemas import SchemaError
from hazeline.sources import files
from hazeline.sources.scratch import new_scratch_path

_PARTITION_COLUMN = "part"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. Nothing was published, so it is safe to retry."""


class Snapshot:
    """A store's tables and progress markers as of its latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._commit_path(self.version))
            )
        self._tables: dict[str, dict] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders relative to ``<root>/<table>``, oldest first."""
        return self._tables[name]["folders"] if name in self else []

    def read(self, name: str, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given ``folders``, in a single scan."""
        if name not in self:
            raise KeyError(f"the store at {self.root} has no table {name}")
        selected_folders = self.folders(name) if folders is None else folders
        reader = self.spark.read.schema(self._tables[name]["schema"])
        return reader.parquet(
            *(f"{self.root}/{name}/{folder}" for folder in selected_folders)
        )

    def _latest_version(self) -> int:
        for shard in reversed(files.names(self.spark, f"{self.root}/_commits/*")):
            if latest := files.get_last_file_name(
                self.spark, f"{self.root}/_commits/{shard}/*.json"
            ):
                return int(latest.removesuffix(".json"))
        return 0

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version // 1000:07d}/{version:010d}.json"


class Commit(Snapshot):
    """A writable snapshot. It reads its own writes, which others cannot see until it is published.

    Different tables may be written from different threads.
    """

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_col: Column | None = None,
        instead_of: Iterable[str] = (),
    ) -> list[str]:
        """Write a new folder, or one per ``partition_col`` value, and return the folders written.

        The new folders replace those in ``instead_of`` in the manifest.
        """
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        if name in self and schema != self._tables[name]["schema"]:
            raise SchemaError(
                f"{name} has {self._tables[name]['schema']}, not {schema}"
            )
        folder = uuid.uuid4().hex
        path = f"{self.root}/{name}/{folder}"
        new_folders = [folder]
        if partition_col is None:
            rows.write.parquet(path)
        else:
            rows.withColumn(_PARTITION_COLUMN, partition_col).write.parquet(
                path, partitionBy=_PARTITION_COLUMN
            )
            new_folders = [
                f"{folder}/{leaf}"
                for leaf in files.names(self.spark, f"{path}/{_PARTITION_COLUMN}=*")
            ]
        replaced_folders = set(instead_of)
        retained_folders = [f for f in self.folders(name) if f not in replaced_folders]
        self._tables[name] = {
            "schema": schema,
            "folders": retained_folders + new_folders,
        }
        return new_folders

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table and return a DataFrame over the written files."""
        return self.read(name, self.write(name, rows))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return a DataFrame over the written files."""
        self._tables.pop(name, None)
        return self.append(name, rows)

    def _listing(self) -> str:
        return json.dumps(
            {"tables": self._tables, "marks": self.marks}, indent=1, sort_keys=True
        )

    def _publish(self) -> None:
        try:
            files.write_text_atomically(
                self.spark, self._commit_path(self.version + 1), self._listing()
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root} changed while this job ran"
            ) from exc


@dataclass(frozen=True)
class Store:
    """A collection of tables under ``root``, which must be accessible to all executors."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables that is isolated from later commits."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Register the named tables (default: all) as temporary views for ``spark.sql``."""
        snapshot = self.snapshot()
        for name in snapshot if names is None else names:
            snapshot.read(name).createOrReplaceTempView(name)

    def register_in_catalog(self, database: str, names: Iterable[str]) -> None:
        """Create persistent metastore views over tables that jobs overwrite in full.

        Other sessions and BI tools can then query them by name. Call this again after each commit.
        """
        snapshot = self.snapshot()
        for name in names:
            if len(folders := snapshot.folders(name)) != 1:
                raise ValueError(f"{name} is not stored as a single folder")
            view = f"{database}.{name}"
            source = f"parquet.`{files.qualify_path(self.spark, self.root)}/{name}/{folders[0]}`"
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source}")

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Yield a Commit and publish it on exit, unless the block raises or makes no changes."""
        commit = Commit(self.spark, self.root)
        initial_manifest = commit._listing()
        yield commit
        if commit._listing() != initial_manifest:
            commit._publish()


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))
