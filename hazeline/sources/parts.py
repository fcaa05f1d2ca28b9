"""Tables partitioned by date, hour or hash bucket, so updates rewrite only affected partitions."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    hour,
    lit,
    pmod,
    trunc,
    xxhash64,
)

from hazeline.operators.joins import filter_join
from hazeline.sources.store import Commit, Snapshot

NUM_BUCKETS = 8
MAX_FOLDERS_PER_PARTITION = 16

_MANY_PARTS, _SMALL_PART_ROWS = 32, 1_000_000
_MIN_SHARE_ROWS = 50_000
_MAX_SCANS = 16
_UNKNOWN = "unknown"
_SEPARATOR = "_"

Partitions = set[tuple[str, ...]]


def by_date(column: Column) -> Column:
    """Partition by calendar day."""
    return column.cast("date")


def by_week(column: Column) -> Column:
    """Partition by week, using the Monday's date as the partition value."""
    return trunc(column, "week")


def by_hour(column: Column) -> Column:
    """Partition by date and hour."""
    return concat(
        column.cast("date").cast("string"), lit("T"), hour(column).cast("string")
    )


def by_bucket(column: Column) -> Column:
    """Partition into a fixed number of hash buckets."""
    return pmod(xxhash64(column), lit(NUM_BUCKETS))


@dataclass(frozen=True)
class PartitionedTable:
    """A store table with a row ``key`` and partition transforms (``parts``) on key columns.

    Key comparisons are null-safe. Methods evaluate ``rows`` more than once, so it should be cheap
    to compute or already materialized. Only partition metadata is collected to the driver.
    """

    name: str
    key: Sequence[str]
    parts: Mapping[str, Callable[[Column], Column]]

    def matching(
        self, tables: Snapshot, rows: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return stored rows that match ``rows`` on the ``on`` columns (default: the full key)."""
        on = on or self.key
        pruned_df = self._scan(tables, self._folders_for(tables, rows.select(*on)))
        return filter_join(pruned_df, rows.select(*on).distinct(), on, "semi")

    def with_stored(
        self, tables: Snapshot, rows: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Union ``rows`` with the matching stored rows so that they can be merged."""
        if self.name not in tables:
            return rows
        return rows.union(self.matching(tables, rows, on).select(*rows.columns))

    def unseen(self, tables: Snapshot, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not yet in the table."""
        if self.name not in tables:
            return rows
        return filter_join(rows, self.matching(tables, rows), self.key, "anti")

    def read_days(
        self,
        tables: Snapshot,
        start: date | None,
        end: date | None,
        undated: bool = False,
    ) -> DataFrame:
        """Read partitions by date prefix in an inclusive range, plus null dates if ``undated``."""
        low = str(start or date.min)
        high = str(end or date.max)
        days = {
            folder: _parse_partition(folder)[0] for folder in tables.folders(self.name)
        }
        folders = (
            f for f, d in days.items() if low <= d <= high or undated and d == _UNKNOWN
        )
        return tables.read(self.name, folders)

    def add(self, commit: Commit, rows: DataFrame) -> None:
        """Append rows, compacting any partition that has accumulated too many folders."""
        folders = [
            folder for folder in commit.folders(self.name) if _parse_partition(folder)
        ]
        counts = Counter(map(_parse_partition, folders))
        if to_compact := [
            f
            for f in folders
            if counts[_parse_partition(f)] >= MAX_FOLDERS_PER_PARTITION
        ]:
            rows = commit.read(self.name, to_compact).unionByName(rows)
        self._write(commit, rows, instead_of=to_compact)

    def upsert(
        self, commit: Commit, rows: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``rows``, which must be unique by key."""
        stale_keys = rows.select(*self.key)
        if remove is not None:
            stale_keys = stale_keys.union(remove.select(*self.key))
        merged_df = upper_bound_df = rows
        if affected_folders := self._folders_for(commit, stale_keys):
            existing_df = self._scan(commit, affected_folders)
            merged_df = filter_join(
                existing_df, stale_keys, self.key, "anti"
            ).unionByName(rows)
            upper_bound_df = existing_df.unionByName(rows)
        self._write(
            commit, merged_df, instead_of=affected_folders, sized_like=upper_bound_df
        )

    def parts_of(self, rows: DataFrame) -> Partitions:
        """Return the distinct partition values of ``rows``, for the partition columns it has."""
        values_df = rows.select(
            *(self._label(name) for name in self.parts if name in rows.columns)
        )
        return set(map(tuple, values_df.distinct().collect()))

    def read_parts(
        self, tables: Snapshot, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the given ``partitions``, or the whole table by default."""
        return self._scan(tables, self._folders_of(tables, partitions))

    def replace(
        self,
        commit: Commit,
        rows: DataFrame,
        partitions: Partitions | None = None,
        sized_like: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, which must cover all of ``rows``.

        ``sized_like`` is a DataFrame with similar partition sizes that is cheaper to count.
        """
        self._write(commit, rows, self._folders_of(commit, partitions), sized_like)

    def _scan(self, tables: Snapshot, folders: list[str]) -> DataFrame:
        """Read folders in several scans, assigning adjacent partitions to different scans.

        Spark packs files into tasks from largest to smallest and adds an open cost of several
        megabytes per file. In a single scan, hundreds of tiny old partitions would cause all the
        large recent ones to be packed into one task.
        """
        num_scans = min(max(math.ceil(len(folders) / _MANY_PARTS), 1), _MAX_SCANS)
        sorted_folders = sorted(folders, key=_parse_partition)
        scans = (
            tables.read(self.name, sorted_folders[i::num_scans])
            for i in range(num_scans)
        )
        return reduce(DataFrame.union, scans)

    def _write(
        self,
        commit: Commit,
        rows: DataFrame,
        instead_of: list[str],
        sized_like: DataFrame | None = None,
    ) -> None:
        """Write ``rows`` by partition, replacing the folders in ``instead_of``.

        Rebalancing writes one file per small partition and splits large ones across tasks. It would
        also coalesce many tiny partitions into one task, so that case is repartitioned explicitly.
        """
        partition_col = self._part()
        output_df = (
            rows.withColumn("_part", partition_col)
            .hint("rebalance", "_part")
            .drop("_part")
        )
        if self.name not in commit or len(instead_of) > _MANY_PARTS:
            sizing_df = rows if sized_like is None else sized_like
            row_counts = dict(sizing_df.groupBy(partition_col).count().collect())
            if (
                len(row_counts) > _MANY_PARTS
                and max(row_counts.values()) <= _SMALL_PART_ROWS
            ):
                output_df = self._dealt_out(rows, row_counts)
        commit.write(self.name, output_df, partition_col, instead_of)

    def _dealt_out(self, rows: DataFrame, row_counts: Mapping[str, int]) -> DataFrame:
        """Repartition across the available cores, salting skewed partitions to avoid stragglers."""
        partition_col = self._part()
        cores = rows.sparkSession.sparkContext.defaultParallelism
        max_rows = max(_MIN_SHARE_ROWS, sum(row_counts.values()) / (2 * cores))
        splits = {
            name: math.ceil(n / max_rows)
            for name, n in row_counts.items()
            if n > max_rows
        }
        if not splits:
            return rows.repartition(min(cores, len(row_counts)), partition_col)
        num_splits = create_map(*(lit(x) for kv in splits.items() for x in kv))[
            partition_col
        ]
        salt = pmod(xxhash64(*self.key), num_splits)
        return rows.repartition(cores + sum(splits.values()), partition_col, salt)

    def _folders_for(self, tables: Snapshot, rows: DataFrame) -> list[str]:
        """Prune the table's folders to those that may contain matches for ``rows``."""
        folders = [
            folder for folder in tables.folders(self.name) if _parse_partition(folder)
        ]
        columns = [name for name in self.parts if name in rows.columns]
        if not folders or not columns:
            return folders
        partitions = self.parts_of(rows)
        return [
            folder
            for folder in folders
            if self._labels_of(folder, columns) in partitions
        ]

    def _folders_of(self, tables: Snapshot, partitions: Partitions | None) -> list[str]:
        folders = tables.folders(self.name)
        return [
            f
            for f in folders
            if partitions is None or self._labels_of(f, [*self.parts]) in partitions
        ]

    def _labels_of(self, folder: str, columns: Sequence[str]) -> tuple[str, ...]:
        """Return a folder's partition values for ``columns``.

        A table partitioned by week may still have legacy daily folders, which map to their week.
        """
        return tuple(
            _week_start(value) if self.parts[name] is by_week else value
            for name, value in zip(self.parts, _parse_partition(folder), strict=False)
            if name in columns
        )

    def _part(self) -> Column:
        return concat_ws(_SEPARATOR, *map(self._label, self.parts))

    def _label(self, column: str) -> Column:
        return coalesce(self.parts[column](col(column)).cast("string"), lit(_UNKNOWN))


def compact_appends(commit: Commit, name: str, at_least: int = 2) -> None:
    """Compact a table's unpartitioned folders into one if their number reaches ``at_least``."""
    unpartitioned = [
        folder for folder in commit.folders(name) if not _parse_partition(folder)
    ]
    if len(unpartitioned) >= at_least:
        commit.write(name, commit.read(name, unpartitioned), instead_of=unpartitioned)


def _parse_partition(folder: str) -> tuple[str, ...]:
    _, is_partitioned, value = folder.partition("=")
    return tuple(value.split(_SEPARATOR)) if is_partitioned else ()


def _week_start(label: str) -> str:
    try:
        day = date.fromisoformat(label)
    except ValueError:
        return label
    return str(day - timedelta(days=day.weekday()))
