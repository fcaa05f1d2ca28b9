"""Parallel JDBC reads and writes for tables in a relational warehouse."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegralType, StructType

from hazeline.operators.joins import build_pushdown_filter
from hazeline.session import is_local, run_concurrently
from hazeline.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.hazeline.warehouse."
SOURCE_SETTINGS_PREFIX = "spark.hazeline.source_warehouse."

_ROWS_PER_BATCH = 10_000
_MAX_APPEND_ATTEMPTS = 3


class IdConflictError(ValueError):
    """Raised when two different rows have the same id."""


@dataclass(frozen=True)
class Warehouse:
    """A database's JDBC URL, connection properties and maximum number of parallel connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def get_configured_warehouse(
    spark: SparkSession, prefix: str = SETTINGS_PREFIX
) -> Warehouse:
    """Build a Warehouse from the Spark session settings under ``prefix``.

    Settings other than ``url`` and ``connections`` (e.g. ``user``, ``password``) are passed as
    connection properties. If ``url`` is unset, a local session gets a new embedded database in its
    scratch directory. That database opens no port and is visible only to the current process.
    """
    settings = {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }
    url = settings.pop("url", None) or _create_embedded_url(spark, prefix)
    connections = int(settings.pop("connections", Warehouse.connections))
    return Warehouse(url, settings, connections)


def read_jdbc_table(spark: SparkSession, warehouse: Warehouse, table: str) -> DataFrame:
    """Read a table in parallel, range-partitioned on its first integer or date column, if any."""
    unpartitioned_df = _read_jdbc(spark, warehouse, table)
    if not (column := _find_partition_column(unpartitioned_df.schema)):
        return unpartitioned_df
    lower_bound, upper_bound = get_column_bounds(spark, warehouse, table, column)
    if lower_bound is None:
        return unpartitioned_df
    options = {
        "partitionColumn": column,
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
    }
    return _read_jdbc(
        spark, warehouse, table, numPartitions=warehouse.connections, **options
    )


def get_column_bounds(
    spark: SparkSession, warehouse: Warehouse, table: str, column: str
) -> tuple:
    """Return the minimum and maximum of a column, computed in the database."""
    query = (
        f'(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table}) bounds'
    )
    return tuple(_read_jdbc(spark, warehouse, query).first())


def ensure_table(rows: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Ensure a table for ``rows`` exists, with a unique index on ``id`` if it has that column."""
    rows.limit(0).write.jdbc(warehouse.url, table, "ignore", dict(warehouse.properties))
    with _transaction(rows.sparkSession, warehouse) as stmt:
        if "id" in rows.columns and not _has_unique_id(
            stmt.getConnection().getMetaData(), table
        ):
            stmt.execute(
                f'CREATE UNIQUE INDEX {table.rpartition(".")[2]}_id ON {table} ("id")'
            )


def jdbc_append(rows: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Append the distinct rows that are not already in the table, creating the table if needed.

    Raises IdConflictError, without inserting anything, if two different rows would share an ``id``.

    Each task commits independently, so a task lost just after committing would be retried and
    insert duplicates. The unique index makes it fail instead, and the next attempt inserts the rows
    that are still missing. This also makes an interrupted load safe to rerun.
    """
    ensure_table(rows, warehouse, table)
    id_filter = build_pushdown_filter(rows, "id")
    for attempt in range(1, _MAX_APPEND_ATTEMPTS + 1):
        existing_df = read_jdbc_table(rows.sparkSession, warehouse, table).where(
            id_filter
        )
        existing_df = materialize(existing_df.select(*rows.columns))
        missing_df = materialize(rows.subtract(existing_df))
        id_counts = (
            missing_df.select("id")
            .union(existing_df.select("id"))
            .groupBy("id")
            .count()
        )
        if conflict := id_counts.where(col("count") > 1).first():
            raise IdConflictError(
                f"{table} would have different rows under the id {conflict.id}"
            )
        try:
            _insert(missing_df, warehouse, table)
            return
        except Py4JJavaError:
            if attempt == _MAX_APPEND_ATTEMPTS:
                raise
            log.warning(
                "attempt %d to load %s failed; adding the missing rows", attempt, table
            )


def jdbc_write_atomic(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    replace: bool,
) -> dict[str, int]:
    """Atomically append to or overwrite several tables, returning the row count written to each.

    Tasks load staging tables in parallel, then a single database transaction copies the rows to the
    target tables. A staging table is reloaded if its row count shows that a task ran twice.
    """
    staging = {table: f"{table}_{uuid.uuid4().hex[:8]}" for table in tables}
    created_tables = []

    def load_staging_table(table: str) -> int:
        df = materialize(tables[table])
        row_count = df.count()
        ensure_table(df, warehouse, table)
        df.limit(0).write.jdbc(
            warehouse.url, staging[table], "error", dict(warehouse.properties)
        )
        created_tables.append(staging[table])
        for _ in range(_MAX_APPEND_ATTEMPTS):
            _insert(df, warehouse, staging[table])
            count_query = f"(SELECT COUNT(*) AS size FROM {staging[table]}) staged"
            if _read_jdbc(spark, warehouse, count_query).first()[0] == row_count:
                return row_count
            with _transaction(spark, warehouse) as stmt:
                stmt.execute(f"DELETE FROM {staging[table]}")
        raise RuntimeError(
            f"rows for {table} were doubled in every attempt to stage them"
        )

    try:
        counts = run_concurrently(
            spark, [partial(load_staging_table, table) for table in tables]
        )
        with _transaction(spark, warehouse) as stmt:
            for table, df in tables.items():
                cols = ", ".join(f'"{name}"' for name in df.columns)
                if replace:
                    stmt.execute(f"DELETE FROM {table}")
                stmt.execute(
                    f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging[table]}"
                )
    finally:
        with _transaction(spark, warehouse) as stmt:
            for name in created_tables:
                stmt.execute(f"DROP TABLE {name}")
    return dict(zip(tables, counts, strict=True))


def _read_jdbc(
    spark: SparkSession, warehouse: Warehouse, source: str, **options
) -> DataFrame:
    reader = spark.read.format("jdbc").options(
        preferTimestampNTZ=True, fetchsize=_ROWS_PER_BATCH
    )
    return reader.options(**warehouse.properties).load(
        url=warehouse.url, dbtable=source, **options
    )


def _find_partition_column(schema: StructType) -> str | None:
    return next(
        (f.name for f in schema if isinstance(f.dataType, IntegralType | DateType)),
        None,
    )


def _insert(rows: DataFrame, warehouse: Warehouse, table: str) -> None:
    if "id" in rows.columns:
        # Sorted, non-overlapping id ranges avoid index page contention between writers.
        rows = rows.repartitionByRange(
            warehouse.connections, "id"
        ).sortWithinPartitions("id")
    writer = rows.write.options(
        batchsize=_ROWS_PER_BATCH, numPartitions=warehouse.connections
    )
    writer.jdbc(warehouse.url, table, "append", dict(warehouse.properties))


@contextmanager
def _transaction(spark: SparkSession, warehouse: Warehouse) -> Iterator[JavaObject]:
    """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(warehouse.properties))
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        warehouse.url, properties
    )
    try:
        connection.setAutoCommit(False)
        yield connection.createStatement()
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


def _has_unique_id(metadata, table: str) -> bool:
    stored_name = (
        table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
    )
    schema, _, name = stored_name.rpartition(".")
    unique_indexes = metadata.getIndexInfo(None, schema or None, name, True, True)
    while unique_indexes.next():
        if unique_indexes.getString("COLUMN_NAME") == "id":
            return True
    return False


def _create_embedded_url(spark: SparkSession, prefix: str) -> str:
    scratch_uri = urlparse(new_scratch_path(spark, "warehouse"))
    if not is_local(spark) or scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {prefix}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:{scratch_uri.path};create=true"
