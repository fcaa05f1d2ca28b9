"""Readers for Parquet and JSON Lines input tables with declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import DUMP_LINES, PAYLOADS, RAW_TABLES, SCHEMAS
from hazeline.sources import files

# These tables hold highly compressible text, so a single small file can take minutes to parse.
_PARSED_TABLES = (PAYLOADS, DUMP_LINES)
_MAX_TASKS_PER_SPLIT = 8


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the Parquet file or directory for ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the table's Parquet path, or its ``<table>.json`` path if only that exists."""
    file_name = files.get_last_file_name(spark, f"{data_dir}/{table}.{{json,parquet}}")
    return (
        f"{data_dir.rstrip('/')}/{file_name}"
        if file_name
        else table_path(data_dir, table)
    )


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    include_paths: Iterable[str] | None = None,
) -> DataFrame:
    """Read ``path``, or only the ``include_paths`` under it, with the schema of ``table``."""
    paths = path if include_paths is None else sorted(include_paths)
    df = spark.read.load(paths, schema=SCHEMAS[table], **_format_options(path))
    return _repartition_if_few_splits(df) if table in _PARSED_TABLES else df


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return read_table(spark, resolve_table_path(spark, data_dir, table), table)


def load_with_file_schema(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read Parquet with its file schema, since the declared schema would hide missing columns."""
    path = resolve_table_path(spark, data_dir, table)
    is_parquet = path == table_path(data_dir, table)
    return spark.read.parquet(path) if is_parquet else read_table(spark, path, table)


def load_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw air and weather tables into a dict keyed by table name."""
    return {table: load(spark, data_dir, table) for table in RAW_TABLES}


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files from a landing directory with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, **_format_options(path))


def _format_options(path: str) -> dict[str, str]:
    """Return reader options for ``path``; FAILFAST stops malformed JSON from becoming null rows."""
    if path.rstrip("/").endswith(".json"):
        return {"format": "json", "mode": "FAILFAST"}
    return {"format": "parquet"}


def _repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition by the first (id) column if the scan has fewer splits than there are cores."""
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(
        _MAX_TASKS_PER_SPLIT * num_splits,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_tasks, df.columns[0]) if num_tasks > num_splits else df
