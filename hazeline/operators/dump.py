"""Serialize and parse raw table rows as lines of a data-only database dump.

A data line is identified by its numeric first field and matched to a table by its field count.
Lines are parsed independently, so a dump can be split across tasks at any line. SQL statements
are skipped along with all other non-data lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    replace,
    split,
    struct,
    when,
)

from hazeline.functions.copy_text import NULL_FIELD, format_field, parse_field
from hazeline.functions.logic import any_of, prevent_pushdown
from hazeline.schemas import RAW_TABLES, SCHEMAS

_SEPARATOR = "\t"


def format_dump_lines(raw_df: DataFrame, table: str) -> DataFrame:
    """Serialize each row of a raw table into a tab-separated ``line_text`` column."""
    fields = (format_field(col(field.name), field.dataType) for field in SCHEMAS[table])
    return raw_df.select(concat_ws(_SEPARATOR, *fields).alias("line_text"))


def parse_dump(lines: DataFrame, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Parse data lines into ``table_name``, a typed struct per table, and a ``damage`` error code.

    ``damage`` is ``field_count`` if a line matches no table schema, or ``unreadable_field`` if a
    cast fails. ``line_text`` is retained only for malformed lines.
    """
    line = col("line_text")
    table_name = col("table_name")
    fields = col("_texts")
    n_fields = octet_length(line) - octet_length(replace(line, lit(_SEPARATOR))) + 1
    data_lines = lines.where(line.rlike(r"\A-?\d+(\t|\z)")).withColumns(
        {
            "table_name": coalesce(
                *(when(n_fields == len(SCHEMAS[t]), t) for t in tables)
            ),
            "_texts": split(line, _SEPARATOR),
        }
    )
    structs = {
        table: when(table_name == table, _cast_fields(fields, table))
        for table in tables
    }
    error = when(table_name.isNull(), "field_count")
    for table in tables:
        error = error.when(
            (table_name == table) & _has_cast_failure(fields, table), "unreadable_field"
        )
    parsed = data_lines.withColumns(structs).withColumn(
        "damage", prevent_pushdown(error)
    )
    return parsed.withColumn("line_text", when(col("damage").isNotNull(), line)).drop(
        "_texts"
    )


def get_valid_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Return a table's valid lines as typed rows, with the source position columns first."""
    valid = parsed.where((col("table_name") == table) & col("damage").isNull())
    return valid.select("*", f"{table}.*").drop(
        "line_text", "table_name", "damage", *RAW_TABLES
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text."""
    return parsed.where(col("damage").isNotNull()).drop(*RAW_TABLES)


def load_copy_text(lines: DataFrame, table: str) -> DataFrame:
    """Parse dump lines and return the valid rows of one table."""
    return get_valid_rows(parse_dump(lines, [table]), table)


def _cast_fields(raw_fields: Column, table: str) -> Column:
    fields = enumerate(SCHEMAS[table])
    values = (
        parse_field(raw_fields[i], field.dataType).alias(field.name)
        for i, field in fields
    )
    return struct(*values)


def _has_cast_failure(raw_fields: Column, table: str) -> Column:
    row = col(table)
    names = enumerate(SCHEMAS[table].names)
    return any_of(
        row[name].isNull() & (get(raw_fields, i) != NULL_FIELD) for i, name in names
    )
