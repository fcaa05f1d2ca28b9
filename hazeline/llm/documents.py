"""Document keys, and helpers for joining per-document findings back to the input rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

DOCUMENT_KEY = ("doc_id", "version")


def select_versioned_docs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text``, ``version`` and ``columns``.

    ``version`` is a hash that distinguishes different texts with the same id.
    """
    return docs.select(
        col("doc_id").cast("long"),
        text_column().alias("text"),
        _version_hash().alias("version"),
        *columns,
    )


def text_column() -> Column:
    """Return the text column cast to string, in case it holds only untyped nulls."""
    return col("text").cast("string")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name."""
    temp_col = _temp_column_name()
    packed = docs.withColumn(temp_col, struct_col)
    field_names = packed.schema[temp_col].dataType.names
    return packed.withColumns(
        {field: col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def annotate(
    docs: DataFrame,
    findings: DataFrame,
    build_fields: Callable[[Column], Column] = lambda finding: finding.dropFields(
        *DOCUMENT_KEY
    ),
    how: str = "left",
) -> DataFrame:
    """Join ``findings`` on the document key and add the fields returned by ``build_fields``.

    ``build_fields`` receives the matching ``findings`` row as a struct, or null if there is none.
    """
    finding_col = _temp_column_name()
    return with_struct_fields(
        _join_findings(docs, findings, finding_col, how), build_fields(col(finding_col))
    ).drop(finding_col)


def semi_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key appears in ``findings``."""
    return _join_findings(
        docs, findings.select(*DOCUMENT_KEY), _temp_column_name(), "left_semi"
    )


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key does not appear in ``findings``."""
    return _join_findings(
        docs, findings.select(*DOCUMENT_KEY), _temp_column_name(), "left_anti"
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may drop rows and change ``text``, preserving other columns."""
    row_col = _temp_column_name()
    transformed = transform(docs.select("doc_id", "text", struct("*").alias(row_col)))
    return transformed.select(
        col(row_col).withField("text", col("text")).alias(row_col)
    ).select(f"{row_col}.*")


def _join_findings(
    docs: DataFrame, findings: DataFrame, finding_col: str, how: str
) -> DataFrame:
    """Join ``findings`` as the single struct ``finding_col`` to avoid column name collisions."""
    version_col = _temp_column_name()
    join_condition = [
        col("doc_id").eqNullSafe(col(finding_col)["doc_id"]),
        col(version_col) == col(finding_col)["version"],
    ]
    packed = findings.select(struct("*").alias(finding_col))
    return (
        docs.withColumn(version_col, _version_hash())
        .join(packed, join_condition, how)
        .drop(version_col)
    )


def _version_hash() -> Column:
    return xxhash64(text_column())


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
