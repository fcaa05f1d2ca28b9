"""Strictly typed accessors for parsed JSON.

``from_json`` coerces ``"12"`` to a number and ``12`` to a string, and cannot distinguish an explicit
null from a missing key. Variants preserve the JSON type, so these accessors return null on a type
mismatch without affecting other fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    schema_of_variant,
    try_variant_get,
    when,
)

from hazeline.schemas import MEASURE_TYPE


def json_value(document: Column, path: str) -> Column:
    """Extract the value at ``path`` as a variant, or SQL null if it is missing."""
    return try_variant_get(document, path, "variant")


def json_array(document: Column, path: str) -> Column:
    """Extract the array at ``path``."""
    return try_variant_get(document, path, "array<variant>")


def json_object(document: Column, path: str) -> Column:
    """Extract the object at ``path`` as a map."""
    return try_variant_get(document, path, "map<string,variant>")


def json_as_text(document: Column, path: str) -> Column:
    """Extract the value at ``path`` as a string, regardless of its JSON type."""
    return try_variant_get(document, path, "string")


def json_string(document: Column, path: str) -> Column:
    """Extract the string at ``path``."""
    return when(_type_at(document, path) == "STRING", json_as_text(document, path))


def json_integer(document: Column, path: str, sql_type: str = "bigint") -> Column:
    """Extract the integer at ``path``, or null if it does not fit ``sql_type``."""
    return when(
        _type_at(document, path) == "BIGINT", try_variant_get(document, path, sql_type)
    )


def json_number(
    document: Column, path: str, sql_type: str = MEASURE_TYPE.simpleString()
) -> Column:
    """Extract the number at ``path``, or null if it does not fit ``sql_type``."""
    would_be_coerced = _type_at(document, path).isin("STRING", "BOOLEAN")
    return when(~would_be_coerced, try_variant_get(document, path, sql_type))


def is_json_null(document: Column, path: str) -> Column:
    """Check whether ``path`` exists and contains an explicit JSON null."""
    return is_variant_null(json_value(document, path))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    sql_type = schema_of_variant(value)
    return (
        when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .otherwise("number")
    )


def _type_at(document: Column, path: str) -> Column:
    return schema_of_variant(json_value(document, path))
