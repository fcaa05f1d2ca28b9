"""Format and parse individual fields of the tab-separated SQL ``COPY`` text format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    rtrim,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StringType, TimestampNTZType

NULL_FIELD = r"\N"

# Field and row delimiters, and their escape sequences.
_BACKSLASH = "\\"
_CONTROL_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def format_field(value: Column, data_type: DataType) -> Column:
    """Serialize a value as a field that round-trips through ``parse_field``."""
    text = value.cast("string")
    if isinstance(data_type, StringType):
        text = _escape(text)
    elif isinstance(data_type, DecimalType):
        trimmed = rtrim(text, lit("0"))
        text = when(trimmed.endswith("."), concat(trimmed, lit("0"))).otherwise(trimmed)
    return coalesce(text, lit(NULL_FIELD))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null for the null marker or malformed text.

    Decimals that exceed the type's scale are rounded half away from zero.
    """
    if isinstance(data_type, StringType):
        return when(field != NULL_FIELD, _unescape(field))
    # A plain cast would also accept exponents, padding and truncated timestamps such as "2026".
    return when(
        field.rlike(rf"\A{_pattern_for_type(data_type)}\z"), field.try_cast(data_type)
    )


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return r"-?\d+(\.\d+)?"
    if isinstance(data_type, TimestampNTZType):
        return r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"
    return r"-?\d+"


def _escape(text: Column) -> Column:
    text = replace(text, lit(_BACKSLASH), lit(_BACKSLASH * 2))
    for character, escape in _CONTROL_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(field: Column) -> Column:
    """Unescape from left to right, so an escaped backslash never starts a new escape sequence."""
    even_backslashes = r"(?<!\\)((?:\\\\)*+)"
    text = field
    for character, escape in _CONTROL_ESCAPES.items():
        text = regexp_replace(
            text, even_backslashes + _BACKSLASH + escape, "$1" + character
        )
    text = replace(text, lit(_BACKSLASH * 2), lit(_BACKSLASH))
    return when(field.contains(_BACKSLASH), text).otherwise(field)
