"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a run of lowercase letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark inlines an expression into the body of a higher-order function and evaluates it for every
    element, which is quadratic in the text length. Binding it to a lambda variable prevents this.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array of 0 to ``count - 1``; empty if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def or_empty(array: Column) -> Column:
    """Coalesce a null array to an empty array."""
    return coalesce(array, F.array())


def extract_words(text: Column) -> Column:
    """Split a text into words without normalising them; null gives an empty array."""
    return or_empty(regexp_extract_all(text, lit(WORD_PATTERN), 0))


def extract_terms(text: Column) -> Column:
    """Lowercase ASCII letters and split the text into terms; null gives an empty array."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return or_empty(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0))


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one ``(start, end)`` struct, end exclusive."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        added_length = max_end - greatest(acc["reached"], span["start"])
        return struct(
            max_end.alias("reached"), (acc["covered"] + added_length).alias("covered")
        )

    zero = lit(0).cast("long")
    initial = struct(zero.alias("reached"), zero.alias("covered"))
    return aggregate(sort_array(or_empty(spans)), initial, merge_span)["covered"]
