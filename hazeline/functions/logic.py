"""Helpers for combining conditions and controlling predicate pushdown."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, lit


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this pushes down to the scan."""
    return all_of(col(name).isNotNull() for name in col_names)


def prevent_pushdown(expr: Column) -> Column:
    """Block predicate pushdown so that filters do not re-evaluate an expensive expression.

    Spark pushes a filter through a projection by inlining the projected expression. It does not
    push a filter through a generator, such as ``explode`` on a single-element array.
    """
    return explode(array(expr))
