"""Skew-resistant joins for data dominated by a single key or location."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType

from hazeline.functions.geo import AXES

_CELL = [f"_cell_{axis}" for axis in AXES]
# A skewed cell is salted into blocks of about this many rows per join side.
_BLOCK_ROWS = 256
_TASKS_PER_BLOCK = 4
_MIN_TASK_LIMIT = 64
_MAX_LISTED_DATES = 1000


def join_summary(df: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each row to its group's aggregates in ``summary`` using null-safe join keys.

    A plain join would reuse the aggregation's partitioning, but Spark's skew join optimization
    applies only when both sides come directly from a shuffle. Null-safe keys partition differently,
    which lets Spark split hot keys at the cost of one extra shuffle of the small side.
    """
    key_aliases = {name: f"_{name}" for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), condition).drop(
        *key_aliases.values()
    )


def filter_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe ``semi`` or ``anti`` join."""
    keys = right.select(*(col(name).alias(f"_{name}") for name in on))
    return left.join(keys, [col(name).eqNullSafe(col(f"_{name}")) for name in on], how)


def build_pushdown_filter(df: DataFrame, col_name: str) -> Column:
    """Build a Parquet pushdown predicate that covers every value of ``col_name`` in ``df``.

    Dates use an ``IN`` list where possible, because a single reading from years ago would widen a
    range filter to the entire history.
    """
    column = col(col_name)
    if isinstance(df.schema[col_name].dataType, DateType):
        days = (
            df.select(unix_date(column)).dropna().distinct().take(_MAX_LISTED_DATES + 1)
        )
        if 0 < len(days) <= _MAX_LISTED_DATES:
            in_list = ", ".join(f"date_from_unix_date({day})" for (day,) in days)
            return expr(f"`{col_name}` IN ({in_list})") | column.isNull()
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return column.between(min_value, max_value) | column.isNull()


def grid_join(
    probes: DataFrame,
    probe_point: Column,
    targets: DataFrame,
    target_point: Column,
    radius: float,
) -> DataFrame:
    """Return candidate pairs that include all targets within ``radius`` of a probe on every axis.

    Each target is assigned to one cubic cell of side ``2 * radius`` and each probe to the eight
    cells its search range overlaps, so there are no duplicate pairs. The caller applies the exact
    distance filter. The two sides must not share column names.
    """
    probes, targets = _assign_grid_cells(
        probes, probe_point, targets, target_point, radius
    )
    return probes.join(targets, _CELL).drop(*_CELL)


def salted_grid_join(
    probes: DataFrame,
    probe_point: Column,
    targets: DataFrame,
    target_point: Column,
    radius: float,
) -> DataFrame:
    """Return the same pairs as ``grid_join``, with salting for cells that are dense on both sides.

    Spark detects skew from a join's input size, so it misses a small cell that produces a very
    large number of pairs. Each side of a cell is hashed into blocks, and the block pairs are
    repartitioned with a partition count that scales with the number of pairs.
    """
    probes, targets = _assign_grid_cells(
        probes, probe_point, targets, target_point, radius
    )
    tagged = probes.select(*_CELL, lit(True).alias("probe"))
    tagged = tagged.union(targets.select(*_CELL, lit(False)))
    join_keys = [*_CELL, "_probes", "_targets"]
    cell_counts = (
        tagged.groupBy(*_CELL)
        .agg(count_if("probe"), count_if(~col("probe")))
        .toDF(*join_keys)
    )
    block_pairs = col("_probes") / _BLOCK_ROWS * col("_targets") / _BLOCK_ROWS
    max_pairs, total_pairs = cell_counts.agg(
        F.max(block_pairs), F.sum(block_pairs)
    ).first()
    if not max_pairs or max_pairs <= 1:
        return probes.join(targets, _CELL).drop(*_CELL)
    shuffle_partitions = int(
        cell_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(
        _TASKS_PER_BLOCK * math.ceil(total_pairs),
        max(shuffle_partitions, _MIN_TASK_LIMIT),
    )

    def add_salt(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), ceil(col(own_col) / _BLOCK_ROWS))
        other_salts = sequence(lit(0), ceil(col(other_col) / _BLOCK_ROWS) - 1)
        salted = join_summary(df, cell_counts.where(block_pairs > 0), _CELL).withColumn(
            own_col, salt
        )
        return salted.withColumn(other_col, explode(other_salts)).repartition(
            n_partitions, *join_keys
        )

    sides = add_salt(probes, "_probes", "_targets"), add_salt(
        targets, "_targets", "_probes"
    )
    return sides[0].join(sides[1], join_keys).drop(*join_keys)


def _assign_grid_cells(
    probes: DataFrame,
    probe_point: Column,
    targets: DataFrame,
    target_point: Column,
    radius: float,
) -> tuple[DataFrame, DataFrame]:
    cell_size = 2 * radius
    for cell_col, axis in zip(_CELL, AXES, strict=True):
        min_cell = floor((probe_point[axis] - radius) / cell_size)
        probes = probes.withColumn(cell_col, explode(array(min_cell, min_cell + 1)))
        targets = targets.withColumn(cell_col, floor(target_point[axis] / cell_size))
    return probes, targets
