"""Sorting, and global row numbering without shuffling all rows into a single partition."""

import json
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from hazeline.operators.joins import join_summary
from hazeline.sources.scratch import materialize

# Number of low bits ``monotonically_increasing_id`` uses for a row's position in its partition.
_POSITION_BITS = 33


def order_series(daily: DataFrame) -> DataFrame:
    """Sort by city and then date, nulls last."""
    return daily.orderBy(asc_nulls_last("city"), asc_nulls_last("reading_date"))


def order_by_metric(
    df: DataFrame, metric: str, ascending: bool = True, name: str = "city"
) -> DataFrame:
    """Sort by a metric, nulls last, and break ties by the ``name`` column."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return df.orderBy(direction(metric), asc_nulls_last(name))


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, sort_keys: list[Column | str], name: str, start: int = 1
) -> NumberedRows:
    """Sort rows and number them consecutively from ``start`` in the column ``name``.

    A row's number is its position in its sorted partition plus the sizes of the preceding
    partitions. Only those sizes are collected to the driver. The sorted rows are checkpointed
    first, because range partition bounds are sampled and could otherwise differ between counting
    and numbering.
    """
    sorted_df = materialize(
        df.orderBy(*sort_keys).withColumn("_at", monotonically_increasing_id())
    )
    partition_id = shiftright("_at", _POSITION_BITS).cast("int")
    position = col("_at").bitwiseAND((1 << _POSITION_BITS) - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = from_json(
        lit(json.dumps([*accumulate(preceding_sizes, initial=start)])), "array<long>"
    )
    numbered = sorted_df.withColumn(name, offsets[partition_id] + position).drop("_at")
    return NumberedRows(numbered, sum(sizes.values()))


def rank_ties(numbered: DataFrame, metric: str, name: str) -> DataFrame:
    """Convert row numbers in ``name`` to ranks; ties in ``metric`` share their lowest number."""
    ranks = numbered.groupBy(metric).agg(F.min(name).alias(name))
    return join_summary(numbered.drop(name), ranks, [metric])
