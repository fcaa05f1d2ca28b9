"""Replay historical data through a streaming query for backfills or testing."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import time_literal
from hazeline.sources.scratch import new_scratch_path

# Tasks read whole row groups, and each time range comes from only a few files. With the default
# 128 MB row groups, a few cores would parse an entire batch while the rest sit idle.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 1 << 20}


def split_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive batches covering equal intervals of ``time_col``."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_ts is None or n_batches == 1:
        return [df] + [df.limit(0)] * (n_batches - 1)
    ts = col(time_col)
    bounds = [
        time_literal(min_ts + (max_ts - min_ts) * i / n_batches)
        for i in range(1, n_batches)
    ]
    inner_filters = [(ts >= start) & (ts < end) for start, end in pairwise(bounds)]
    filters = [ts.isNull() | (ts < bounds[0]), *inner_filters, ts >= bounds[-1]]
    return [df.where(condition) for condition in filters]


def replay(
    start_query: Callable[..., StreamingQuery], *sources: Sequence[DataFrame]
) -> None:
    """Append each source's batches to a landing directory, running the query after each round.

    ``start_query`` takes one streaming DataFrame per source. The query terminates after each
    round and resumes from its checkpoint, just as it does in scheduled runs.
    """
    spark = sources[0][0].sparkSession
    landing_paths = [new_scratch_path(spark, "landing") for _ in sources]
    for batches in zip(*sources, strict=True):
        streams = []
        for batch_df, path in zip(batches, landing_paths, strict=True):
            batch_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                path, mode="append"
            )
            streams.append(spark.readStream.schema(batch_df.schema).parquet(path))
        start_query(*streams).awaitTermination()
