"""Apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Store


def write_to_store(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Commit, DataFrame], None],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that writes new or updated rows with ``write_batch``, one commit per batch.

    Each commit also records the batch ID, making writes idempotent: a batch retried after a
    restart is skipped if it was already committed. The checkpoint is kept inside the store so
    that it always stays with the data.

    The query polls for input every ``trigger_interval``. If no interval is given, it processes
    all available data and stops.
    """
    progress_key = f"{name}.progress"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Compute the batch even if it will be skipped, since that advances the streaming state.
        materialized_df = materialize(batch_df)
        with store.commit() as commit:
            last_applied = commit.marks.get(
                progress_key, {"stream_id": stream_id, "batch": -1}
            )
            if last_applied["stream_id"] != stream_id:
                raise RuntimeError(
                    f"{name} lost its checkpoint; start it again in a new store"
                )
            if batch_id > last_applied["batch"]:
                write_batch(commit, materialized_df)
                commit.marks[progress_key] = {"stream_id": stream_id, "batch": batch_id}

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(process_batch)
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval.total_seconds():f} seconds"
    ).start()
