"""Streaming ingestion of landed poll responses and pushed messages.

The deduplication state of these streams never expires and grows with every message, so it is stored
in Parquet, partitioned by load hour, rather than in executor state. The streams write to the same
raw tables that hold the store's historical data, but never modify the historical folders.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from hazeline.config import PM25
from hazeline.functions.times import to_local
from hazeline.operators import polls
from hazeline.operators.feed import ACCEPTED, validate_pm25_messages
from hazeline.operators.joins import build_pushdown_filter, join_summary
from hazeline.operators.polls import AIR, POLL_KEY, REQUEST_KEY, WEATHER
from hazeline.plans import ingest
from hazeline.plans.day_totals import update_live_marts
from hazeline.plans.ingest import FEED_TABLES, POLL_CITY_KEY, STREAMED_POLLS
from hazeline.plans.raw_tables import as_stored, with_new_ids
from hazeline.schemas import RAW_AIR
from hazeline.session import run_concurrently
from hazeline.sources import parts
from hazeline.sources.parts import PartitionedTable, by_hour
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Store
from hazeline.streaming.sink import write_to_store


def _partitioned_by_load_hour(name: str, *key_columns: str) -> PartitionedTable:
    """Define a table partitioned by the hour of ``inserted_at``.

    A redelivered poll or message keeps its ``inserted_at``, so it maps to the same partition.
    """
    return PartitionedTable(
        name, ["inserted_at", *key_columns], {"inserted_at": by_hour}
    )


REQUESTS = _partitioned_by_load_hour("poll_requests", *REQUEST_KEY)
REJECTS = _partitioned_by_load_hour(ingest.REJECTS, *POLL_CITY_KEY, "feed")
REJECTED_MESSAGES = _partitioned_by_load_hour("refused_messages", "message_id", "city")

_PUSHED_ROWS = _partitioned_by_load_hour(RAW_AIR, "message_id", "city")


def stream_ingest(
    payloads: DataFrame,
    registry: DataFrame,
    store: Store,
    every: timedelta | None = None,
    feeds: Sequence[str] = (AIR, WEATHER),
    with_marts: bool = False,
) -> StreamingQuery:
    """Ingest responses in any order, keeping one raw row or one reject per poll, feed and city.

    A station's two responses may arrive in different batches. Redeliveries are ignored. A retry
    either updates its row, preserving the id, or deletes it. With ``with_marts``, each batch's
    commit also updates ``live_trends`` and ``live_pollution_weather`` from the raw tables,
    including historical data.
    """
    if ingest.LOADED_RESPONSES in store.snapshot():
        raise ValueError(
            f"a batch job loads the polls of {store.root}; this would double them"
        )

    def process_batch(commit: Commit, responses: DataFrame) -> None:
        requests = _get_changed_requests(commit, responses)
        if REQUESTS.name not in commit or not requests.isEmpty():
            outcomes = materialize(
                polls.evaluate_requests(polls.attach_city(requests, registry))
            )
            rejects = polls.filter_rejected(outcomes, "inserted_at")
            run_concurrently(
                store.spark,
                [
                    partial(REQUESTS.upsert, commit, requests),
                    partial(REJECTS.upsert, commit, rejects, remove=outcomes),
                    *(
                        partial(_upsert_feed_rows, commit, feed, outcomes)
                        for feed in feeds
                    ),
                ],
            )
        if with_marts:
            update_live_marts(commit)

    parsed = polls.parse_responses(polls.filter_by_feeds(payloads, feeds))
    return write_to_store(
        parsed, store, "_".join(["ingest", *feeds]), process_batch, every
    )


def stream_feed_ingest(
    feed: DataFrame, registry: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Append pushed PM2.5 messages to the raw air table, deduplicating with no time limit."""

    def write_accepted(commit: Commit, messages: DataFrame) -> None:
        new_messages = _PUSHED_ROWS.unseen(commit, messages)
        messages_with_ids = with_new_ids(
            commit, RAW_AIR, new_messages, ["message_id", "city"]
        )
        _PUSHED_ROWS.add(commit, as_stored(messages_with_ids, RAW_AIR))

    def write_rejected(commit: Commit, messages: DataFrame) -> None:
        REJECTED_MESSAGES.add(commit, REJECTED_MESSAGES.unseen(commit, messages))

    def process_batch(commit: Commit, messages: DataFrame) -> None:
        verdicts = validate_pm25_messages(messages, registry)
        validated = materialize(
            verdicts.withColumn("inserted_at", to_local(col("received_utc")))
        )
        is_accepted = col("verdict") == ACCEPTED
        run_concurrently(
            store.spark,
            [
                partial(write_accepted, commit, validated.where(is_accepted)),
                partial(write_rejected, commit, validated.where(~is_accepted)),
            ],
        )

    pm25_messages = feed.where(col("pollutant") == PM25)
    return write_to_store(pm25_messages, store, "feed_ingest", process_batch, every)


def _get_changed_requests(commit: Commit, responses: DataFrame) -> DataFrame:
    """Return the updated state of requests that got a first or better response in this batch."""
    load_times = _resolve_poll_times(commit, responses)
    incoming = join_summary(responses.drop("fetched_at"), load_times, POLL_KEY)
    existing = (
        REQUESTS.matching(commit, incoming)
        if REQUESTS.name in commit
        else incoming.limit(0)
    )
    return materialize(
        join_summary(
            polls.get_updated_requests(existing, incoming), load_times, POLL_KEY
        )
    )


def _resolve_poll_times(commit: Commit, responses: DataFrame) -> DataFrame:
    """Return each poll's ``inserted_at``, which is recorded by the first batch that contains it."""
    new_polls = polls.get_poll_load_times(responses)
    if STREAMED_POLLS in commit:
        new_polls = new_polls.join(commit.read(STREAMED_POLLS), POLL_KEY, "left_anti")
    if STREAMED_POLLS not in commit or not new_polls.isEmpty():
        commit.append(STREAMED_POLLS, new_polls)
        parts.compact_appends(
            commit, STREAMED_POLLS, at_least=parts.MAX_FOLDERS_PER_PARTITION
        )
    return commit.read(STREAMED_POLLS).where(
        build_pushdown_filter(responses, "poll_id")
    )


def _upsert_feed_rows(commit: Commit, feed: str, outcomes: DataFrame) -> None:
    table = _partitioned_by_load_hour(FEED_TABLES[feed], *POLL_CITY_KEY)
    df = with_new_ids(
        commit, table.name, polls.filter_accepted(outcomes, feed), POLL_CITY_KEY
    )
    if table.name in commit:
        ids = table.matching(commit, df).select(
            *POLL_CITY_KEY, col("id").alias("stored_id")
        )
        df = df.join(ids, POLL_CITY_KEY, "left").withColumn(
            "id", coalesce("stored_id", "id")
        )
    table.upsert(
        commit, as_stored(df, table.name), remove=outcomes.where(col("feed") == feed)
    )
