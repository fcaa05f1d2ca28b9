"""Load landed polls into the raw tables.

Rows, rejects and the ledger of loaded responses are published in one commit, so each poll is
ingested atomically and skipped on reruns. All responses of a poll should land together: any that
arrive after the poll was loaded are reported as rejects. The streaming jobs handle responses that
arrive incrementally.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.config import TRACKED_POLLUTANTS
from hazeline.operators import polls
from hazeline.operators.joins import build_pushdown_filter, join_summary
from hazeline.operators.ordering import number_rows
from hazeline.operators.polls import AIR, POLL_KEY, WEATHER
from hazeline.plans.raw_tables import ORIGINS, as_stored, reserve_ids, with_new_ids
from hazeline.schemas import RAW_AIR, RAW_WEATHER
from hazeline.session import run_concurrently
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Store

log = logging.getLogger(__name__)

LOADED_RESPONSES = "loaded_responses"
STREAMED_POLLS = "streamed_polls"
REJECTS = "ingest_rejects"
RAW_POLLUTANTS = "raw_pollutants"
LOADED_POLLUTANT_RESPONSES = "loaded_pollutant_responses"
LATE_POLLUTANT_RESPONSES = "late_pollutant_responses"
FEED_TABLES = {AIR: RAW_AIR, WEATHER: RAW_WEATHER}
POLL_CITY_KEY = ["poll_id", "city"]


class _IngestBatch(NamedTuple):
    """New response ids, requests from new polls, and late responses to already loaded polls."""

    responses: DataFrame
    city_requests: DataFrame
    late: DataFrame


def ingest_polls(
    payloads: DataFrame,
    registry: DataFrame,
    store: Store,
    feeds: Sequence[str] = (AIR, WEATHER),
) -> dict[tuple[str, str], int]:
    """Append at most one row per new poll, feed and city, and record why cities were skipped.

    Returns the number of rejects per feed and reason. Ids are assigned in poll order, because
    a higher id marks a later revision of a measurement.
    """
    with store.commit() as commit:
        if STREAMED_POLLS in commit:
            raise ValueError(
                f"a stream loads the polls of {store.root}; this would double them"
            )
        batch = _get_pending_batch(
            commit, LOADED_RESPONSES, polls.filter_by_feeds(payloads, feeds), registry
        )
        if batch is None:
            return {}
        evaluated = polls.evaluate_requests(batch.city_requests).unionByName(
            batch.late, allowMissingColumns=True
        )
        order_cols = [
            "reason",
            "feed",
            *POLL_CITY_KEY,
        ]  # Accepted rows (null reason) sort first.
        outcomes = number_rows(evaluated, order_cols, "id", start=0).rows
        count_rows = outcomes.groupBy("feed", "reason").count().collect()
        counts = {(feed, reason): city_count for feed, reason, city_count in count_rows}

        tables = {
            LOADED_RESPONSES: batch.responses,
            REJECTS: polls.filter_rejected(outcomes),
        }
        row_offset = 0
        for feed in sorted(feeds):
            table, row_count = FEED_TABLES[feed], counts.pop((feed, None), 0)
            id_offset = reserve_ids(commit, table, row_count) - row_offset
            accepted = polls.filter_accepted(outcomes, feed).withColumn(
                "id", col("id") + id_offset
            )
            tables[table] = as_stored(accepted, table)
            row_offset += row_count
        run_concurrently(
            store.spark, [partial(commit.append, *table) for table in tables.items()]
        )
    for (feed, reason), city_count in sorted(counts.items()):
        log.info("%s: skipped a city %d times: %s", feed, city_count, reason)
    return counts


def ingest_pollutants(
    payloads: DataFrame,
    registry: DataFrame,
    store: Store,
    pollutants: Sequence[str] = TRACKED_POLLUTANTS,
) -> None:
    """Append the latest reading per new poll, city and pollutant to ``raw_pollutants``."""
    with store.commit() as commit:
        air_payloads = polls.filter_by_feeds(payloads, [AIR])
        batch = _get_pending_batch(
            commit, LOADED_POLLUTANT_RESPONSES, air_payloads, registry
        )
        if batch is None:
            return
        key_cols = [*POLL_CITY_KEY, "pollutant"]
        readings = polls.extract_air_readings(batch.city_requests, pollutants).select(
            *key_cols, "location_id", "sensor_id", "value", "recorded_at", "inserted_at"
        )
        tables = {
            LOADED_POLLUTANT_RESPONSES: batch.responses,
            LATE_POLLUTANT_RESPONSES: batch.late,
            RAW_POLLUTANTS: with_new_ids(commit, RAW_POLLUTANTS, readings, key_cols),
        }
        run_concurrently(
            store.spark, [partial(commit.append, *table) for table in tables.items()]
        )


def drop_load_metadata(df: DataFrame) -> DataFrame:
    """Drop the id, load timestamp and lineage columns added at ingestion, keeping ``poll_id``."""
    return df.select("poll_id", *df.drop("id", "inserted_at", *ORIGINS).columns)


def _get_pending_batch(
    commit: Commit, ledger_table: str, payloads: DataFrame, registry: DataFrame
) -> _IngestBatch | None:
    """Return the batch of responses not yet in ``ledger_table``, or None if it has them all.

    The lookup reads no response bodies, and bodies outside the batch's poll range are never parsed.
    """
    responses = payloads.select(*POLL_KEY, "payload_id")
    on_time, late = payloads, payloads.limit(0)
    if ledger_table in commit:
        loaded = commit.read(ledger_table).where(
            build_pushdown_filter(responses, "poll_id")
        )
        responses = materialize(responses.join(loaded, responses.columns, "left_anti"))
        if responses.isEmpty():
            return None
        poll_filter = build_pushdown_filter(responses, "poll_id")
        new_payloads = payloads.where(poll_filter).join(
            responses, "payload_id", "left_semi"
        )
        loaded_polls = loaded.where(poll_filter).select(*POLL_KEY).distinct()
        on_time, late = (
            new_payloads.join(loaded_polls, POLL_KEY, how)
            for how in ("left_anti", "left_semi")
        )
    requests = join_summary(
        polls.build_poll_requests(on_time), polls.get_poll_load_times(on_time), POLL_KEY
    )
    city_requests = polls.attach_city(requests, registry)
    return _IngestBatch(
        responses, city_requests, polls.reject_late_responses(late, registry)
    )
