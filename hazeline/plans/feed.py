"""Validate pushed sensor messages and quarantine invalid ones with a reason."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazeline.operators.feed import ACCEPTED, validate_messages
from hazeline.schemas import SENSOR_FEED, require_schema
from hazeline.session import run_concurrently
from hazeline.sources.parts import PartitionedTable, by_date
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Store

log = logging.getLogger(__name__)

# A redelivered message is an exact duplicate, so it maps to the same partition as the original.
ACCEPTED_MESSAGES, QUARANTINED_MESSAGES = (
    PartitionedTable(name, ["received_utc", "message_id"], {"received_utc": by_date})
    for name in ("accepted_messages", "quarantined_messages")
)


def validate_feed(feed: DataFrame, stations: DataFrame, store: Store) -> dict[str, int]:
    """Store each new message as accepted or quarantined and return the counts by verdict.

    Raises SchemaError before anything is written if a column is missing or has the wrong type.
    """
    messages = require_schema(feed, SENSOR_FEED)
    with store.commit() as commit:
        for table in (ACCEPTED_MESSAGES, QUARANTINED_MESSAGES):
            messages = table.unseen(commit, messages)
        validated = materialize(validate_messages(messages, stations))
        is_accepted = col("verdict") == ACCEPTED
        counts, *_ = run_concurrently(
            store.spark,
            [
                validated.groupBy("verdict").count().collect,
                partial(
                    ACCEPTED_MESSAGES.add,
                    commit,
                    validated.where(is_accepted).drop("verdict"),
                ),
                partial(
                    QUARANTINED_MESSAGES.add, commit, validated.where(~is_accepted)
                ),
            ],
        )
    log.info("verdicts: %s", dict(counts))
    return dict(counts)


def read_verdicts(store: Store) -> DataFrame:
    """Return all accepted and quarantined messages with their verdicts."""
    snapshot = store.snapshot()
    accepted = snapshot.read(ACCEPTED_MESSAGES.name).withColumn(
        "verdict", lit(ACCEPTED)
    )
    return accepted.unionByName(snapshot.read(QUARANTINED_MESSAGES.name))
