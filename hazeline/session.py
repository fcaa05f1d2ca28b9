"""SparkSession setup for the CLI and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings only affect performance and cleanup; results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even when the join is followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming aggregations keep one state entry per city-day, so store state on disk, not on heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Scheduled runs and micro-batches reuse more plans than the default codegen cache (100) holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("hazeline")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    allow_duplicate_json_keys(spark)
    if is_local(spark) and spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        # By default, partition discovery runs one task per directory regardless of core count.
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session's JSON parser to accept duplicate keys and keep the last value.

    Duplicate keys are valid JSON, but by default a response containing them is rejected as
    malformed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    A small write uses only a fraction of the cluster, so running several sequentially leaves most
    of it idle. If a job fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
