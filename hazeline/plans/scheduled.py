"""Scheduled pipeline: ingest new polls, update the models and run data quality checks.

Each run reads only the loads added since the previous run. It merges them into the weekly
partitions of the city-day totals and rebuilds the models from those totals, with the same result
as a full build.

Ingestion and modelling are separate commits that each checkpoint their progress. The next run
resumes an interrupted one, and a failing model build does not block ingestion.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import marts, quality, totals
from hazeline.plans import models
from hazeline.plans.day_totals import city_day_table, apply_changes_to_totals
from hazeline.plans.ingest import ingest_polls
from hazeline.schemas import PAYLOADS, RAW_AIR, RAW_WEATHER, REGISTRY
from hazeline.session import run_concurrently
from hazeline.sources.loads import Changes, Loads, take_changes
from hazeline.sources.store import Commit, Store
from hazeline.sources.tables import read_table

TOTALS = {
    RAW_AIR: city_day_table("daily_air_totals"),
    RAW_WEATHER: city_day_table("daily_weather_totals"),
}

_TEST_FAILURES_KEY = "models.test_failures"


@dataclass(frozen=True)
class Locations:
    """Paths to the payload landing zone, the city registry and the output store."""

    payloads: str
    registry: str
    store: str


@dataclass(frozen=True)
class RunReport:
    """Skipped-city counts per feed and reason, and the status of the models after a run."""

    skipped: dict[tuple[str, str], int]
    models_rebuilt: bool
    tests_passed: bool


def scheduled_run(spark: SparkSession, locations: Locations) -> RunReport:
    """Run the pipeline once. This is a no-op if there are no new polls."""
    store = Store(spark, locations.store)
    payloads = read_table(spark, locations.payloads, PAYLOADS)
    skipped = ingest_polls(
        payloads, read_table(spark, locations.registry, REGISTRY), store
    )
    rebuilt = update_models(store)
    models.publish_models(store.read(RAW_AIR), store)
    return RunReport(
        skipped, rebuilt, not any(store.snapshot().marks[_TEST_FAILURES_KEY].values())
    )


def update_models(store: Store) -> bool:
    """Rebuild and test the models if the raw tables changed; return whether they were rebuilt."""

    def update_totals(commit: Commit, raw_table: str) -> Changes | None:
        source = Loads.in_store(commit, raw_table)
        if changes := take_changes(commit, TOTALS[raw_table].name, source):
            apply_changes_to_totals(commit, TOTALS[raw_table], source, changes)
        return changes

    with store.commit() as commit:
        changes = run_concurrently(
            store.spark, [partial(update_totals, commit, table) for table in TOTALS]
        )
        if not any(changes):
            return False
        air, weather = (commit.read(table.name) for table in TOTALS.values())
        models.write_models(
            commit,
            totals.finalize_air_totals(air),
            totals.finalize_weather_totals(weather),
        )
        _run_quality_checks(commit, changes[0] or Changes(commit.read(RAW_AIR, [])))
    return True


def trends_with_weather_counts(store: Store) -> DataFrame:
    """Return the stored trends with the number of weather readings for each city-day."""
    snapshot = store.snapshot()
    counts = snapshot.read(TOTALS[RAW_WEATHER].name).select(
        *totals.CITY_DAY_KEY, "weather_readings"
    )
    joined = snapshot.read(models.TRENDS).join(counts, totals.CITY_DAY_KEY, "left")
    return joined.fillna({"weather_readings": 0})


def _run_quality_checks(commit: Commit, air_changes: Changes) -> None:
    """Check only inserted or deleted raw rows, carrying forward failure counts for the rest."""
    trends = commit.read(models.TRENDS)
    prior_failures = (
        {} if air_changes.from_scratch else commit.marks[_TEST_FAILURES_KEY]
    )
    if air_changes.lost is not None:
        deleted_rows_report = quality.quality_report(
            marts.stage_air_quality(air_changes.lost), trends.limit(0)
        )
        prior_failures = {
            name: prior_failures[name] - count
            for name, count, _ in deleted_rows_report.collect()
        }
    report = quality.quality_report(
        marts.stage_air_quality(air_changes.gained), trends, prior_failures
    )
    commit.marks[_TEST_FAILURES_KEY] = models.failure_counts(
        commit.replace(models.TEST_RESULTS, report)
    )
