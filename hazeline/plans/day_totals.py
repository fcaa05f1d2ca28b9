"""Incrementally maintain city-day totals and the two dashboard marts derived from them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hazeline.operators import marts, totals
from hazeline.operators.joins import build_pushdown_filter, filter_join
from hazeline.operators.totals import CITY_DAY_KEY
from hazeline.schemas import RAW_AIR, RAW_WEATHER
from hazeline.session import run_concurrently
from hazeline.sources.loads import Changes, Loads, take_changes
from hazeline.sources.parts import PartitionedTable, by_week
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Snapshot


def city_day_table(name: str) -> PartitionedTable:
    """Define a table with one row per city-day, partitioned by week.

    Frozen stations make every load touch old dates, and the number of dates grows with the number
    of stations. Daily partitions would hold too few rows to justify the cost of listing, opening
    and writing them.
    """
    return PartitionedTable(name, CITY_DAY_KEY, {"reading_date": by_week})


LIVE_TRENDS = city_day_table("live_trends")
LIVE_POLLUTION_WEATHER = city_day_table("live_pollution_weather")

_LIVE_TOTALS = {
    RAW_AIR: city_day_table("live_air_totals"),
    RAW_WEATHER: city_day_table("live_weather_totals"),
}
_TOTALS_BUILDERS = {
    RAW_AIR: lambda raw: totals.to_air_totals(marts.stage_air_quality(raw)),
    RAW_WEATHER: totals.weather_terms,
}


def apply_changes_to_totals(
    commit: Commit,
    table: PartitionedTable,
    source: Loads,
    changes: Changes,
    finalize: Callable[[DataFrame], DataFrame] = lambda day_totals: day_totals,
) -> DataFrame:
    """Apply a raw table's changes to its totals and return the affected city-day keys.

    New rows are merged into the stored totals. A maximum cannot be retracted incrementally, so a
    city-day with deleted rows is recomputed from the raw table, and removed if no rows remain.
    ``finalize`` adds derived columns to the totals before they are written.
    """
    to_totals = _TOTALS_BUILDERS[source.table]
    new_totals = materialize(totals.merge_totals(to_totals(changes.gained)))
    affected_keys = new_totals.select(*CITY_DAY_KEY)
    if changes.from_scratch:
        table.replace(commit, finalize(new_totals))
        return affected_keys

    combined = table.with_stored(commit, new_totals)
    stale_keys = None
    if changes.lost is not None:
        stale_keys = to_totals(changes.lost).select(*CITY_DAY_KEY).distinct()
        source_totals = to_totals(source.read()).where(
            build_pushdown_filter(stale_keys, "reading_date")
        )
        recomputed = totals.merge_totals(
            filter_join(source_totals, stale_keys, CITY_DAY_KEY, "semi")
        )
        combined = filter_join(combined, stale_keys, CITY_DAY_KEY, "anti").union(
            recomputed
        )
        affected_keys = affected_keys.union(stale_keys).distinct()
    table.upsert(
        commit, materialize(finalize(totals.merge_totals(combined))), remove=stale_keys
    )
    return affected_keys


def update_live_marts(commit: Commit) -> None:
    """Incrementally refresh the trends and weather marts from the same store's raw tables.

    A changed weekly partition has to be rewritten anyway. Rebuilding all of it from its totals
    avoids looking up the changed days in the totals and then removing them from the old marts.
    """

    def update_totals(raw_table: str) -> tuple[DataFrame, bool]:
        table = _LIVE_TOTALS[raw_table]
        source = Loads.in_store(commit, raw_table)
        if changes := take_changes(commit, table.name, source):
            return (
                apply_changes_to_totals(commit, table, source, changes),
                changes.from_scratch,
            )
        return commit.read(table.name, []).select(*CITY_DAY_KEY), False

    results = run_concurrently(
        commit.spark, [partial(update_totals, table) for table in _LIVE_TOTALS]
    )
    (air_keys, air_rebuilt), (weather_keys, weather_rebuilt) = results
    air_totals, weather_totals = _LIVE_TOTALS.values()
    weeks = (
        None
        if air_rebuilt or weather_rebuilt
        else air_totals.parts_of(air_keys.union(weather_keys))
    )
    if weeks == set():
        return
    air = air_totals.read_parts(commit, weeks)
    weather = weather_totals.read_parts(commit, weeks)
    trends = marts.pollution_trends(totals.finalize_air_totals(air))
    joined = marts.pollution_weather(trends, totals.finalize_weather_totals(weather))
    run_concurrently(
        commit.spark,
        [
            partial(LIVE_TRENDS.replace, commit, trends, weeks),
            partial(
                LIVE_POLLUTION_WEATHER.replace,
                commit,
                joined,
                weeks,
                sized_like=weather,
            ),
        ],
    )


def live_trends_with_weather(snapshot: Snapshot) -> DataFrame:
    """Left join the live trends to the weather mart to add each day's weather and pattern."""
    weather = snapshot.read(LIVE_POLLUTION_WEATHER.name).drop("avg_pm25")
    return snapshot.read(LIVE_TRENDS.name).join(weather, CITY_DAY_KEY, "left")
