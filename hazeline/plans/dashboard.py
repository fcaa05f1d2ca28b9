"""Publish every dashboard panel as a table. All panels are updated atomically in one commit."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from hazeline.config import RECENT_SINCE
from hazeline.operators import marts, panels
from hazeline.operators.forecast import forecast_next_day
from hazeline.plans import models
from hazeline.session import run_concurrently
from hazeline.sources.store import Commit, Store

OVERVIEW = "city_overview"

# Panel -> (operator, *input names). The input names are documented in ``operators.panels``.
PANELS = {
    OVERVIEW: (panels.city_overview, "recent", "joined"),
    "browse_trends": (partial(panels.browse_trends, include_flagged=True), "recent"),
    "quality_summary": (panels.quality_summary, "recent"),
    "dashboard_header": (panels.dashboard_header, "clean"),
    "city_list": (panels.city_list, "clean"),
    "current_status": (panels.current_status, "clean"),
    "city_leaderboard": (panels.city_leaderboard, "clean"),
    "city_series": (panels.city_series, "clean"),
    "forecast_next_day": (forecast_next_day, "clean"),
    "weather_summary": (panels.weather_summary, "joined"),
    "pattern_counts": (panels.pattern_counts, "joined"),
    "weather_correlations": (panels.weather_correlations, "joined"),
}
WEATHER_SCATTER = "weather_scatter"
TABLES = (*PANELS, WEATHER_SCATTER)

_DASHBOARD_TRENDS = "dashboard_trends"


def refresh_dashboard(
    raw_air: DataFrame, raw_weather: DataFrame, store: Store, since: date = RECENT_SINCE
) -> DataFrame:
    """Rebuild all panels from the raw tables and return the per-city overview.

    Each raw table is scanned once, so all panels reflect the same snapshot.
    """
    with store.commit() as commit:
        sorted_trends = marts.build_trends_from_raw(raw_air).sortWithinPartitions(
            "reading_date"
        )
        trends = commit.replace(_DASHBOARD_TRENDS, sorted_trends)
        joined = marts.pollution_weather(trends, marts.daily_city_weather(raw_weather))
        return _write_panels(commit, marts.trends_since(trends, since), joined)


def refresh_from_models(store: Store, since: date = RECENT_SINCE) -> DataFrame:
    """Rebuild all panels from the latest marts and return the overview; no raw data is read."""
    with store.commit() as commit:
        recent_trends = marts.trends_since(commit.read(models.TRENDS), since)
        return _write_panels(
            commit, recent_trends, commit.read(models.POLLUTION_WEATHER)
        )


def _write_panels(
    commit: Commit, recent_trends: DataFrame, joined: DataFrame
) -> DataFrame:
    inputs = {
        "recent": recent_trends,
        "clean": marts.clean_trends(recent_trends),
        "joined": commit.replace(WEATHER_SCATTER, joined),
    }

    def write_panel(panel: str) -> None:
        operator, *input_names = PANELS[panel]
        commit.replace(panel, operator(*(inputs[name] for name in input_names)))

    run_concurrently(commit.spark, [partial(write_panel, panel) for panel in PANELS])
    return commit.read(OVERVIEW)
