"""Queries for the dashboard panels and their intermediate datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import marts, ordering, panels
from hazeline.plans import dashboard
from hazeline.queries.models import pollution_trends, pollution_weather
from hazeline.schemas import RAW_AIR, RAW_WEATHER
from hazeline.sources.store import create_scratch_store
from hazeline.sources.tables import load

_DAILY_PM25_COLUMNS = ("city", "reading_date", "avg_pm25")


def trends_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the pollution trends to the dashboard's date range."""
    return marts.trends_since(pollution_trends(spark, data_dir))


def clean_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent trends, excluding flagged days."""
    return marts.clean_trends(trends_since(spark, data_dir))


def health_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI category, colour and health advice for each recent unflagged day."""
    return panels.health_advice(
        clean_trends(spark, data_dir).select(*_DAILY_PM25_COLUMNS)
    )


def exercise_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicate whether each recent unflagged day was safe for exercise."""
    return panels.exercise_safety(
        clean_trends(spark, data_dir).select(*_DAILY_PM25_COLUMNS)
    )


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest unflagged day and its PM2.5 level."""
    return panels.latest_per_city(clean_trends(spark, data_dir))


def order_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort cities by their latest PM2.5 level, descending."""
    return ordering.order_by_metric(
        latest_per_city(spark, data_dir), "avg_pm25", ascending=False
    )


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest unflagged PM2.5 level with its category, colour and advice."""
    return panels.current_status(clean_trends(spark, data_dir))


def city_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities from least to most polluted over the dashboard's date range."""
    return panels.city_leaderboard(clean_trends(spark, data_dir))


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index recent unflagged days, starting from each city's earliest one."""
    return panels.add_day_index(
        clean_trends(spark, data_dir).select("city", "reading_date")
    )


def city_series(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return the chart time series for the given cities (all cities by default)."""
    return panels.city_series(clean_trends(spark, data_dir), cities)


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities available for selection."""
    return panels.city_list(clean_trends(spark, data_dir))


def browse_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the data view, including flagged days, newest first."""
    return panels.browse_trends(trends_since(spark, data_dir), include_flagged=True)


def last_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest unflagged date and its display label."""
    return panels.last_updated(clean_trends(spark, data_dir))


def series_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily mean over recent unflagged days and the chart's upper bound."""
    return panels.series_peak(clean_trends(spark, data_dir))


def dashboard_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last-updated date, the city count and the chart's upper bound."""
    return panels.dashboard_header(clean_trends(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent unflagged and flagged city-days."""
    return panels.quality_summary(trends_since(spark, data_dir))


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for days with both unflagged PM2.5 and weather data."""
    return panels.weather_summary(pollution_weather(spark, data_dir))


def pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city-days per weather-pollution pattern."""
    return panels.pattern_counts(pollution_weather(spark, data_dir))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate wind speed and humidity with same-day PM2.5."""
    return panels.weather_correlations(pollution_weather(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all panels as tables and return the per-city overview."""
    raw_air = load(spark, data_dir, RAW_AIR)
    raw_weather = load(spark, data_dir, RAW_WEATHER)
    return dashboard.refresh_dashboard(
        raw_air, raw_weather, create_scratch_store(spark)
    )
