"""Analytical queries for pollution, weather effects and ingestion health."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import (
    load_health,
    marts,
    measurements,
    reports,
    weather_effects,
)
from hazeline.queries.models import daily_city_weather, pollution_trends
from hazeline.schemas import RAW_AIR, RAW_WEATHER, REGISTRY
from hazeline.sources.tables import load


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's periods of consecutive days above the alert threshold."""
    return reports.pollution_episodes(_load_usable_days(spark, data_dir))


def monthly_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5, days above the guideline and days per category, by city and month."""
    return reports.monthly_city_report(_load_usable_days(spark, data_dir))


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 30-day rolling means for every usable city-day."""
    return reports.rolling_trend(_load_usable_days(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's typical PM2.5 level by hour of day."""
    return reports.hourly_profile(load(spark, data_dir, RAW_AIR))


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 98th PM2.5 percentiles per city."""
    return reports.approx_pm25_percentiles(load(spark, data_dir, RAW_AIR))


def next_day_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily weather with next-day PM2.5, per city and across all cities."""
    return weather_effects.next_day_weather_correlations(
        _load_next_day_pairs(spark, data_dir)
    )


def spike_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day PM2.5 spike rate for each weather condition."""
    return weather_effects.spike_rate_by_weather(_load_next_day_pairs(spark, data_dir))


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each PM2.5 reading to the most recent weather observation for its city."""
    return weather_effects.readings_with_weather(
        *_load_air_and_weather(spark, data_dir)
    )


def repeat_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias that duplicates from repeated polling introduce in each daily mean."""
    return measurements.repeat_bias(load(spark, data_dir, RAW_AIR))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which polling produced no data for a city."""
    return load_health.find_poll_gaps(load(spark, data_dir, RAW_AIR))


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age of each registered city's latest data with the freshness target."""
    registry = load(spark, data_dir, REGISTRY)
    return load_health.city_freshness(registry, *_load_air_and_weather(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours with a measurement per city and day, including days with no data."""
    return load_health.daily_coverage(load(spark, data_dir, RAW_AIR))


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the lag between event time and load time."""
    return load_health.approx_load_lag(*_load_air_and_weather(spark, data_dir))


def approx_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct measurement counts, per load day and cumulative."""
    return load_health.approx_distinct_measurements(load(spark, data_dir, RAW_AIR))


def _load_usable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.filter_usable_days(pollution_trends(spark, data_dir))


def _load_next_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_weather = daily_city_weather(spark, data_dir)
    return weather_effects.build_next_day_pairs(
        _load_usable_days(spark, data_dir), daily_weather
    )


def _load_air_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, RAW_AIR), load(spark, data_dir, RAW_WEATHER)
