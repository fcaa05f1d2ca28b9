"""Queries for the raw tables, their downstream models and the data quality tests."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import accounting, marts, ordering, quality
from hazeline.operators.totals import CITY_DAY_KEY
from hazeline.plans import models
from hazeline.schemas import RAW_AIR, RAW_WEATHER, REGISTRY
from hazeline.sources.scratch import materialize
from hazeline.sources.store import create_scratch_store
from hazeline.sources.tables import load


def scan_raw_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw PM2.5 readings."""
    return load(spark, data_dir, RAW_AIR)


def scan_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw weather observations."""
    return load(spark, data_dir, RAW_WEATHER)


def stage_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw PM2.5 rows with columns renamed for analysis."""
    return marts.stage_air_quality(load(spark, data_dir, RAW_AIR))


def daily_city_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and count of PM2.5 readings per city and day."""
    return marts.daily_city_pm25(stage_air_quality(spark, data_dir))


def pollution_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily PM2.5 aggregates with likely sensor errors flagged."""
    return marts.pollution_trends(daily_city_pm25(spark, data_dir))


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the trends by city, then date, for export."""
    return ordering.order_series(pollution_trends(spark, data_dir))


def aqi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an AQI category to every city-day."""
    return marts.aqi_categories(pollution_trends(spark, data_dir))


def flagged_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with faulty readings, including when and how often they occurred."""
    return marts.flagged_cities(stage_air_quality(spark, data_dir))


def unflagged_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily rows for cities that never had a faulty reading."""
    daily = materialize(daily_city_pm25(spark, data_dir))
    return marts.unflagged_city_days(daily, marts.pollution_trends(daily))


def city_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's all-time mean PM2.5, peak PM2.5 and day count."""
    return marts.city_overall_stats(pollution_trends(spark, data_dir)).drop(
        "unrounded_avg_pm25"
    )


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities from most to least polluted, excluding those with any faulty reading."""
    return marts.city_ranking(pollution_trends(spark, data_dir))


def daily_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature, humidity and wind speed per city and day."""
    return marts.daily_city_weather(load(spark, data_dir, RAW_WEATHER))


def pollution_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unflagged city-days to same-day weather and classify the weather-pollution pattern."""
    trends = pollution_trends(spark, data_dir)
    weather = daily_city_weather(spark, data_dir)
    return marts.pollution_weather(trends, weather)


def weather_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the city-day key and pattern from ``pollution_weather``."""
    return pollution_weather(spark, data_dir).select(
        *CITY_DAY_KEY, "weather_pollution_pattern"
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all six models and return their size metrics."""
    raw_air = load(spark, data_dir, RAW_AIR)
    raw_weather = load(spark, data_dir, RAW_WEATHER)
    models_by_name = models.build_models(
        raw_air, raw_weather, create_scratch_store(spark)
    )
    size_metrics = {
        name: accounting.size_figures(model) for name, model in models_by_name.items()
    }
    return accounting.stack(size_metrics, label="model")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with a null in a required column, once per ``null_column``."""
    return quality.find_missing_values(stage_air_quality(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with a negative value."""
    return quality.check_non_negative(stage_air_quality(spark, data_dir))


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that fail a row-level test, identified by ID."""
    return quality.quality_violations(load(spark, data_dir, RAW_AIR))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality tests and return the failures per test."""
    store = create_scratch_store(spark)
    staged = stage_air_quality(spark, data_dir)
    trends = pollution_trends(spark, data_dir)
    models.run_data_tests(staged, trends, store)
    return store.read(models.TEST_RESULTS)


def weather_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw weather rows with a missing key or out-of-range value, identified by ID."""
    return quality.weather_violations(load(spark, data_dir, RAW_WEATHER))


def unregistered_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered city names in the raw air data, each with its likely registry match."""
    raw_air = load(spark, data_dir, RAW_AIR)
    registry = load(spark, data_dir, REGISTRY)
    return quality.find_unregistered_cities(raw_air, registry)
