"""Forecasting and other machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.learning import faults, profiles, robust_trend
from hazeline.learning.examples import build_daily_features, build_next_day_examples
from hazeline.operators import forecast, marts
from hazeline.plans import training
from hazeline.queries.dashboard import clean_trends, trends_since
from hazeline.schemas import RAW_AIR, RAW_WEATHER
from hazeline.sources.store import create_scratch_store
from hazeline.sources.tables import load


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next-day PM2.5 from its linear trend, with uncertainty and category."""
    return forecast.forecast_next_day(clean_trends(spark, data_dir))


def backtest_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend forecast per city and compare its error with the naive baseline."""
    return forecast.backtest_trend_forecast(
        marts.filter_usable_days(trends_since(spark, data_dir))
    )


def robust_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next-day PM2.5 from a trend line that is robust to outliers."""
    return robust_trend.robust_trend_forecast(
        marts.filter_usable_days(trends_since(spark, data_dir))
    )


def fit_city_weather_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one weather model per city and return their holdout errors."""
    return training.train_city_models(
        _load_examples(spark, data_dir), create_scratch_store(spark)
    )


def forecast_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the pooled PM2.5 model and return its holdout predictions."""
    return training.train_level_model(
        _load_examples(spark, data_dir), create_scratch_store(spark)
    )


def predict_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the spike classifier and return its holdout probabilities."""
    return training.train_spike_model(
        _load_examples(spark, data_dir), create_scratch_store(spark)
    )


def next_day_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both pooled models and return each city's next-day forecast, advice and spike risk."""
    raw_air = load(spark, data_dir, RAW_AIR)
    raw_weather = load(spark, data_dir, RAW_WEATHER)
    return training.publish_outlook(
        build_daily_features(raw_air, raw_weather), create_scratch_store(spark)
    )


def cluster_city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities by the time of day at which their pollution peaks."""
    return profiles.cluster_city_profiles(load(spark, data_dir, RAW_AIR))


def score_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fault score per station-day from station history, peer stations and weather."""
    raw_air = load(spark, data_dir, RAW_AIR)
    raw_weather = load(spark, data_dir, RAW_WEATHER)
    return faults.score_sensor_faults(raw_air, raw_weather)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_next_day_examples(
        load(spark, data_dir, RAW_AIR), load(spark, data_dir, RAW_WEATHER)
    )
