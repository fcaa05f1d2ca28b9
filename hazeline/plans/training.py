"""Train the next-day models, save them with their test accuracy, and generate forecasts."""

import logging
import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from hazeline.learning import city_models, pooled
from hazeline.learning.examples import latest_city_features, label_examples
from hazeline.operators.panels import health_advice
from hazeline.session import run_concurrently
from hazeline.sources.scratch import materialize
from hazeline.sources.store import Commit, Snapshot, Store

log = logging.getLogger(__name__)

LEVEL_MODEL = "level_model"
SPIKE_MODEL = "spike_model"
CITY_COEFFICIENTS = "city_model_coefficients"
CITY_ACCURACY = "city_model_accuracy"
OUTLOOK = "next_day_outlook"


def train_level_model(examples: DataFrame, store: Store) -> DataFrame:
    """Train and save the PM2.5 model, and return its forecasts for the test set."""
    train_df, test_df = _train_test_split(examples)
    with store.commit() as commit:
        _save_model(commit, LEVEL_MODEL, pooled.fit_level_model(train_df))
        forecasts = pooled.forecast_levels(load_model(commit, LEVEL_MODEL), test_df)
        forecasts = commit.replace(f"{LEVEL_MODEL}_forecasts", forecasts)
        _save_and_log_accuracy(commit, LEVEL_MODEL, pooled.level_accuracy(forecasts))
    return forecasts


def train_spike_model(examples: DataFrame, store: Store) -> DataFrame:
    """Train and save the spike model, and return its forecasts for the test set."""
    train_df, test_df = _train_test_split(examples)
    with store.commit() as commit:
        _save_model(commit, SPIKE_MODEL, pooled.fit_spike_model(train_df))
        forecasts = pooled.forecast_spikes(load_model(commit, SPIKE_MODEL), test_df)
        forecasts = commit.replace(f"{SPIKE_MODEL}_forecasts", forecasts)
        _save_and_log_accuracy(
            commit,
            SPIKE_MODEL,
            pooled.spike_accuracy(forecasts, pooled.spike_base_rate(train_df)),
        )
    return forecasts


def train_city_models(examples: DataFrame, store: Store) -> DataFrame:
    """Fit and store one model per city, and return each city's test accuracy."""
    train_df, test_df = _train_test_split(examples)
    with store.commit() as commit:
        coefficients = commit.replace(
            CITY_COEFFICIENTS, city_models.fit_city_models(train_df)
        )
        accuracy = city_models.city_model_accuracy(coefficients, test_df)
        return commit.replace(CITY_ACCURACY, accuracy)


def publish_outlook(features: DataFrame, store: Store) -> DataFrame:
    """Publish a forecast for the day after each city's latest usable day.

    The train/test split is only for evaluation, so both models are refitted on all labelled data.
    """
    features = materialize(features)
    examples = label_examples(features)
    latest_features = latest_city_features(features)
    fit_tasks = [
        partial(fit, examples)
        for fit in (pooled.fit_level_model, pooled.fit_spike_model)
    ]
    level_model, spike_model = run_concurrently(store.spark, fit_tasks)
    with store.commit() as commit:
        levels = pooled.forecast_levels(level_model, latest_features)
        spikes = pooled.forecast_spikes(spike_model, latest_features)
        join_keys = ["city", "forecast_date"]
        forecasts = levels.join(spikes, join_keys).select(
            *join_keys, "predicted_pm25", "spike_probability"
        )
        return commit.replace(OUTLOOK, health_advice(forecasts, "predicted_pm25"))


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(f"{snapshot.root}/{name}/{snapshot.marks[name]}")


def _save_model(commit: Commit, name: str, model: PipelineModel) -> None:
    """Save the model to a new version directory. Like a table, it becomes visible on commit."""
    version = uuid.uuid4().hex
    model.save(f"{commit.root}/{name}/{version}")
    commit.marks[name] = version


def _train_test_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples)
    return materialized.where("is_training"), materialized.where("NOT is_training")


def _save_and_log_accuracy(commit: Commit, name: str, accuracy: DataFrame) -> None:
    log.info(
        "%s: %s", name, commit.replace(f"{name}_accuracy", accuracy).first().asDict()
    )
