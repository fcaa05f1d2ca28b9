"""Build examples for next-day models from end-of-day features and next-day labels."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    desc,
    lit,
    log1p,
    row_number,
    unix_date,
    when,
)

from hazeline.config import HOLDOUT_FROM
from hazeline.functions.logic import all_not_null
from hazeline.functions.numeric import clamp
from hazeline.operators import marts, totals
from hazeline.operators.totals import CITY_DAY_KEY, WEATHER_MEANS

# Daily means are clamped to these ranges so that a unit error cannot dominate a fit.
FEATURE_RANGES = {"temperature": (-40, 50), "humidity": (0, 100), "wind_speed": (0, 20)}
HISTORY_SPANS = (1, 7, 30)

WEATHER_FEATURES = [f"bounded_{measure}" for measure in FEATURE_RANGES]
HISTORY_FEATURES = [f"log_pm25_{span}" for span in HISTORY_SPANS]


def daily_weather_features(raw_weather: DataFrame) -> DataFrame:
    """Compute unrounded daily weather means and their clamped values for days with all measures."""
    daily_totals = totals.merge_totals(totals.weather_terms(raw_weather))
    means = (
        totals.mean_of(measure).cast("double").alias(measure)
        for measure in WEATHER_MEANS
    )
    clamped_cols = (
        clamp(col(measure), *bounds) for measure, bounds in FEATURE_RANGES.items()
    )
    daily_df = daily_totals.select(*CITY_DAY_KEY, *means).dropna()
    return daily_df.withColumns(dict(zip(WEATHER_FEATURES, clamped_cols, strict=True)))


def build_daily_features(raw_air: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Build features for each usable city-day, including weather where available.

    Features use no future data. Pollution varies multiplicatively, so history features are rolling
    means of log values. Negative daily means, caused by error codes in the readings, are ignored,
    and an empty window falls back to a longer one. ``forecast_date`` is the following day, and
    ``actual_pm25`` is that day's mean, if available.
    """
    city_window = Window.partitionBy("city").orderBy("day_number")
    log_pm25 = when(col("avg_pm25") >= 0, log1p("avg_pm25"))
    rolling_means = [
        avg(log_pm25).over(city_window.rangeBetween(1 - span, 0))
        for span in HISTORY_SPANS
    ]
    history_cols = {
        name: coalesce(*rolling_means[i:], lit(0.0))
        for i, name in enumerate(HISTORY_FEATURES)
    }
    return (
        marts.filter_usable_days(marts.build_trends_from_raw(raw_air))
        .join(daily_weather_features(raw_weather), CITY_DAY_KEY, "left")
        .withColumn("day_number", unix_date("reading_date"))
        .withColumns(
            {
                **history_cols,
                "actual_pm25": F.max("avg_pm25").over(city_window.rangeBetween(1, 1)),
            }
        )
        .withColumn("forecast_date", date_add("reading_date", 1))
        .drop("day_number", "reading_date")
    )


def build_next_day_examples(
    raw_air: DataFrame, raw_weather: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Build labelled examples from the raw tables."""
    return label_examples(build_daily_features(raw_air, raw_weather), holdout_from)


def label_examples(
    features_df: DataFrame, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Keep rows with weather and a next-day label, adding ``is_training`` for a time-based split."""
    is_training = col("forecast_date") < holdout_from
    complete_df = features_df.where(all_not_null("actual_pm25", *WEATHER_FEATURES))
    return complete_df.withColumn("is_training", is_training)


def latest_city_features(features_df: DataFrame) -> DataFrame:
    """Return each city's latest feature row, the input for its next-day forecast.

    Missing weather is imputed with the city mean, falling back to the global mean.
    """
    city_window = Window.partitionBy("city")
    global_means = features_df.agg(*map(avg, WEATHER_FEATURES)).first()
    weather_cols = {
        name: coalesce(name, avg(name).over(city_window), lit(global_mean))
        for name, global_mean in zip(WEATHER_FEATURES, global_means, strict=True)
    }
    recency_rank = row_number().over(city_window.orderBy(desc("forecast_date")))
    imputed_df = features_df.withColumns({**weather_cols, "recency": recency_rank})
    return imputed_df.where(col("recency") == 1).drop("recency")
