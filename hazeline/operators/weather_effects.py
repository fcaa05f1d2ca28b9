"""Next-day and per-reading analysis of the relationship between weather and pollution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    last,
    lit,
    max_by,
    sequence,
    struct,
)

from hazeline.config import ALERT_PM25, HUMID_PERCENT, WINDY_M_PER_S
from hazeline.functions.logic import all_not_null
from hazeline.functions.numeric import pearson
from hazeline.functions.times import time_bucket
from hazeline.operators.totals import CITY_DAY_KEY, WEATHER_MEANS

_CORRELATION_COLUMNS = {
    "wind_corr": "avg_wind_speed",
    "humidity_corr": "avg_humidity",
    "temp_corr": "avg_temp",
}
_MIN_PAIRS = 3


def build_next_day_pairs(
    clean_trends: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Join daily weather to ``next_day_pm25``, the city's mean PM2.5 on the next calendar day."""
    previous_date = date_sub("reading_date", 1).alias("reading_date")
    next_day = clean_trends.select(
        "city", previous_date, col("avg_pm25").alias("next_day_pm25")
    )
    return daily_weather.join(next_day, CITY_DAY_KEY)


def next_day_weather_correlations(pairs: DataFrame) -> DataFrame:
    """Correlate weather with next-day PM2.5 per city, plus a pooled row with a null city."""
    agg_exprs = [count("*").alias("pairs")] + [
        pearson(col(measure), col("next_day_pm25"), _MIN_PAIRS).alias(name)
        for name, measure in _CORRELATION_COLUMNS.items()
    ]
    per_city = pairs.groupBy("city").agg(*agg_exprs)
    return per_city.unionByName(pairs.agg(*agg_exprs), allowMissingColumns=True)


def spike_rate_by_weather(pairs: DataFrame, threshold: int = ALERT_PM25) -> DataFrame:
    """Compute how often next-day PM2.5 exceeds ``threshold``, by wind and humidity category."""
    spike_count = count_if(col("next_day_pm25") > threshold)
    return (
        pairs.where(all_not_null("avg_wind_speed", "avg_humidity"))
        .groupBy(
            (col("avg_wind_speed") > WINDY_M_PER_S).alias("is_windy"),
            (col("avg_humidity") > HUMID_PERCENT).alias("is_humid"),
        )
        .agg(
            count("*").alias("pairs"),
            spike_count.alias("spikes"),
            (spike_count / count("*")).alias("spike_rate"),
            avg("next_day_pm25").alias("next_day_pm25"),
        )
    )


def readings_with_weather(
    raw_air: DataFrame, raw_weather: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Join each reading to its city's latest weather observation, if at most ``max_age`` old.

    The as-of lookup runs once per distinct city and timestamp. A frozen station can repeat a
    timestamp any number of times, so results are joined back with an equi-join whose skewed
    partitions Spark can split.
    """
    join_keys = ["city", "recorded_at"]
    reading_keys = raw_air.where(all_not_null(*join_keys)).select(*join_keys).distinct()
    observation = struct(
        F.max("id").alias("weather_id"),
        *(max_by(measure, "id").alias(measure) for measure in WEATHER_MEANS),
        col("recorded_at").alias("observed_at"),
    )
    valid_weather = raw_weather.where(all_not_null(*join_keys))
    observations = valid_weather.groupBy(*join_keys).agg(observation.alias("weather"))
    joined = raw_air.join(
        _as_of_join(reading_keys, observations, max_age), join_keys, "left"
    )
    return joined.select("id", "city", "value", "recorded_at", "weather.*").drop(
        "observed_at"
    )


def _as_of_join(
    reading_keys: DataFrame, observations: DataFrame, max_age: timedelta
) -> DataFrame:
    """Perform an as-of join by unioning both sides and forward-filling within time buckets.

    An observation is replicated to the next bucket if it is still valid there, so buckets are
    independent and a skewed city can be spread over as many tasks as it has buckets.
    """
    event_time = col("recorded_at")
    bucket_size = 4 * max_age
    bucket = time_bucket(event_time, bucket_size)
    valid_buckets = sequence(
        bucket, time_bucket(event_time + lit(max_age), bucket_size)
    )
    timeline = observations.select(
        "*", explode(valid_buckets).alias("block")
    ).unionByName(reading_keys.withColumn("block", bucket), allowMissingColumns=True)
    fill_window = (
        Window.partitionBy("city", "block")
        .orderBy(event_time, "is_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.withColumn(
        "is_asked", col("weather").isNull()
    ).withColumn("weather", last("weather", ignorenulls=True).over(fill_window))
    within_max_age = event_time - col("weather.observed_at") <= lit(max_age)
    return forward_filled.where(col("is_asked") & within_max_age).select(
        "city", event_time, "weather"
    )
