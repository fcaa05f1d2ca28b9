"""The staging model, the daily model and the four marts.

Raw values are never corrected or removed. Measurements polled more than once are not deduplicated,
and a day with an impossible value is flagged rather than dropped, so that every metric can be
traced back to the raw sensor readings.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc_nulls_first,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from hazeline import config
from hazeline.functions.labels import aqi_category
from hazeline.functions.logic import null_as_false, all_not_null
from hazeline.functions.numeric import mean_of_means
from hazeline.functions.times import day_of
from hazeline.operators import totals
from hazeline.operators.ordering import number_rows, order_by_metric, rank_ties
from hazeline.operators.totals import CITY_DAY_KEY


def stage_air_quality(raw_air: DataFrame) -> DataFrame:
    """Select and rename the raw PM2.5 columns for analysis, leaving values unchanged."""
    return raw_air.select(
        "city",
        "location_id",
        col("value").alias("pm25_value"),
        "recorded_at",
        "inserted_at",
    )


def daily_city_pm25(staged: DataFrame) -> DataFrame:
    """Compute the PM2.5 mean, maximum and row count per city and reading date, across stations."""
    return totals.finalize_air_totals(totals.merge_totals(totals.to_air_totals(staged)))


def daily_city_weather(raw_weather: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and wind speed per city and day, to two decimal places."""
    return totals.finalize_weather_totals(
        totals.merge_totals(totals.weather_terms(raw_weather))
    )


def pollution_trends(
    daily: DataFrame, threshold: int = config.SENSOR_ERROR_PM25
) -> DataFrame:
    """Flag the city-days whose maximum exceeds ``threshold`` as likely sensor errors."""
    return daily.withColumn(
        "likely_sensor_error", null_as_false(col("max_pm25") > threshold)
    )


def build_trends_from_raw(raw_air: DataFrame) -> DataFrame:
    """Build the trends mart directly from raw rows."""
    return pollution_trends(daily_city_pm25(stage_air_quality(raw_air)))


def trends_since(trends: DataFrame, since: date = config.RECENT_SINCE) -> DataFrame:
    """Keep city-days on or after ``since``. Spark pushes this predicate down to the raw scan."""
    return trends.where(col("reading_date") >= since)


def clean_trends(trends: DataFrame) -> DataFrame:
    """Drop flagged city-days entirely, including their plausible readings."""
    return trends.where(~col("likely_sensor_error"))


def filter_usable_days(trends: DataFrame) -> DataFrame:
    """Return the unflagged city-days with a non-null city, date and mean."""
    return (
        clean_trends(trends)
        .where(all_not_null(*CITY_DAY_KEY, "avg_pm25"))
        .select(*CITY_DAY_KEY, "avg_pm25")
    )


def aqi_categories(trends: DataFrame) -> DataFrame:
    """Label every city-day, flagged or not, with the AQI category of its mean."""
    category = aqi_category(col("avg_pm25")).alias("aqi_category")
    return trends.select(*CITY_DAY_KEY, "avg_pm25", category, "likely_sensor_error")


def flagged_cities(
    staged: DataFrame, threshold: int = config.SENSOR_ERROR_PM25
) -> DataFrame:
    """Summarize, per city, the readings above ``threshold`` that exclude it from the ranking."""
    flagged_days = (
        staged.where(col("pm25_value") > threshold)
        .groupBy("city", day_of("recorded_at").alias("reading_date"))
        .agg(count("*").alias("faulty_rows"), F.max("pm25_value").alias("max_pm25"))
    )
    return flagged_days.groupBy("city").agg(
        F.sum("faulty_rows").alias("faulty_rows"),
        count("*").alias("flagged_days"),
        F.min("reading_date").alias("first_flagged"),
        F.max("reading_date").alias("last_flagged"),
        F.max("max_pm25").alias("max_pm25"),
    )


def unflagged_city_days(daily: DataFrame, trends: DataFrame) -> DataFrame:
    """Return all daily rows for cities that were never flagged."""
    flagged = trends.where("likely_sensor_error").select("city").distinct()
    return _apply_not_in_semantics(daily.join(flagged, "city", "left_anti"), flagged)


def city_overall_stats(trends: DataFrame) -> DataFrame:
    """Compute each city's unweighted mean of daily means, maximum, day count and error flag."""
    mean = mean_of_means(col("avg_pm25"))
    return trends.groupBy("city").agg(
        mean.alias("unrounded_avg_pm25"),
        F.round(mean, 2).cast(DecimalType(18, 2)).alias("overall_avg_pm25"),
        F.round(F.max("max_pm25"), 2)
        .cast(DecimalType(18, 2))
        .alias("overall_max_pm25"),
        count("*").alias("days_tracked"),
        bool_or("likely_sensor_error").alias("ever_flagged"),
    )


def city_ranking(trends: DataFrame) -> DataFrame:
    """Rank the never-flagged cities over all history; rank 1 is the most polluted.

    Cities are ranked by their unrounded mean, nulls first.
    """
    mean_col = "unrounded_avg_pm25"
    rank = col("pollution_rank")
    is_flagged = col("ever_flagged")
    # Adding city to the sort key spreads a large group of ties across partitions.
    sort_keys = [is_flagged, desc_nulls_first(mean_col), "city"]
    cities = number_rows(city_overall_stats(trends), sort_keys, "pollution_rank").rows
    eligible = _apply_not_in_semantics(
        cities.where(~is_flagged), cities.where(is_flagged)
    )
    # If any city is flagged, the null city is excluded and later ranks move up by one.
    null_city_rank = cities.agg(
        when(bool_or(is_flagged), F.min(when(isnull("city"), rank)))
    )
    adjusted_rank = rank - null_as_false(rank > null_city_rank.scalar()).cast("int")
    ranked = rank_ties(
        eligible.withColumn("pollution_rank", adjusted_rank), mean_col, "pollution_rank"
    )
    return order_by_metric(ranked.drop(mean_col, "ever_flagged"), "pollution_rank")


def weather_pattern(daily: DataFrame) -> DataFrame:
    """Classify each day's weather and pollution pattern; null metrics fall through to normal."""
    pm25 = col("avg_pm25")
    humid = (col("avg_humidity") > config.HUMID_PERCENT) & (
        pm25 > config.HIGH_POLLUTION_PM25
    )
    windy = (col("avg_wind_speed") > config.WINDY_M_PER_S) & (
        pm25 < config.LOW_POLLUTION_PM25
    )
    pattern = when(humid, config.HUMID_PATTERN).when(windy, config.WINDY_PATTERN)
    return daily.withColumn(
        "weather_pollution_pattern", pattern.otherwise(config.NORMAL_PATTERN)
    )


def pollution_weather(trends: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Join each unflagged city-day to that day's weather and classify the pattern.

    Both sides are already partitioned by city and date after aggregation, so the join adds no
    shuffle.
    """
    clean = clean_trends(trends).select(*CITY_DAY_KEY, "avg_pm25")
    return weather_pattern(clean.join(daily_weather, CITY_DAY_KEY))


def _apply_not_in_semantics(df: DataFrame, flagged: DataFrame) -> DataFrame:
    """Apply SQL ``NOT IN`` null semantics to rows whose city is not in ``flagged``.

    If ``flagged`` contains a null city, no rows pass. A row with a null city passes only if
    ``flagged`` is empty. Spark's built-in ``NOT IN`` would broadcast the flagged cities regardless
    of size, whereas this needs only two counts.
    """
    counts_df = flagged.agg(
        struct(count("*").alias("all"), count("city").alias("named"))
    )
    counts = counts_df.scalar()
    return df.where(
        (counts["all"] == 0)
        | (col("city").isNotNull() & (counts["all"] == counts["named"]))
    )
