"""Queries for the dashboard panels.

``recent`` is the trends mart from the dashboard's start date onward, ``clean`` is its unflagged
subset, and ``joined`` is the pollution and weather mart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    desc,
    lit,
    max_by,
    when,
)

from hazeline.config import CHART_HEADROOM
from hazeline.functions import labels
from hazeline.functions.numeric import mean_of_means, pair_count, pearson
from hazeline.operators.marts import clean_trends
from hazeline.operators.ordering import number_rows, order_by_metric, order_series

# Display format for the last-updated date, and the placeholder used when there is no data.
_DATE_LABEL_FORMAT = "dd MMM yyyy"
_NO_DATE_LABEL = "—"


def health_advice(df: DataFrame, pm25_col: str = "avg_pm25") -> DataFrame:
    """Add the AQI category, colour and health advice based on ``pm25_col``."""
    pm25 = col(pm25_col)
    return df.withColumns(
        {
            "aqi_category": labels.aqi_category(pm25),
            "aqi_color": labels.aqi_color(pm25),
            "advice": labels.aqi_advice(pm25),
        }
    )


def exercise_safety(df: DataFrame, pm25_col: str = "avg_pm25") -> DataFrame:
    """Add a ``safe_to_exercise`` column based on ``pm25_col``."""
    return df.withColumn("safe_to_exercise", labels.safe_to_exercise(col(pm25_col)))


def latest_per_city(clean: DataFrame) -> DataFrame:
    """Return each city's latest clean date and latest non-null mean.

    ``level_date`` is the date of that mean and may be earlier than ``reading_date``.
    """
    pm25 = col("avg_pm25")
    by_city = _drop_null_cities(clean).groupBy("city")
    return by_city.agg(
        F.max("reading_date").alias("reading_date"),
        max_by(pm25, _date_if_not_null(pm25)).alias("avg_pm25"),
        F.max(_date_if_not_null(pm25)).alias("level_date"),
    )


def current_status(clean: DataFrame) -> DataFrame:
    """Return each city's latest PM2.5 mean with its AQI category, colour and health advice."""
    return health_advice(latest_per_city(clean).drop("level_date"))


def city_leaderboard(clean: DataFrame) -> DataFrame:
    """Sort cities from least to most polluted by their mean of daily means.

    Unlike in the ranking mart, a flagged day does not exclude the whole city. The mean is rounded
    half-to-even to one decimal place, and the labels are derived from that rounded value.
    """
    rounded_mean = bround(mean_of_means(col("avg_pm25")), 1).cast("double")
    city_means = (
        _drop_null_cities(clean).groupBy("city").agg(rounded_mean.alias("avg_pm25"))
    )
    labelled = city_means.withColumn(
        "aqi_category", labels.aqi_category(col("avg_pm25"))
    )
    return order_by_metric(exercise_safety(labelled), "avg_pm25")


def add_day_index(daily: DataFrame) -> DataFrame:
    """Add ``day_num``, the calendar days since the city's first day; missing days leave gaps."""
    first_day = F.min("reading_date").over(Window.partitionBy("city"))
    return daily.withColumn("day_num", datediff("reading_date", first_day))


def city_series(clean: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Return the sorted daily series for ``cities``: all by default, none for an empty list."""
    selected = (
        _drop_null_cities(clean)
        if cities is None
        else clean.where(col("city").isin(list(cities)))
    )
    return order_series(
        add_day_index(selected).select("city", "reading_date", "day_num", "avg_pm25")
    )


def city_list(clean: DataFrame) -> DataFrame:
    """Return the sorted names of cities with at least one clean day."""
    return _drop_null_cities(clean).select("city").distinct().orderBy("city")


def browse_trends(recent: DataFrame, include_flagged: bool = False) -> DataFrame:
    """Sort city-days by date descending and then by city, adding ``row_no`` for pagination."""
    selected = recent if include_flagged else clean_trends(recent)
    return number_rows(
        selected, [desc("reading_date"), asc_nulls_last("city")], "row_no"
    ).rows


def last_updated(clean: DataFrame) -> DataFrame:
    """Return the latest clean date and its display label."""
    return clean.agg(*_last_date_aggregates())


def series_peak(daily: DataFrame, headroom: float = CHART_HEADROOM) -> DataFrame:
    """Return the maximum daily mean and the corresponding upper bound for the chart axis."""
    return daily.agg(*_peak_aggregates(headroom))


def dashboard_header(clean: DataFrame) -> DataFrame:
    """Return one row with the last-updated date, the city count and the chart's upper bound."""
    city_count = count_distinct("city").alias("cities")
    return clean.agg(
        *_last_date_aggregates(), city_count, *_peak_aggregates(CHART_HEADROOM)
    )


def quality_summary(recent: DataFrame) -> DataFrame:
    """Count total, clean and flagged city-days (shown as readings), and distinct clean dates."""
    is_flagged = col("likely_sensor_error")
    return recent.agg(
        count("*").alias("total_readings"),
        count_if(~is_flagged).alias("clean_readings"),
        count_if(is_flagged).alias("flagged_readings"),
        count_distinct(when(~is_flagged, col("reading_date"))).alias("days_tracked"),
    )


def weather_summary(joined: DataFrame) -> DataFrame:
    """Return the city-day and city counts, mean wind speed and humidity, and peak daily PM2.5."""
    return joined.agg(
        count("*").alias("observations"),
        count_distinct("city").alias("cities"),
        bround(mean_of_means(col("avg_wind_speed")), 1)
        .cast("double")
        .alias("avg_wind_speed"),
        bround(mean_of_means(col("avg_humidity")), 0)
        .cast("double")
        .alias("avg_humidity"),
        *_peak_aggregates(CHART_HEADROOM),
    )


def pattern_counts(joined: DataFrame) -> DataFrame:
    """Count city-days per weather and pollution pattern, most frequent first."""
    by_pattern = joined.groupBy(col("weather_pollution_pattern").alias("pattern"))
    counts = by_pattern.agg(count("*").alias("days"))
    return order_by_metric(counts, "days", ascending=False, name="pattern")


def weather_correlations(joined: DataFrame) -> DataFrame:
    """Compute Pearson correlations of wind and humidity with same-day PM2.5, pooling all cities."""
    pm25 = col("avg_pm25")
    wind = col("avg_wind_speed")
    humidity = col("avg_humidity")
    return joined.agg(
        pair_count(wind, pm25).alias("wind_pairs"),
        F.round(pearson(wind, pm25), 2).alias("wind_corr"),
        pair_count(humidity, pm25).alias("humidity_pairs"),
        F.round(pearson(humidity, pm25), 2).alias("humidity_corr"),
    )


def city_overview(recent: DataFrame, joined: DataFrame) -> DataFrame:
    """Return day counts by type and the latest and mean PM2.5 for each city with a clean day."""
    is_clean = ~col("likely_sensor_error")
    clean_mean = when(is_clean, col("avg_pm25"))
    city_stats = (
        _drop_null_cities(recent)
        .groupBy("city")
        .agg(
            count_if(is_clean).alias("clean_days"),
            count_if(~is_clean).alias("flagged_days"),
            F.max(when(is_clean, col("reading_date"))).alias("latest_date"),
            max_by(clean_mean, _date_if_not_null(clean_mean)).alias("latest_pm25"),
            avg(clean_mean).alias("avg_pm25"),
        )
    )
    weather_counts = joined.groupBy("city").agg(count("*").alias("weather_days"))
    visible_cities = city_stats.where(col("clean_days") > 0)
    return visible_cities.join(weather_counts, "city", "left").fillna(
        {"weather_days": 0}
    )


def _drop_null_cities(df: DataFrame) -> DataFrame:
    return df.where(col("city").isNotNull())


def _date_if_not_null(value: Column) -> Column:
    return when(value.isNotNull(), col("reading_date"))


def _last_date_aggregates() -> tuple[Column, Column]:
    last_date = F.max("reading_date")
    label = coalesce(date_format(last_date, _DATE_LABEL_FORMAT), lit(_NO_DATE_LABEL))
    return last_date.alias("last_date"), label.alias("last_updated")


def _peak_aggregates(headroom: float) -> tuple[Column, Column]:
    peak = F.max("avg_pm25")
    return peak.alias("peak_pm25"), (peak * headroom).alias("upper_bound")
