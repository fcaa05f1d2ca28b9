"""Per-city pollution history reports. ``usable_days`` is the output of ``marts.filter_usable_days``.

Windows here run over one row per city and day, so the number of days bounds each partition's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    hour,
    lead,
    percentile_approx,
    row_number,
    trunc,
    unix_date,
)

from hazeline.config import ALERT_PM25, AQI_BANDS, GUIDELINE_PM25, SAFE_EXERCISE_PM25
from hazeline.functions.labels import aqi_category, is_plausible
from hazeline.functions.logic import all_not_null
from hazeline.functions.numeric import exact_mean

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# The rank error of an approximate percentile is at most the reading count divided by this value.
_PERCENTILE_ACCURACY = 1000


def pollution_episodes(
    usable_days: DataFrame, threshold: int = ALERT_PM25
) -> DataFrame:
    """Find each city's runs of consecutive calendar days with mean PM2.5 above ``threshold``."""
    city_window = Window.partitionBy("city").orderBy("reading_date")
    days = usable_days.withColumn(
        "is_last", lead("reading_date").over(city_window).isNull()
    )
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    episode_key = date_sub("reading_date", row_number().over(city_window))
    exceedance_days = days.where(col("avg_pm25") > threshold).withColumn(
        "episode", episode_key
    )
    episodes = exceedance_days.groupBy("city", "episode").agg(
        F.min("reading_date").alias("start_date"),
        F.max("reading_date").alias("end_date"),
        count("*").alias("days"),
        F.max("avg_pm25").alias("peak_pm25"),
        avg("avg_pm25").alias("avg_pm25"),
        bool_or("is_last").alias("is_ongoing"),
    )
    return episodes.drop("episode")


def monthly_city_report(
    usable_days: DataFrame, guideline: int = GUIDELINE_PM25
) -> DataFrame:
    """Report mean PM2.5, days above the guideline and days per AQI category by city and month."""
    days_per_band = (
        count_if(col("category") == band.category).alias(
            band.category.lower().replace(" ", "_") + "_days"
        )
        for band in AQI_BANDS
    )
    labelled = usable_days.withColumn("category", aqi_category(col("avg_pm25")))
    return labelled.groupBy(
        "city", trunc("reading_date", "month").alias("month_start")
    ).agg(
        count("*").alias("days"),
        avg("avg_pm25").alias("avg_pm25"),
        count_if(col("avg_pm25") > guideline).alias("days_over_guideline"),
        *days_per_band,
    )


def rolling_trend(
    usable_days: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Add the usable-day count and mean PM2.5 over calendar-day windows ending on each day."""
    city_window = Window.partitionBy("city").orderBy("day_number")
    metrics = {}
    for window_size in window_sizes:
        trailing_window = city_window.rangeBetween(1 - window_size, Window.currentRow)
        metrics[f"days_{window_size}"] = count("*").over(trailing_window)
        metrics[f"avg_{window_size}"] = avg("avg_pm25").over(trailing_window)
    numbered = usable_days.withColumn("day_number", unix_date("reading_date"))
    return numbered.withColumns(metrics).drop("day_number")


def hourly_profile(raw_air: DataFrame) -> DataFrame:
    """Return mean PM2.5 and the share of readings safe for exercise, by city and hour of day.

    Readings are deduplicated so that a frozen station's repeated reading does not dominate its hour.
    """
    value = col("value")
    plausible = raw_air.where(is_plausible(value)).where(
        all_not_null("city", "recorded_at")
    )
    measurements = plausible.select(
        "city", "location_id", "recorded_at", "value"
    ).distinct()
    return measurements.groupBy("city", hour("recorded_at").alias("hour_of_day")).agg(
        count("*").alias("measurements"),
        exact_mean(value).alias("avg_pm25"),
        (count_if(value <= SAFE_EXERCISE_PM25) / count("*")).alias("safe_share"),
    )


def approx_pm25_percentiles(raw_air: DataFrame) -> DataFrame:
    """Estimate each city's median and upper percentiles of plausible readings with mergeable sketches."""
    value = col("value")
    estimates = percentile_approx(
        value, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    city_stats = (
        raw_air.where(col("city").isNotNull() & is_plausible(value))
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            F.max(value).alias("max_pm25"),
            estimates.alias("estimates"),
        )
    )
    percentiles = {name: col("estimates")[i] for i, name in enumerate(_PERCENTILES)}
    return city_stats.withColumns(percentiles).drop("estimates")
