"""Sums and counts per city-day, the only aggregation that has to scan every raw row.

Totals are mergeable partial aggregates, and a single row can be expressed as one. Full builds,
incremental loads and streams therefore all use ``merge_totals``. Spark aggregates map-side before
the shuffle, so even a skewed city with a third of all rows shuffles one row per task and day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StructField

from hazeline.functions.numeric import SUM_TYPE, mean_from_total
from hazeline.functions.times import day_of

CITY_DAY_KEY = ["city", "reading_date"]

# Raw weather column -> daily mean column.
WEATHER_MEANS = {
    "temperature": "avg_temp",
    "humidity": "avg_humidity",
    "wind_speed": "avg_wind_speed",
}


def to_air_totals(staged: DataFrame) -> DataFrame:
    """Convert each staged PM2.5 row to a partial aggregate."""
    return staged.select(
        "city",
        day_of("recorded_at").alias("reading_date"),
        *_sum_and_count("pm25_value", "pm25"),
        col("pm25_value").alias("max_pm25"),
        lit(1).cast("long").alias("num_readings"),
    )


def weather_terms(raw_weather: DataFrame) -> DataFrame:
    """Convert each raw weather row to a partial aggregate."""
    return raw_weather.select(
        "city",
        day_of("recorded_at").alias("reading_date"),
        *(
            expr
            for measure in WEATHER_MEANS
            for expr in _sum_and_count(measure, measure)
        ),
        lit(1).cast("long").alias("weather_readings"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge totals into one row per city-day; null cities and dates form their own groups.

    Columns named ``min_*`` and ``max_*`` are aggregated with min and max; all others are summed.
    """
    measures = [field for field in totals.schema if field.name not in CITY_DAY_KEY]
    return totals.groupBy(*CITY_DAY_KEY).agg(
        *(_merge_expr(field).alias(field.name) for field in measures)
    )


def mean_of(measure: str) -> Column:
    """Compute the decimal mean of ``pm25`` or a weather measure from its sum and count columns."""
    return mean_from_total(col(f"{measure}_sum"), col(f"{measure}_count"))


def finalize_air_totals(totals: DataFrame) -> DataFrame:
    """Return the PM2.5 mean, maximum and row count for city-days with air readings."""
    return _filter_nonempty_totals(totals, "num_readings").select(
        *CITY_DAY_KEY,
        mean_of("pm25").cast("double").alias("avg_pm25"),
        "max_pm25",
        "num_readings",
    )


def finalize_weather_totals(totals: DataFrame) -> DataFrame:
    """Return the means for city-days with weather readings, rounded to two decimals (HALF_UP)."""
    means = (
        F.round(mean_of(measure), 2).cast(DecimalType(18, 2)).alias(name)
        for measure, name in WEATHER_MEANS.items()
    )
    return _filter_nonempty_totals(totals, "weather_readings").select(
        *CITY_DAY_KEY, *means
    )


def _filter_nonempty_totals(totals: DataFrame, count_col: str) -> DataFrame:
    """If the totals combine both feeds, drop the days on which only the other feed reported."""
    has_both_feeds = {"num_readings", "weather_readings"} <= set(totals.columns)
    return totals.where(col(count_col) > 0) if has_both_feeds else totals


def _sum_and_count(column: str, measure: str) -> tuple[Column, Column]:
    value = col(column)
    return value.alias(f"{measure}_sum"), value.isNotNull().cast("long").alias(
        f"{measure}_count"
    )


def _merge_expr(field: StructField) -> Column:
    if field.name.startswith("min_"):
        return F.min(field.name)
    if field.name.startswith("max_"):
        return F.max(field.name)
    total = F.sum(field.name)
    return total.cast(SUM_TYPE) if isinstance(field.dataType, DecimalType) else total
