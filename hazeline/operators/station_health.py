"""Station health metrics derived from raw PM2.5 readings.

Time-series operators run in two stages: within each day, and then across one or two summary rows
per day. No task ever sorts a station's full history.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from hazeline.config import SENSOR_ERROR_PM25
from hazeline.functions.labels import is_plausible
from hazeline.functions.logic import null_as_false, all_not_null
from hazeline.functions.numeric import descending_sort_key, exact_mean
from hazeline.functions.times import day_of
from hazeline.operators.joins import join_summary
from hazeline.operators.medians import exact_median
from hazeline.operators.totals import CITY_DAY_KEY
from hazeline.sources.scratch import materialize

_SORTED_ROWS_PER_TASK = 500_000


def station_failover(raw_air: DataFrame, registry: DataFrame) -> DataFrame:
    """Select the latest plausible reading per city and poll across all of the city's stations.

    Ties go to the configured station, then to the lower station id, then to the later row.
    """
    plausible = raw_air.where(is_plausible(col("value")))
    per_station = (
        plausible.where(all_not_null("city", "location_id", "recorded_at"))
        .groupBy("city", "inserted_at", "location_id")
        .agg(F.max(struct("recorded_at", "id", "value")).alias("latest"))
    )
    priority = struct(
        "latest.recorded_at",
        "is_current",
        descending_sort_key(col("location_id")),
        "location_id",
        "latest.value",
    )
    polls = _mark_current(per_station, registry).groupBy("city", "inserted_at")
    return polls.agg(
        F.max(priority).alias("winner"), count("*").alias("stations")
    ).select(
        "city",
        "inserted_at",
        "winner.location_id",
        "winner.value",
        "winner.recorded_at",
        col("stations").alias("usable_stations"),
        (~col("winner.is_current")).alias("failed_over"),
    )


def station_scorecard(raw_air: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize the load history and data quality of each city's stations."""
    value = col("value")
    stations = raw_air.where(all_not_null("city", "location_id")).groupBy(
        "city", "location_id"
    )
    metrics = stations.agg(
        F.min("inserted_at").alias("first_loaded_at"),
        F.max("inserted_at").alias("last_loaded_at"),
        count("*").alias("rows_loaded"),
        count_distinct("recorded_at").alias("measurements"),
        F.max("recorded_at").alias("last_recorded_at"),
        count_if(value.isNull()).alias("null_values"),
        count_if(value < 0).alias("negative_values"),
        count_if(value > SENSOR_ERROR_PM25).alias("faulty_values"),
    )
    return _mark_current(metrics, registry)


def find_frozen_stations(
    raw_air: DataFrame, min_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find periods of at least ``min_duration`` in which a station responded with no newer reading.

    ``frozen_at`` is the running maximum of ``recorded_at``, so a late row never moves it back.
    """
    readings = raw_air.where(all_not_null("location_id", "recorded_at"))
    day = day_of("inserted_at").alias("day")
    station_window = Window.partitionBy("location_id")
    days = readings.groupBy("location_id", day).agg(
        F.max("recorded_at").alias("newest_today")
    )
    days = days.withColumns(
        {
            "newest_before": F.max("newest_today").over(
                station_window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
            ),
            "newest_ever": F.max("newest_today").over(station_window),
        }
    )

    daily_running_max = F.max("newest").over(
        Window.partitionBy("location_id", "day").orderBy("inserted_at")
    )
    polls = (
        readings.groupBy("location_id", "inserted_at")
        .agg(F.max("recorded_at").alias("newest"), day)
        .join(days, ["location_id", "day"])
        .withColumn("frozen_at", greatest(daily_running_max, "newest_before"))
    )
    frozen_at = col("frozen_at")
    if min_duration >= timedelta(days=1):
        # Most periods start and end within one day and cannot qualify, so drop them before the shuffle.
        polls = polls.where(frozen_at.isin(col("newest_before"), col("newest_today")))
    periods = polls.groupBy("location_id", frozen_at).agg(
        F.min("inserted_at").alias("first_poll_at"),
        F.max("inserted_at").alias("last_poll_at"),
        count("*").alias("polls"),
        bool_or(frozen_at == col("newest_ever")).alias("is_ongoing"),
    )
    return periods.where(
        col("last_poll_at") - col("first_poll_at") >= lit(min_duration)
    )


def find_stuck_value_runs(raw_air: DataFrame, min_length: int = 6) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive measurements with the same value.

    Most runs are a single measurement, so grouping by run would hold nearly every row in a hash
    table. Runs are detected on sorted rows instead, with a partition count scaled to the row count.
    """
    parallelism = raw_air.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(raw_air.count() / _SORTED_ROWS_PER_TASK)
    )
    segments = _find_daily_runs(raw_air, num_partitions)
    at_day_boundary = col("opens_day") | col("closes_day")
    segments = segments.where(at_day_boundary | (col("measurements") >= min_length))

    # Only segments at a day boundary can be merged; the others stay partitioned by day.
    partition_keys = ["location_id", "lane"]
    segments = segments.withColumn(
        "lane", when(~at_day_boundary, col("day"))
    ).repartition(num_partitions, *partition_keys)
    window = Window.partitionBy(*partition_keys).orderBy("started_at")
    value = col("value")
    runs = _merge_segments(
        segments,
        window,
        continues=col("opens_day") & (value == lag(value).over(window)),
        goes_on=col("closes_day") & (value == lead(value).over(window)),
    )
    stuck_runs = runs.where(value.isNotNull() & (col("measurements") >= min_length))
    return stuck_runs.select(
        "location_id", "started_at", "ended_at", "value", "measurements"
    )


def station_peer_deviation(raw_air: DataFrame, min_stations: int = 3) -> DataFrame:
    """Compare each station's daily mean with the median of its city's stations to detect drift."""
    station_days = materialize(
        raw_air.where(all_not_null("city", "location_id", "value", "recorded_at"))
        .groupBy("city", day_of("recorded_at").alias("reading_date"), "location_id")
        .agg(exact_mean(col("value")).alias("station_pm25"))
    )
    city_medians = (
        exact_median(station_days, CITY_DAY_KEY, "station_pm25")
        .where(col("size") >= min_stations)
        .withColumnsRenamed({"size": "station_count", "median": "city_median_pm25"})
    )
    median = col("city_median_pm25")
    ratio = when(median > 0, try_divide("station_pm25", median))
    return join_summary(station_days, city_medians, CITY_DAY_KEY).withColumn(
        "ratio", ratio
    )


def _mark_current(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``is_current``: whether the row's station is the one configured for its city."""
    configured = registry.select("city", "location_id", lit(True).alias("is_current"))
    return rows.join(configured, ["city", "location_id"], "left").fillna(
        {"is_current": False}
    )


def _find_daily_runs(raw_air: DataFrame, num_partitions: int) -> DataFrame:
    """Find runs of equal values, split at midnight. Each null value forms its own run."""
    partition_keys = ["location_id", "day"]
    time = col("started_at")
    value = col("value")
    readings = raw_air.where(all_not_null("location_id", "recorded_at")).select(
        "location_id",
        day_of("recorded_at").alias("day"),
        col("recorded_at").alias("started_at"),
        "id",
        when(all_not_null("id"), value).alias("value"),
    )
    revision_window = Window.partitionBy(*partition_keys).orderBy(time, "id")
    day_window = Window.partitionBy(*partition_keys).orderBy(time)
    measurements = (
        readings.repartition(num_partitions, *partition_keys)
        .withColumn(
            "is_revised", null_as_false(time == lead(time).over(revision_window))
        )
        .where(~col("is_revised"))
        .select(*partition_keys, time, value, lit(1).alias("measurements"))
    )
    return _merge_segments(
        measurements,
        day_window,
        continues=value == lag(value).over(day_window),
        goes_on=value == lead(value).over(day_window),
        opens_day=lag(time).over(day_window).isNull(),
        closes_day=lead(time).over(day_window).isNull(),
        ended_at=time,
    )


def _merge_segments(
    segments: DataFrame,
    window: WindowSpec,
    continues: Column,
    goes_on: Column,
    **columns: Column,
) -> DataFrame:
    """Merge each run of consecutive segments into one row, built from its first and last segment.

    ``continues`` links a segment to the previous one and ``goes_on`` links it to the next; the two
    must agree for adjacent segments. Extra ``columns`` are computed per segment in the same pass.
    """
    is_first = col("is_first")
    is_last = col("is_last")
    size = col("measurements")
    running_total = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    helper_columns = {
        "is_first": ~null_as_false(continues),
        "is_last": ~null_as_false(goes_on),
        "so_far": running_total,
    }
    boundaries = segments.withColumns(helper_columns | columns).where(
        is_first | is_last
    )

    def get_first_value(column: Column) -> Column:
        return when(is_first, column).otherwise(lag(column).over(window))

    merged_columns = {
        "started_at": get_first_value(col("started_at")),
        "opens_day": get_first_value(col("opens_day")),
        "measurements": col("so_far") - get_first_value(col("so_far") - size),
    }
    return boundaries.withColumns(merged_columns).where(is_last).drop(*helper_columns)
