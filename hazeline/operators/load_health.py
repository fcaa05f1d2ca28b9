"""Ingestion health metrics: polling gaps, freshness, coverage, lag and duplicate rate."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from hazeline.config import FRESHNESS_TARGET, RECENT_SINCE
from hazeline.functions.logic import null_as_false, all_not_null
from hazeline.functions.times import (
    day_of,
    minutes_between,
    seconds_between,
    time_bucket,
)
from hazeline.operators.polls import AIR, WEATHER
from hazeline.operators.totals import CITY_DAY_KEY
from hazeline.sources.scratch import materialize

_LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The rank error of an approximate quantile is at most the row count divided by this value.
_LAG_ACCURACY = 2000
# 2**15 registers give a standard error of about 0.6 percent.
_DISTINCT_PRECISION = 15


def find_poll_gaps(
    raw_air: DataFrame, max_gap: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive polls of a city.

    Such a gap cannot fit inside a time bucket of width ``max_gap``, so only the first and last
    poll of each bucket need sorting, regardless of polling frequency.
    """
    buckets = (
        raw_air.where(col("city").isNotNull())
        .groupBy("city", time_bucket(col("inserted_at"), max_gap).alias("block"))
        .agg(
            F.min("inserted_at").alias("gap_end"),
            F.max("inserted_at").alias("last_poll"),
        )
    )
    previous_poll = F.lag("last_poll").over(Window.partitionBy("city").orderBy("block"))
    start, end = col("gap_start"), col("gap_end")
    gaps = buckets.withColumn("gap_start", previous_poll).where(
        end - start > lit(max_gap)
    )
    return gaps.select(
        "city", start, end, minutes_between(start, end).alias("gap_minutes")
    )


def city_freshness(
    registry: DataFrame,
    raw_air: DataFrame,
    raw_weather: DataFrame,
    max_age: timedelta = FRESHNESS_TARGET,
) -> DataFrame:
    """Compute data freshness per configured city and feed, as of the latest load of either feed."""
    latest_timestamps = materialize(
        _union_feeds(raw_air, raw_weather)
        .groupBy("city", "feed")
        .agg(
            F.max("inserted_at").alias("last_loaded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    as_of = latest_timestamps.agg(F.max("last_loaded_at")).scalar()
    feeds = array(
        when(col("location_id").isNotNull(), AIR),
        when(col("weather_query").isNotNull(), WEATHER),
    )
    configured_feeds = registry.select(
        "city", explode(array_compact(feeds)).alias("feed")
    )
    return (
        configured_feeds.join(latest_timestamps, ["city", "feed"], "left")
        .withColumn("as_of", as_of)
        .withColumn(
            "age_minutes", minutes_between(col("last_recorded_at"), col("as_of"))
        )
        .withColumn(
            "is_stale",
            ~null_as_false(col("age_minutes") <= max_age / timedelta(minutes=1)),
        )
        .drop("as_of")
    )


def daily_coverage(raw_air: DataFrame, since: date = RECENT_SINCE) -> DataFrame:
    """Count the hours and stations with a reading per city and day.

    Dates run from a city's first reading on or after ``since`` to the last load date. Days without
    readings are zero-filled.
    """
    period_end = lit(raw_air.agg(F.max(day_of("inserted_at"))).first()[0]).cast("date")
    day = col("reading_date")
    readings = raw_air.where(all_not_null("city", "value")).withColumn(
        "reading_date", day_of("recorded_at")
    )
    # A bitmask of hours lets one two-stage aggregation count both hours and stations.
    daily = (
        readings.where(day.between(lit(since), period_end))
        .groupBy(*CITY_DAY_KEY, "location_id")
        .agg(bit_or(expr("shiftleft(1, hour(recorded_at))")).alias("hours"))
        .groupBy(*CITY_DAY_KEY)
        .agg(bit_or("hours").alias("hours"), count("location_id").alias("stations"))
    )
    next_day = lead(day).over(Window.partitionBy("city").orderBy(day))
    date_ranges = daily.withColumn("until", coalesce(date_sub(next_day, 1), period_end))
    has_readings = col("listed_date") == day
    return date_ranges.withColumn(
        "listed_date", explode(sequence(day, "until"))
    ).select(
        "city",
        col("listed_date").alias("reading_date"),
        when(has_readings, bit_count("hours")).otherwise(0).alias("hours_covered"),
        when(has_readings, col("stations")).otherwise(0).alias("station_count"),
    )


def approx_load_lag(
    raw_air: DataFrame, raw_weather: DataFrame, max_lag: timedelta = FRESHNESS_TARGET
) -> DataFrame:
    """Estimate ingestion lag percentiles per feed and load date using mergeable sketches."""
    lag = col("lag")
    readings = _union_feeds(raw_air, raw_weather).where(col("recorded_at").isNotNull())
    daily = (
        readings.withColumn(
            "lag", seconds_between(col("recorded_at"), col("inserted_at"))
        )
        .groupBy("feed", day_of("inserted_at").alias("load_date"))
        .agg(
            count("*").alias("readings"),
            count_if(lag > max_lag.total_seconds()).alias("late_readings"),
            percentile_approx(lag, list(_LAG_QUANTILES.values()), _LAG_ACCURACY).alias(
                "lags"
            ),
        )
    )
    quantiles = {name: col("lags")[i] for i, name in enumerate(_LAG_QUANTILES)}
    return daily.withColumns(quantiles).drop("lags")


def approx_distinct_measurements(raw_air: DataFrame) -> DataFrame:
    """Count rows per load date and estimate daily and cumulative distinct measurements.

    The cumulative estimate merges the HyperLogLog sketches, of which there is only one per date.
    """
    key_cols = ["location_id", "recorded_at"]
    key_hash = when(all_not_null(*key_cols), xxhash64(*key_cols))
    daily = raw_air.groupBy(day_of("inserted_at").alias("load_date")).agg(
        count("*").alias("rows_loaded"),
        hll_sketch_agg(key_hash, _DISTINCT_PRECISION).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("load_date"))
    return daily.select(
        "load_date",
        "rows_loaded",
        hll_sketch_estimate("sketch").alias("measurements"),
        hll_sketch_estimate(cumulative_sketch).alias("measurements_to_date"),
    )


def _union_feeds(raw_air: DataFrame, raw_weather: DataFrame) -> DataFrame:
    air, weather = (
        raw_df.select(lit(feed).alias("feed"), "city", "recorded_at", "inserted_at")
        for feed, raw_df in ((AIR, raw_air), (WEATHER, raw_weather))
    )
    return air.unionByName(weather)
