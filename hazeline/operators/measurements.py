"""Deduplicate raw rows into measurements.

Polling returns the same measurement repeatedly until the station reports a new one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from hazeline.functions.labels import aqi_category
from hazeline.functions.logic import all_not_null
from hazeline.functions.numeric import exact_mean, mean_from_total
from hazeline.functions.times import day_of

MEASUREMENT_KEY = ["city", "location_id", "recorded_at"]


def has_measurement_key() -> Column:
    """Check that all measurement key columns are non-null."""
    return all_not_null(*MEASUREMENT_KEY)


def to_measurement_versions(raw_air: DataFrame) -> DataFrame:
    """Convert each raw row with a complete key into a measurement version."""
    return raw_air.where(has_measurement_key()).select(
        *MEASUREMENT_KEY,
        "value",
        col("id").alias("source_id"),
        col("inserted_at").alias("first_inserted_at"),
        col("inserted_at").alias("last_inserted_at"),
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Keep the most recently loaded version of each measurement, even if its value is null.

    The merge is order-independent and idempotent.
    """
    merged = versions.groupBy(*MEASUREMENT_KEY).agg(
        F.max(struct("last_inserted_at", "source_id", "value")).alias("last"),
        F.min("first_inserted_at").alias("first_inserted_at"),
    )
    return merged.select(
        *MEASUREMENT_KEY,
        "last.value",
        "last.source_id",
        "first_inserted_at",
        "last.last_inserted_at",
    )


def extract_dump_measurements(dump_rows: DataFrame) -> DataFrame:
    """Deduplicate dump rows that have a complete measurement key, keeping the last line per key."""
    keyed_rows = dump_rows.where(has_measurement_key())
    return keyed_rows.groupBy(*MEASUREMENT_KEY).agg(
        max_by("value", "line_no").alias("value"),
        max_by("inserted_at", "line_no").alias("inserted_at"),
        F.max("line_no").alias("line_no"),
    )


def find_missing_measurements(measurements: DataFrame, raw_air: DataFrame) -> DataFrame:
    """Return the measurements whose key is absent from ``raw_air``; values are not compared."""
    return measurements.join(
        raw_air.select(*MEASUREMENT_KEY).distinct(), MEASUREMENT_KEY, "left_anti"
    )


def repeat_bias(raw_air: DataFrame) -> DataFrame:
    """Compare daily means with and without deduplication of repeatedly polled measurements."""
    readings = raw_air.where(col("city").isNotNull() & col("recorded_at").isNotNull())
    measurements = readings.groupBy(*MEASUREMENT_KEY).agg(
        count("*").alias("polls"),
        F.sum("value").alias("value_sum"),
        count("value").alias("value_count"),
        max_by("value", "id").alias("value"),
    )
    polled_mean = mean_from_total(F.sum("value_sum"), F.sum("value_count")).cast(
        "double"
    )
    daily = measurements.groupBy(
        "city", day_of("recorded_at").alias("reading_date")
    ).agg(
        F.sum("polls").alias("num_readings"),
        count("*").alias("measurements"),
        polled_mean.alias("polled_avg_pm25"),
        exact_mean(col("value")).alias("distinct_avg_pm25"),
    )
    category_differs = aqi_category(col("polled_avg_pm25")) != aqi_category(
        col("distinct_avg_pm25")
    )
    return daily.withColumn("category_changes", category_differs)
