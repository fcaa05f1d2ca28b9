"""Data quality checks that report violations without dropping or modifying rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collate,
    count,
    count_if,
    explode,
    regexp_replace,
    when,
)

from hazeline.config import VALID_WEATHER_RANGES, SENSOR_ERROR_PM25
from hazeline.functions.logic import any_of, all_not_null

REQUIRED_COLUMNS = ("city", "pm25_value", "recorded_at")


def check_not_null(staged: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null. Empty strings pass."""
    return staged.where(col(column).isNull())


def find_missing_values(staged: DataFrame) -> DataFrame:
    """Find nulls in all required columns in one pass, returning each row once per ``null_column``."""
    checks = {column: col(column).isNull() for column in REQUIRED_COLUMNS}
    return _find_violations(staged, checks).withColumnRenamed(
        "check_name", "null_column"
    )


def check_non_negative(staged: DataFrame) -> DataFrame:
    """Return rows with a negative PM2.5 value. Zero and null pass."""
    return staged.where(_is_negative())


def check_flag_consistency(
    trends: DataFrame, threshold: int = SENSOR_ERROR_PM25
) -> DataFrame:
    """Return unflagged city-days above the error threshold. False-positive flags pass."""
    return trends.where(_is_missing_flag(threshold))


def quality_violations(raw_air: DataFrame) -> DataFrame:
    """Return one row per raw reading and failed row-level check, with its id for tracing."""
    return _find_violations(
        raw_air.withColumnRenamed("value", "pm25_value"), _row_checks()
    )


def quality_report(
    staged: DataFrame,
    trends: DataFrame,
    previous_failures: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the failure count and outcome of each of the five checks, even for empty input.

    Staged rows are immutable once loaded, so an incremental run can pass only the new rows along
    with the ``previous_failures`` counts for the rest. Trends are always checked in full.
    """
    row_failures = _count_failures(staged, _row_checks(), previous_failures or {})
    trend_failures = _count_failures(
        trends, {"flag_consistency": _is_missing_flag(SENSOR_ERROR_PM25)}, {}
    )
    return row_failures.unionByName(trend_failures).withColumn(
        "passed", col("failures") == 0
    )


def weather_violations(raw_weather: DataFrame) -> DataFrame:
    """Return one row per raw weather row and failed check. Daily means still include these rows."""
    checks = {
        f"not_null_{name}": col(name).isNull() for name in ("city", "recorded_at")
    }
    for measure, bounds in VALID_WEATHER_RANGES.items():
        checks[f"possible_{measure}"] = ~col(measure).between(*bounds)
    return _find_violations(raw_weather, checks)


def find_unregistered_cities(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Find raw city names missing from the registry and suggest a ``likely_city`` for each.

    Cities are compared as exact strings, so a spelling variant silently starts a separate series.
    A match is suggested if exactly one registered city differs from the name only in case,
    accents, Unicode normalization form or whitespace.
    """
    by_city = raw.where(all_not_null("city")).groupBy("city")
    city_stats = by_city.agg(
        count("*").alias("rows_loaded"),
        F.min("inserted_at").alias("first_loaded_at"),
        F.max("inserted_at").alias("last_loaded_at"),
    )
    join_key = collate(regexp_replace("city", r"(?U)\s", ""), "UNICODE_CI_AI").alias(
        "loosely"
    )
    unique_match = when(count("*") == 1, F.min("city")).alias("likely_city")
    unregistered = city_stats.join(registry, "city", "left_anti").select("*", join_key)
    return unregistered.join(
        registry.groupBy(join_key).agg(unique_match), "loosely", "left"
    ).drop("loosely")


def _find_violations(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    failed_checks = array_compact(
        array(*(when(is_invalid, name) for name, is_invalid in checks.items()))
    )
    return df.where(any_of(checks.values())).select(
        explode(failed_checks).alias("check_name"), "*"
    )


def _row_checks() -> dict[str, Column]:
    not_null_checks = {
        f"not_null_{column}": col(column).isNull() for column in REQUIRED_COLUMNS
    }
    return {**not_null_checks, "no_negative_pm25": _is_negative()}


def _is_negative() -> Column:
    return col("pm25_value") < 0


def _is_missing_flag(threshold: int) -> Column:
    return (col("max_pm25") > threshold) & ~col("likely_sensor_error")


def _count_failures(
    df: DataFrame, checks: dict[str, Column], previous_failures: Mapping[str, int]
) -> DataFrame:
    """Count the failures of all checks in a single pass."""
    counts = (
        count_if(is_invalid) + previous_failures.get(name, 0)
        for name, is_invalid in checks.items()
    )
    return (
        df.agg(*counts)
        .toDF(*checks)
        .unpivot([], list(checks), "check_name", "failures")
    )
