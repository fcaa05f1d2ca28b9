"""AQI categories, health advice and plausibility checks for PM2.5 values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from hazeline import config

_EXERCISE_BANDS = (
    (config.SAFE_EXERCISE_PM25, "Yes"),
    (config.CAUTIOUS_EXERCISE_PM25, "With caution"),
    (None, "No"),
)


def _band_label(value: Column, bands: Sequence[tuple[int | None, str]]) -> Column:
    """Return the label of the first band with ``value <= bound``. Null maps to the last band."""
    *bounded, (_, default) = bands
    return coalesce(
        *(when(value <= bound, label) for bound, label in bounded), lit(default)
    )


def aqi_category(pm25: Column) -> Column:
    """Return the AQI category. Null maps to the most severe category."""
    return _band_label(
        pm25, [(band.upper_bound, band.category) for band in config.AQI_BANDS]
    )


def aqi_color(pm25: Column) -> Column:
    """Return the display colour for the AQI category."""
    return _band_label(
        pm25, [(band.upper_bound, band.color) for band in config.AQI_BANDS]
    )


def aqi_advice(pm25: Column) -> Column:
    """Return the health advice for the AQI category."""
    return _band_label(
        pm25, [(band.upper_bound, band.advice) for band in config.AQI_BANDS]
    )


def safe_to_exercise(pm25: Column) -> Column:
    """Return a label indicating whether outdoor exercise is advisable."""
    return _band_label(pm25, _EXERCISE_BANDS)


def is_plausible(pm25: Column) -> Column:
    """Check whether the value is within the valid sensor range."""
    return pm25.between(0, config.SENSOR_ERROR_PM25)
