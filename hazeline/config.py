"""Shared thresholds, labels and dates. Concentrations are in µg/m³."""

from datetime import date, datetime, timedelta
from typing import NamedTuple


class AqiBand(NamedTuple):
    """An air-quality category with an inclusive ``upper_bound``."""

    upper_bound: int | None
    category: str
    color: str
    advice: str


# PM2.5 categories with their display colour and health advice, in order of increasing severity.
AQI_BANDS = (
    AqiBand(30, "Good", "#16a34a", "Safe for all outdoor activities."),
    AqiBand(60, "Satisfactory", "#65a30d", "Sensitive groups should limit exertion."),
    AqiBand(90, "Moderate", "#d97706", "Children and elderly avoid outdoor exertion."),
    AqiBand(120, "Poor", "#ea580c", "Wear a mask if going outside."),
    AqiBand(250, "Very Poor", "#dc2626", "Avoid going outside."),
    AqiBand(None, "Severe", "#7c3aed", "Health emergency. Stay indoors."),
)

# PM2.5 thresholds.
GUIDELINE_PM25 = 15
SAFE_EXERCISE_PM25 = 60
CAUTIOUS_EXERCISE_PM25 = 90
ALERT_PM25 = 120
SENSOR_ERROR_PM25 = 500

# Thresholds and labels for the weather and pollution patterns.
HUMID_PERCENT = 70
HIGH_POLLUTION_PM25 = 50
WINDY_M_PER_S = 5
LOW_POLLUTION_PM25 = 40
HUMID_PATTERN = "High humidity + High pollution"
WINDY_PATTERN = "High wind + Low pollution"
NORMAL_PATTERN = "Normal conditions"

# Physically plausible ranges for weather observations, in °C, percent and m/s.
VALID_WEATHER_RANGES = {
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 115),
}

# Dashboard settings.
RECENT_SINCE = date(2026, 6, 1)
CHART_HEADROOM = 1.15
MIN_FORECAST_DAYS = 4

# Pollutant names and units as reported by the providers.
PM25 = "pm25"
PM25_PARAMETER_ID = 2
PARTICLES = (PM25, "pm10")
GASES = ("no2", "o3", "so2", "co")
TRACKED_POLLUTANTS = (PM25, "pm10", "no2", "o3")
MASS_UNIT = "µg/m³"
GAS_UNIT = "ppb"

# Station search.
SEARCH_RADIUS_M = 25_000
STATIONS_PER_CITY = 20
SAME_SITE_M = 100
CATALOG_AS_OF = datetime(2026, 7, 14)
ACTIVE_WITHIN = timedelta(days=7)

# Timestamps are stored as wall-clock times at this offset, unless the column name ends in ``_utc``.
LOCAL_UTC_OFFSET = timedelta(hours=5, minutes=30)
FRESHNESS_TARGET = timedelta(minutes=90)
OUTAGE_AFTER = timedelta(hours=8)

# Train/test split: models are trained on earlier days and evaluated from this date onward.
HOLDOUT_FROM = date(2026, 7, 1)

# When history is loaded incrementally, rows inserted before this time form the initial load.
INITIAL_LOAD_UNTIL = datetime(2026, 7, 10)
