"""Score station-days for sensor faults that the fixed error threshold does not catch.

All levels are on a log scale, because pollution and miscalibration are both multiplicative. The
expected level of a station-day is the sum of three components:

1. **History**: the station's median level.
2. **Weather**: the effect of that day's and the previous day's weather, fitted over all stations.
3. **Peers**: how far the city's other stations deviated from their own expected level that day.

The residual is decomposed into a trend (its rolling median) and a remainder. A large remainder
means the day *reads high* or *low*. A trend shift within the last quarter is *drift*, since peers
account for seasonality. Without peers, the shift must occur within three weeks, faster than
seasonal change. Both are scaled by the station's typical spread. Values that repeat far more often
than usual for the station, and impossible values, are scored as well.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    max_by,
    median,
    min_by,
    percentile_approx,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from hazeline.config import SENSOR_ERROR_PM25
from hazeline.functions.labels import is_plausible
from hazeline.functions.logic import all_not_null
from hazeline.functions.numeric import clamp_non_negative, clamp
from hazeline.functions.times import day_of
from hazeline.learning.examples import WEATHER_FEATURES, daily_weather_features
from hazeline.operators.joins import join_summary
from hazeline.operators.measurements import MEASUREMENT_KEY
from hazeline.operators.totals import CITY_DAY_KEY
from hazeline.sources.scratch import materialize

# Scores are robust z-scores; this is the conventional outlier cutoff.
FAULT_SCORE_THRESHOLD = 3.5

_STATION_KEY = ["city", "location_id"]
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on sigma, so that a few low-variance days do not inflate a station's scores.
_MIN_SIGMA = 0.1
_MIN_HISTORY_DAYS = 7
# The rolling median window extends this many days on either side.
_SMOOTHING_DAYS = 7
# Drift is measured against the station's level this many days earlier.
_BASELINE_DAYS_WITH_PEERS = 90
_BASELINE_DAYS_ALONE = 21
# Deviations are clipped to this magnitude to limit the influence of outliers on the weather fit.
_MAX_DEVIATION = 1.5
# Bounds on the estimated probability that a healthy sensor repeats its previous value.
_REPEAT_PROBABILITY_RANGE = (0.05, 0.95)
# A day is suspect once this fraction of its measurements is invalid.
_SUSPECT_INVALID_SHARE = 0.25


def score_sensor_faults(raw_air: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Return one row per city, station and day, with a ``fault_score`` and the ``likely_fault``.

    ``likely_fault`` is ``reads_high``, ``reads_low``, ``drift``, ``stuck`` or ``impossible_values``
    when ``is_suspect`` is true, and null otherwise. All but the last are assessed on plausible
    values only; ``over_threshold`` flags the days that the fixed threshold catches.
    """
    station_days = _aggregate_station_days(raw_air).withColumn(
        "usual", median("level").over(_station_window())
    )
    deviations = station_days.withColumn("departure", col("level") - col("usual"))
    with_effects = _with_peer_effect(_with_weather_effect(deviations, raw_weather))
    expected = col("usual") + col("weather_effect") + col("peer_effect")
    residuals = with_effects.withColumn("residual", col("level") - expected)
    scored = _with_level_scores(residuals).withColumn("stuck_score", _stuck_score())

    fault_scores = {
        "reads_high": col("level_score"),
        "reads_low": -col("level_score"),
        "drift": F.abs("drift_score"),
        "stuck": col("stuck_score"),
        "impossible_values": col("invalid_share")
        / _SUSPECT_INVALID_SHARE
        * FAULT_SCORE_THRESHOLD,
    }
    max_score = col("fault_score")
    likely_fault = coalesce(
        *(when(score == max_score, name) for name, score in fault_scores.items())
    )
    return scored.withColumn("fault_score", greatest(*fault_scores.values())).select(
        *_STATION_KEY,
        "reading_date",
        "measurements",
        "peers",
        "station_pm25",
        expm1(expected + col("baseline")).alias("expected_pm25"),
        "level_score",
        "drift_score",
        "stuck_score",
        "invalid_share",
        "fault_score",
        (max_score >= FAULT_SCORE_THRESHOLD).alias("is_suspect"),
        when(max_score >= FAULT_SCORE_THRESHOLD, likely_fault).alias("likely_fault"),
        "over_threshold",
    )


def _aggregate_station_days(raw_air: DataFrame) -> DataFrame:
    """Aggregate by station-day, deduplicating so repeated polls do not look like a stuck sensor."""
    value = col("value")
    station_day_key = [*_STATION_KEY, "reading_date"]
    previous_value = lag(value).over(
        Window.partitionBy(*station_day_key).orderBy("recorded_at")
    )
    measurements = (
        raw_air.where(all_not_null(*MEASUREMENT_KEY, "value"))
        .groupBy(*MEASUREMENT_KEY)
        .agg(max_by(value, "id").cast("double").alias("value"))
        .withColumn("reading_date", day_of("recorded_at"))
        .withColumn("is_repeat", when(is_plausible(value), value == previous_value))
    )
    plausible_value = when(is_plausible(value), value)
    return measurements.groupBy(*station_day_key).agg(
        F.count("*").alias("measurements"),
        avg(plausible_value).alias("station_pm25"),
        log1p(avg(plausible_value)).alias("level"),
        F.count("is_repeat").alias("steps"),
        count_if("is_repeat").alias("repeats"),
        (1 - F.count(plausible_value) / F.count("*")).alias("invalid_share"),
        (F.max(value) > SENSOR_ERROR_PM25).alias("over_threshold"),
    )


def _with_weather_effect(station_days: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Add the part of each ``departure`` explained by weather anomalies; 0 without weather data."""
    joined = materialize(
        station_days.join(_weather_anomalies(raw_weather), CITY_DAY_KEY, "left")
    )
    training = joined.where(all_not_null("departure", "anomalies")).select(
        array_to_vector(col("anomalies")).alias("features"),
        clamp(col("departure"), -_MAX_DEVIATION, _MAX_DEVIATION).alias("label"),
    )
    effect = lit(0.0)
    if not training.isEmpty():
        model = LinearRegression(regParam=1e-3, solver="normal").fit(training)
        effect = sum(
            col("anomalies")[i] * float(w) for i, w in enumerate(model.coefficients)
        )
    return joined.withColumn("weather_effect", coalesce(effect, lit(0.0))).drop(
        "anomalies"
    )


def _weather_anomalies(raw_weather: DataFrame) -> DataFrame:
    """Compute the deviation of same-day and previous-day weather features from the city mean."""
    city_window = Window.partitionBy("city")
    previous_day_window = city_window.orderBy(unix_date("reading_date")).rangeBetween(
        -1, -1
    )
    anomalies = [
        coalesce(value - avg(feature).over(city_window), lit(0.0))
        for feature in WEATHER_FEATURES
        for value in (col(feature), F.max(feature).over(previous_day_window))
    ]
    return daily_weather_features(raw_weather).select(
        *CITY_DAY_KEY, array(*anomalies).alias("anomalies")
    )


def _with_peer_effect(station_days: DataFrame) -> DataFrame:
    """Add the residual shared by a city's stations after history and weather; 0 without ``peers``.

    With three or more stations, this is their median residual. With two, it is the residual closer
    to zero (0 if the signs differ), so that a faulty station does not get the healthy one flagged.
    """
    residual = col("departure") - col("weather_effect")
    station_count = F.count(residual)
    pair_effect = greatest(F.min(residual), least(F.max(residual), lit(0.0)))
    peer_effect = when(station_count > 2, percentile_approx(residual, 0.5, 1000))
    city_days = station_days.groupBy(*CITY_DAY_KEY).agg(
        station_count.alias("stations"),
        peer_effect.when(station_count == 2, pair_effect)
        .otherwise(0.0)
        .alias("peer_effect"),
    )
    peer_count = col("stations") - col("departure").isNotNull().cast("long")
    return join_summary(station_days, city_days, CITY_DAY_KEY).withColumn(
        "peers", peer_count
    )


def _with_level_scores(station_days: DataFrame) -> DataFrame:
    """Add ``level_score`` and ``drift_score`` as robust z-scores.

    Days with and without peers are scaled separately, since peers explain much of the variance.
    """
    date_window = _station_window().orderBy(unix_date("reading_date"))
    smoothing_window = date_window.rangeBetween(-_SMOOTHING_DAYS, _SMOOTHING_DAYS)
    has_enough_history = F.count("residual").over(smoothing_window) >= _MIN_HISTORY_DAYS
    rolling_median = percentile_approx("residual", 0.5).over(smoothing_window)
    smoothed = station_days.withColumn("slow", when(has_enough_history, rolling_median))

    trend = col("slow")
    remainder = col("residual") - col("slow")
    has_peers = col("peers") > 0

    def get_baseline(is_comparable: Column, lookback_days: int) -> Column:
        eligible_date = when(is_comparable & trend.isNotNull(), col("reading_date"))
        return min_by(trend, eligible_date).over(
            date_window.rangeBetween(-lookback_days, 0)
        )

    baseline = when(has_peers, get_baseline(has_peers, _BASELINE_DAYS_WITH_PEERS))
    baseline = baseline.otherwise(get_baseline(~has_peers, _BASELINE_DAYS_ALONE))
    mad = median(F.abs(remainder)).over(Window.partitionBy(*_STATION_KEY, has_peers))
    sigma = greatest(_MAD_TO_SIGMA * mad, lit(_MIN_SIGMA))
    return smoothed.withColumn("baseline", baseline).withColumns(
        {
            "level_score": remainder / sigma,
            "drift_score": (trend - col("baseline")) / sigma,
        }
    )


def _stuck_score() -> Column:
    """Score a day's excess repeats as the square root of their binomial deviance.

    The station's expected repeat rate comes from days on which at most half the values repeat.
    """
    steps, repeats = col("steps"), col("repeats")
    is_low_repeat_day = 2 * repeats <= steps
    baseline_totals = (
        F.sum(when(is_low_repeat_day, count)).over(_station_window())
        for count in (repeats, steps)
    )
    repeat_prob = clamp(
        coalesce(try_divide(*baseline_totals), lit(0.0)), *_REPEAT_PROBABILITY_RANGE
    )
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (steps * prob))).otherwise(0.0)
        for observed, prob in (
            (repeats, repeat_prob),
            (steps - repeats, 1 - repeat_prob),
        )
    )
    return when(
        repeats > steps * repeat_prob,
        sqrt(clamp_non_negative(2 * log_likelihood_ratio)),
    ).otherwise(0.0)


def _station_window() -> WindowSpec:
    """Return a window partitioned by station; partition size is bounded at one row per day."""
    return Window.partitionBy(*_STATION_KEY)
