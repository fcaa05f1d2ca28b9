"""A linear trend forecast that is robust to outliers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    sort_array,
    struct,
    unix_date,
)

from hazeline.config import MIN_FORECAST_DAYS
from hazeline.functions.numeric import clamp_non_negative

HUBER_DELTA = 10.0
MAX_ITERATIONS = 1_000_000


def robust_trend_forecast(
    daily_means: DataFrame,
    delta: float = HUBER_DELTA,
    min_days: int = MIN_FORECAST_DAYS,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a linear trend per city with the Huber loss and forecast the day after its last reading.

    The loss is quadratic for residuals up to ``delta`` and linear beyond. The predictor is calendar
    days since the city's first reading. A series has one point per date, so it fits in one row.
    The job fails if a fit has not converged after ``max_steps`` iterations.
    """
    point = struct(
        unix_date("reading_date").alias("day"), col("avg_pm25").alias("level")
    )
    series = daily_means.groupBy("city").agg(
        count("*").alias("n_days"),
        F.min("reading_date").alias("first_date"),
        date_add(F.max("reading_date"), 1).alias("forecast_date"),
        sort_array(collect_list(point)).alias("points"),
    )
    line = _fit_huber_line(col("points.day"), col("points.level"), delta, max_steps)
    fitted = series.where(col("n_days") >= max(min_days, 2)).withColumn("line", line)
    days_since_start = datediff("forecast_date", "first_date")
    predicted = clamp_non_negative(
        col("line.intercept") + col("line.slope") * days_since_start
    )
    return fitted.select(
        "city", "n_days", "forecast_date", "line.*", predicted.alias("predicted_pm25")
    )


def _fit_huber_line(
    days: Column, levels: Column, delta: float, max_steps: int, tolerance: float = 1e-7
) -> Column:
    """Fit lines by iteratively reweighted least squares, vectorised over an Arrow batch of series.

    A series has converged and is skipped once no fitted value changes by more than ``tolerance``.
    """

    @arrow_udf("intercept double, slope double")
    def fit_batch(day_lists: pa.Array, level_lists: pa.Array) -> pa.Array:
        sizes = day_lists.value_lengths().to_numpy()
        series_ids = np.repeat(np.arange(len(sizes)), sizes)
        x, y = day_lists.flatten().to_numpy(), level_lists.flatten().to_numpy()
        x = (x - x[np.cumsum(sizes) - sizes][series_ids]).astype(float)
        intercept = np.zeros(len(sizes))
        slope = np.zeros(len(sizes))
        fitted = y
        for _ in range(max_steps):
            if not len(series_ids):
                break
            offsets = np.flatnonzero(np.diff(series_ids, prepend=-1))
            weight = delta / np.maximum(np.abs(y - fitted), delta)
            total_weight, *sums = (
                np.add.reduceat(weight * t, offsets) for t in (1, x, y, x * x, x * y)
            )
            mean_x, mean_y, mean_xx, mean_xy = (
                weighted_sum / total_weight for weighted_sum in sums
            )
            active_ids = series_ids[offsets]
            slope[active_ids] = (mean_xy - mean_x * mean_y) / (
                mean_xx - mean_x * mean_x
            )
            intercept[active_ids] = mean_y - slope[active_ids] * mean_x
            previous = fitted
            fitted = intercept[series_ids] + slope[series_ids] * x
            is_active = np.isin(
                series_ids, series_ids[np.abs(fitted - previous) > tolerance]
            )
            series_ids, x, y, fitted = (
                series_ids[is_active],
                x[is_active],
                y[is_active],
                fitted[is_active],
            )
        if len(series_ids):
            raise ArithmeticError(
                f"a trend line has not settled within {max_steps} steps"
            )
        return pa.StructArray.from_arrays([intercept, slope], ["intercept", "slope"])

    return fit_batch(days, levels)
