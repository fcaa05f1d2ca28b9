"""Next-day forecasting from each city's linear trend, and backtesting of that forecast."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    lag,
    regr_slope,
    stddev_pop,
    unix_date,
    when,
)

from hazeline.config import MIN_FORECAST_DAYS
from hazeline.functions.labels import aqi_category
from hazeline.functions.numeric import clamp_non_negative, rmse, round_to_tenth

# The reported uncertainty is this fraction of the series' standard deviation.
_UNCERTAINTY_SHARE = 0.5


def forecast_next_day(clean: DataFrame, min_days: int = MIN_FORECAST_DAYS) -> DataFrame:
    """Forecast PM2.5 for the day after each city's last daily mean using a least-squares fit.

    The regression uses calendar dates, so missing days leave gaps. A city with fewer than
    ``min_days`` daily means gets a null forecast. All cities are fitted in one aggregation.
    """
    pm25 = col("avg_pm25")
    day = when(pm25.isNotNull(), unix_date("reading_date"))
    next_day = F.max(day) + 1
    trend = _predict_linear(next_day, regr_slope(pm25, day), avg(day), avg(pm25))
    has_min_days = count(pm25) >= min_days
    forecast_cols = {
        "forecast_date": date_from_unix_date(next_day),
        "predicted_pm25": clamp_non_negative(round_to_tenth(trend)),
        "uncertainty": round_to_tenth(stddev_pop(pm25) * _UNCERTAINTY_SHARE),
    }
    forecasts = (
        clean.where(col("city").isNotNull())
        .groupBy("city")
        .agg(
            count(pm25).alias("n_days"),
            *(
                when(has_min_days, expr).alias(name)
                for name, expr in forecast_cols.items()
            ),
        )
    )
    predicted = col("predicted_pm25")
    category = when(predicted.isNotNull(), aqi_category(predicted))
    return forecasts.withColumn("aqi_category", category)


def backtest_trend_forecast(
    usable_days: DataFrame, min_days: int = MIN_FORECAST_DAYS
) -> DataFrame:
    """Compare the trend forecast's RMSE with a naive previous-day baseline for each city.

    An expanding-window regression refits the trend for every day in one pass over the series.
    """
    pm25, day = col("avg_pm25"), col("day")
    by_date = Window.partitionBy("city").orderBy(day)
    history_window = by_date.rowsBetween(Window.unboundedPreceding, -1)
    fit_params = (
        agg.over(history_window) for agg in (regr_slope(pm25, day), avg(day), avg(pm25))
    )
    predictions = usable_days.withColumn("day", unix_date("reading_date")).withColumns(
        {
            "trend": _predict_linear(day, *fit_params),
            "naive": when(lag(day).over(by_date) == day - 1, lag(pm25).over(by_date)),
            "history": count("*").over(history_window),
        }
    )
    test_days = predictions.where(
        (col("history") >= min_days) & col("naive").isNotNull()
    )
    return test_days.groupBy("city").agg(
        count("*").alias("tested_days"),
        rmse(clamp_non_negative(col("trend")), pm25).alias("trend_rmse"),
        rmse(col("naive"), pm25).alias("naive_rmse"),
    )


def _predict_linear(
    day: Column, slope: Column, mean_day: Column, mean_pm25: Column
) -> Column:
    """Evaluate the fit at ``day``, centred on the means to avoid floating-point cancellation."""
    return mean_pm25 + slope * (day - mean_day)
