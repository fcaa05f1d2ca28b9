"""Compare approximate aggregates with exact pandas results on edge-case and sample data."""

import numpy as np
import pytest

from hazeline.operators import load_health, reports
from hazeline.sources.tables import load_raw_tables


@pytest.fixture(params=["awkward", "sample"])
def raw(request, spark, data_root, awkward_dir):
    data_dir = awkward_dir if request.param == "awkward" else data_root / "sf0.01"
    return list(load_raw_tables(spark, str(data_dir)).values())


def to_pandas(df):
    return df.toArrow().to_pandas(integer_object_nulls=True)


def assert_quantiles(values, estimates: dict, tolerance: float) -> None:
    values = np.array(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert np.mean(values < estimate) <= quantile + tolerance
        assert np.mean(values <= estimate) >= quantile - tolerance


def test_pm25_percentiles(raw):
    readings_pdf = to_pandas(raw[0]).dropna(subset=["city", "value"])
    values_by_city = dict(
        list(readings_pdf[readings_pdf.value.between(0, 500)].groupby("city").value)
    )
    estimates = reports.approx_pm25_percentiles(raw[0].repartition(5)).collect()
    assert sorted(row.city for row in estimates) == sorted(values_by_city)
    for row in estimates:
        values = values_by_city[row.city]
        assert (row.readings, row.max_pm25) == (len(values), values.max())
        assert_quantiles(
            values, {0.5: row.p50, 0.9: row.p90, 0.98: row.p98}, tolerance=0.005
        )


def test_load_lag(raw):
    lags = {}
    for feed, raw_df in zip(("air", "weather"), raw, strict=True):
        readings_pdf = to_pandas(raw_df).dropna(subset=["recorded_at"])
        lag_seconds = (
            readings_pdf.inserted_at - readings_pdf.recorded_at
        ) // np.timedelta64(1, "s")
        lags |= {
            (feed, day): group
            for day, group in lag_seconds.groupby(readings_pdf.inserted_at.dt.date)
        }
    estimates = load_health.approx_load_lag(*raw).collect()
    assert sorted((row.feed, row.load_date) for row in estimates) == sorted(lags)
    for row in estimates:
        values = lags[row.feed, row.load_date]
        assert (row.readings, row.late_readings) == (len(values), (values > 5400).sum())
        quantiles = {0.5: row.p50_seconds, 0.95: row.p95_seconds, 0.99: row.p99_seconds}
        assert_quantiles(values, quantiles, tolerance=0.0025)


def test_distinct_measurements(raw):
    readings_pdf = to_pandas(raw[0])
    estimates = (
        load_health.approx_distinct_measurements(raw[0]).orderBy("load_date").collect()
    )
    seen_keys = set()
    for row, (day, daily_pdf) in zip(
        estimates, readings_pdf.groupby(readings_pdf.inserted_at.dt.date), strict=True
    ):
        daily_keys = set(
            daily_pdf[["location_id", "recorded_at"]].dropna().itertuples(index=False)
        )
        seen_keys |= daily_keys
        assert (row.load_date, row.rows_loaded) == (day, len(daily_pdf))
        assert row.measurements == pytest.approx(len(daily_keys), rel=0.025, abs=1)
        assert row.measurements_to_date == pytest.approx(
            len(seen_keys), rel=0.025, abs=1
        )
