"""Test models against NumPy references, baselines on holdout data and injected sensor faults."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, when

from hazeline.config import HOLDOUT_FROM
from hazeline.learning import faults, pooled, profiles
from hazeline.learning.examples import build_daily_features, build_next_day_examples
from hazeline.learning.robust_trend import robust_trend_forecast
from hazeline.operators import marts
from hazeline.plans import training
from hazeline.sources.tables import load_raw_tables, table_path
from tests.builders import air, weather
from tests.compare import assert_tables_equal, collect_rows

START = datetime(2026, 6, 1)


def on_day(day, hour=8) -> datetime:
    return START + timedelta(days=int(day), hours=hour)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return list(load_raw_tables(spark, str(data_root / "sf0.01")).values())


@pytest.fixture(scope="module", params=["simulated", "sample"])
def history(request, spark, sample):
    """Return the sample tables, or synthetic ones with invalid rows and PM2.5 reduced by wind."""
    if request.param == "sample":
        return sample
    rng = np.random.default_rng(0)
    air_rows = [
        (None, 80, on_day(3)),
        ("City 0", 80, None),
        ("City 1", None, on_day(3)),
    ]
    air_rows += [("City 2", 900, on_day(5)), ("City 3", -999, on_day(7))]
    weather_rows = [
        ("City 4", 301.15, 140, -3, on_day(9)),
        ("City 5", None, None, None, on_day(9)),
    ]
    for city_id in range(16):
        log_deviation = 0
        for day in range(55):
            wind = round(rng.uniform(1, 9), 1)
            level = round((50 + 5 * city_id) * np.exp(log_deviation), 2)
            air_rows += [(f"City {city_id}", level, on_day(day))] * 2
            weather_rows.append((f"City {city_id}", 25, 60, wind, on_day(day)))
            log_deviation = 0.6 * log_deviation - 0.1 * (wind - 5) + rng.normal(0, 0.1)
    return air(spark, air_rows), weather(spark, weather_rows)


def huber_loss(residuals) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 10, abs_residuals**2 / 2, 10 * abs_residuals - 50
    ).sum()


def convex_minimum(loss_fn, low: float, high: float) -> float:
    for _ in range(48):
        left = low + (high - low) * 0.45
        right = low + (high - low) * 0.55
        low, high = (low, right) if loss_fn(left) < loss_fn(right) else (left, high)
    return loss_fn(low)


def min_huber_loss(x, y) -> float:
    def min_loss_for_slope(slope: float) -> float:
        return convex_minimum(
            lambda intercept: huber_loss(y - intercept - slope * x), -2000, 2000
        )

    return convex_minimum(min_loss_for_slope, -200, 200)


def test_robust_trend_minimises_huber_loss(spark):
    rng = np.random.default_rng(1)
    sparse_days = np.sort(rng.choice(60, 30, replace=False))
    series = {
        "flat": ([0, 1, 2, 3], [65.1] * 4),
        "one wild day": ([0, 1, 2, 3, 4, 5], [10, 12, 14, 16, 18, 490]),
        "two camps": ([0, 1, 2, 40, 41, 900], [0, 500, -999, 500, 0, 250]),
        "falling": ([0, 1, 2, 3], [90, 60, 30, 2]),
        "heavy tails": (
            sparse_days - sparse_days[0],
            np.clip(80 + 40 * rng.standard_cauchy(30), -999, 500),
        ),
        "too short": ([0, 1, 2], [1, 2, 3]),
    }
    series = {city: (np.array(x), np.round(y, 2)) for city, (x, y) in series.items()}
    rows = [
        (city, y[i], on_day(x[i]))
        for city, (x, y) in series.items()
        for i in range(len(x))
    ]
    usable_days = marts.filter_usable_days(
        marts.build_trends_from_raw(air(spark, rows))
    )
    fits = robust_trend_forecast(usable_days).collect()

    assert {fit.city for fit in fits} == set(series) - {"too short"}
    for fit in fits:
        x, y = series[fit.city]
        min_loss = min_huber_loss(x, y)
        assert huber_loss(y - fit.intercept - fit.slope * x) <= 1.0001 * min_loss + 1e-6
        assert fit.forecast_date == on_day(x[-1] + 1).date()
        assert fit.predicted_pm25 == pytest.approx(
            max(0, fit.intercept + fit.slope * (x[-1] + 1))
        )


def test_city_models_match_numpy_least_squares(spark, store):
    rng = np.random.default_rng(2)
    cities = {
        name: rng.integers(1, 99, (40, 4))
        for name in ("plain", "calm", "twin", "level")
    }
    cities["calm"][:, 3] = 4
    cities["twin"][:, 3] = 2 * cities["twin"][:, 1] - cities["twin"][:, 2] + 7
    cities["level"][:, 0] = 65
    rows = [
        (city, on_day(i), *cities[city][i].tolist())
        for city in cities
        for i in range(40)
    ]
    rows += [("brief", on_day(i), i, i % 3, i % 5, i % 7) for i in range(15, 40)]
    raw_air = air(
        spark, [(city, pm25, time) for city, time, pm25, *_ in rows] + [(None, 1, None)]
    )
    raw_weather = weather(
        spark, [(city, *measures, time) for city, time, _, *measures in rows]
    )

    metrics = training.train_city_models(
        build_next_day_examples(raw_air, raw_weather), store
    ).collect()

    assert {row.city for row in metrics} == set(cities)
    assert store.read(training.CITY_COEFFICIENTS).count() == len(cities)
    for row in metrics:
        features = cities[row.city][:-1]
        labels = cities[row.city][1:, 0]
        design = np.column_stack([np.ones(39), features])
        weights = np.linalg.lstsq(design[:29], labels[:29])[0]
        rmse = np.sqrt(
            np.mean((np.maximum(design[29:] @ weights, 0) - labels[29:]) ** 2)
        )
        assert (row.train_days, row.test_days) == (29, 10)
        assert row.model_rmse == (
            None if row.city == "twin" else pytest.approx(rmse, abs=1e-8)
        )
        naive_rmse = np.sqrt(np.mean((features[29:, 0] - labels[29:]) ** 2))
        assert row.naive_rmse == pytest.approx(naive_rmse)


def test_level_model_outperforms_naive_baseline(store, history):
    forecasts = training.train_level_model(
        build_next_day_examples(*history), store
    ).toPandas()
    model_rmse, naive_rmse = (
        np.sqrt(np.mean((forecasts[prediction_col] - forecasts.actual_pm25) ** 2))
        for prediction_col in ("predicted_pm25", "naive_pm25")
    )
    assert model_rmse < 0.9 * naive_rmse
    assert (
        forecasts.predicted_pm25.min() >= 0
        and forecasts.forecast_date.min() == HOLDOUT_FROM
    )
    metrics = collect_rows(store.read("level_model_accuracy"))
    assert metrics == [pytest.approx((len(forecasts), model_rmse, naive_rmse))]


def test_spike_model_outperforms_both_baselines(store, history):
    forecasts = training.train_spike_model(
        build_next_day_examples(*history), store
    ).toPandas()
    metrics = store.read("spike_model_accuracy").first()
    assert forecasts.spike_probability.between(0, 1).all()
    brier = np.mean((forecasts.spike_probability - forecasts.is_spike) ** 2)
    assert metrics.model_brier == pytest.approx(brier)
    assert brier < 0.8 * min(metrics.no_change_brier, metrics.base_rate_brier)


def test_next_day_outlook_matches_backtest_forecast(store, sample):
    cutoff = date(2026, 7, 5)
    examples = build_next_day_examples(*sample, holdout_from=cutoff)
    backtest = training.train_level_model(examples, store).join(
        training.train_spike_model(examples, store), ["city", "forecast_date"]
    )
    tables_before_cutoff = [
        raw.where(col("recorded_at").cast("date") < cutoff) for raw in sample
    ]
    outlook = training.publish_outlook(
        build_daily_features(*tables_before_cutoff), store
    )

    assert outlook.count() == outlook.select("city").distinct().count()
    columns = ["city", "forecast_date", "predicted_pm25", "spike_probability"]
    expected = backtest.where(col("forecast_date") == cutoff).select(*columns)
    assert expected.count() > 20
    assert_tables_equal(
        outlook.join(expected, "city", "left_semi").select(*columns), expected
    )


def test_next_day_outlook_covers_every_city_with_usable_data(spark, store, history):
    cities = ("No weather", "None of late")
    extra_air = air(
        spark, [(city, 40 + day, on_day(day)) for city in cities for day in range(9)]
    )
    extra_weather = weather(
        spark, [(cities[1], 20, 50, 3, on_day(day)) for day in range(5)]
    )
    raw_air = history[0].union(extra_air)
    raw_weather = history[1].union(extra_weather)

    outlook = training.publish_outlook(
        build_daily_features(raw_air, raw_weather), store
    )

    usable_by_city = marts.filter_usable_days(
        marts.build_trends_from_raw(raw_air)
    ).groupBy("city")
    expected = usable_by_city.agg(
        date_add(F.max("reading_date"), 1).alias("forecast_date")
    )
    assert_tables_equal(outlook.dropna().select("city", "forecast_date"), expected)
    predictions = collect_rows(
        outlook.where(col("city").isin(*cities)), "predicted_pm25"
    )
    assert predictions == [(pytest.approx(48, rel=0.5),)] * 2


def test_forecast_has_no_future_data_leakage(sample):
    raw_air, raw_weather = sample
    cutoff = date(2026, 7, 5)
    scale = (
        when(col("recorded_at").cast("date") >= cutoff, 0.5)
        .otherwise(1)
        .cast("decimal(2,1)")
    )
    scaled_value = when(col("value") <= 500, col("value") * scale).otherwise(
        col("value")
    )
    perturbed = (
        raw_air.withColumn("value", scaled_value),
        raw_weather.withColumn("wind_speed", col("wind_speed") * scale),
    )

    def fit_and_forecast(tables):
        examples = build_next_day_examples(*tables)
        model = pooled.fit_level_model(examples.where("is_training"))
        test_examples = examples.where(col("forecast_date") == cutoff)
        return pooled.forecast_levels(model, test_examples).drop("actual_pm25")

    assert_tables_equal(fit_and_forecast(perturbed), fit_and_forecast(sample))


@pytest.mark.parametrize("first_day", [31, 28, 27])
def test_models_handle_empty_or_small_training_sets(spark, store, first_day):
    levels = list(enumerate([130, -5, 130, 20, 20, 20, 20, 20], first_day))
    raw_air = air(spark, [("Alder", level, on_day(day)) for day, level in levels])
    raw_weather = weather(
        spark, [("Alder", 20, 50, 3, on_day(day)) for day, _ in levels]
    )
    examples = build_next_day_examples(raw_air, raw_weather)

    forecasts = training.train_level_model(examples, store).collect()
    assert forecasts and all(0 <= row.predicted_pm25 <= 500 for row in forecasts)
    if first_day == 31:
        assert all(row.predicted_pm25 == max(row.naive_pm25, 0) for row in forecasts)
    spike_forecasts = training.train_spike_model(examples, store).collect()
    assert all(0 <= row.spike_probability <= 1 for row in spike_forecasts)


def profile_rows(levels_by_city):
    return [
        (f"City {city_id}", level, on_day(0, hour=6 * day_part + 5))
        for city_id, levels in enumerate(levels_by_city)
        for day_part, level in enumerate(levels)
    ]


def test_clustering_converges(spark):
    levels = np.random.default_rng(3).integers(1, 500, (150, 4)).tolist()
    incomplete = [[1, 2, 3], [1, 2, 3, 0], [1, 2, 3, 501], [1, 2, 3, None]]
    raw_air = air(spark, profile_rows(levels + incomplete))
    cities = profiles.cluster_city_profiles(raw_air).toPandas()

    city_ids = cities.city.str.removeprefix("City ").astype(int)
    points = cities[profiles.DAY_PARTS].to_numpy()
    assert sorted(city_ids) == list(range(150))
    assert np.allclose(
        points, [np.divide(levels[n], np.mean(levels[n])) for n in city_ids]
    )
    centroids = np.array(
        [points[cities.cluster_id == c].mean(axis=0) for c in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == cities.cluster_id).all()


@pytest.mark.parametrize("different", [1, 3, 4])
def test_each_distinct_profile_forms_one_cluster(spark, different):
    levels = [[n, n, n, 3 * n] for n in range(1, 100)] + [
        [9, 1, 1, n] for n in range(1, different)
    ]
    cities = profiles.cluster_city_profiles(air(spark, profile_rows(levels))).toPandas()
    assert sorted(cities.cluster_id.value_counts()) == [1] * (different - 1) + [99]


def test_reports_non_convergence_at_max_iterations(spark, monkeypatch, caplog):
    levels = np.random.default_rng(3).integers(1, 500, (60, 4)).tolist()
    monkeypatch.setattr(profiles, "_MAX_ITERATIONS", 1)
    profiles.cluster_city_profiles(air(spark, profile_rows(levels)))
    assert "not settled within 1 iterations" in caplog.text

    raw_air = air(
        spark, [("Alder", row[0], on_day(day)) for day, row in enumerate(levels)]
    )
    usable_days = marts.filter_usable_days(marts.build_trends_from_raw(raw_air))
    with pytest.raises(PythonException, match="not settled within 2 steps"):
        robust_trend_forecast(usable_days, max_steps=2).collect()


def simulate_network(rng, injected_faults, drifting):
    """Readings that follow the wind and a city-wide smog day, with faults made up for the test."""
    air_rows = [(None, 1, None), ("Alder", None, on_day(0))]
    weather_rows = []
    for city, stations in {
        "Alder": [1, 2, 3, 4, 8],
        "Birch": [5, 6],
        "Cedar": [7],
    }.items():
        for day in range(40):
            wind = 14 if day == 15 else round(rng.uniform(2, 5), 1)
            smog_factor = 4 if day == 33 and len(stations) > 1 else 1
            level = 50 * smog_factor * np.exp(-0.15 * wind + rng.normal(0, 0.05))
            weather_rows.append((city, 25, 60, wind, on_day(day)))
            for station in stations:
                drift = np.interp(day, [5, 20], [1, 2.5])
                gain = drift if station == drifting else 1 + station / 10
                healthy = level * gain * rng.lognormal(0, 0.2, 12)
                faulty = {
                    "reads_high": 3 * healthy,
                    "reads_low": 0.3 * healthy,
                    "stuck": [*healthy[:4], *[healthy[4]] * 8],
                    "impossible_values": [-999] * 12,
                }
                for hour, value in enumerate(
                    faulty.get(injected_faults.get((station, day)), healthy)
                ):
                    air_rows.append((city, round(value, 1), on_day(day, hour), station))
    return air_rows, weather_rows


def test_detects_injected_faults_without_flagging_real_events(spark):
    injected_faults = {
        (1, 20): "reads_high",
        (2, 25): "reads_low",
        (5, 12): "reads_high",
        (7, 30): "stuck",
        (3, 8): "impossible_values",
    }
    air_rows, weather_rows = simulate_network(
        np.random.default_rng(4), injected_faults, drifting=4
    )
    scores = faults.score_sensor_faults(
        air(spark, air_rows * 2), weather(spark, weather_rows)
    )

    predictions = {
        (row.location_id, (row.reading_date - START.date()).days): row.likely_fault
        for row in scores.collect()
    }
    assert len(predictions) == 8 * 40
    assert {
        key: fault for key, fault in predictions.items() if fault and key[0] != 4
    } == injected_faults
    assert {predictions[4, day] for day in range(6)} == {None}
    assert {predictions[4, day] for day in range(15, 40)} == {"drift"}
    assert scores.where("over_threshold").isEmpty()


def test_distinguishes_sensor_drift_from_seasonality(spark):
    rng, rows = np.random.default_rng(5), []
    # Inject synthetic drift: slow for a station with peers, fast for one without.
    drift_periods = {3: (150, 210), 6: (250, 262)}
    for city, stations in {
        "Alder": [1, 2, 3, 4],
        "Birch": [5],
        "Cedar": [6],
        "Elm": [7, 8],
    }.items():
        for day in range(365):
            level = (
                90 * 2 ** np.cos(2 * np.pi * (day - 60) / 365) * rng.lognormal(0, 0.08)
            )
            for station in stations:
                gain = (
                    np.interp(day, drift_periods[station], [1, 2.5])
                    if station in drift_periods
                    else 1
                )
                value = round(level * gain * rng.lognormal(0, 0.05), 1)
                rows.append((city, value, on_day(day), station))
    scores = faults.score_sensor_faults(air(spark, rows), weather(spark, [])).toPandas()

    healthy = scores[~scores.location_id.isin(drift_periods)]
    assert healthy.groupby("location_id").is_suspect.mean().max() < 0.05
    for station, (start_day, end_day) in drift_periods.items():
        drift_days = scores[
            (scores.location_id == station) & (scores.likely_fault == "drift")
        ]
        assert drift_days.reading_date.min() >= on_day(start_day).date()
        assert on_day(end_day).date() in set(drift_days.reading_date)


def test_fault_scores_agree_with_sensor_audits(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = faults.score_sensor_faults(*load_raw_tables(spark, data_dir).values())
    audited = scores.join(
        spark.read.parquet(table_path(data_dir, "sensor_audits")), "location_id"
    )
    audited_days = audited.where(
        "reading_date BETWEEN first_day AND coalesce(last_day, reading_date)"
    )
    rate_exprs = (
        avg(col(name).cast("int")) for name in ("is_suspect", "over_threshold")
    )
    flag_rates = collect_rows(audited_days.groupBy("kind").agg(*rate_exprs))
    suspect_rates = {kind: rate for kind, rate, _ in flag_rates}
    assert (
        suspect_rates["sound"] < 0.02
        and suspect_rates["stuck"] > 0.75
        and suspect_rates["drift"] > 0.4
    )
    assert all(
        exceedance_rate < 0.02
        for kind, _, exceedance_rate in flag_rates
        if kind in ("stuck", "drift")
    )
