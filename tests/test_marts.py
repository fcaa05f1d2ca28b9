"""Test data marts and dashboard panels against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from hazeline import config
from hazeline.operators import marts, panels, quality
from hazeline.operators.forecast import forecast_next_day
from tests.builders import air, registry, weather
from tests.compare import collect_rows, collect_sorted_rows


def june(day: int, hour: int = 8) -> str:
    return f"2026-06-{day:02} {hour:02}:00:00"


def compute_trends(spark, rows):
    return marts.build_trends_from_raw(air(spark, rows))


@pytest.fixture(scope="module")
def trends(spark):
    series = {
        "Alder": [(10, june(1)), (12, june(2)), (16, june(4)), (22, june(7))],
        "Birch": [(40, june(1)), (40, june(1)), (100, june(1, 9)), (20, june(2))],
        "Cedar": [(40, june(1))],
        "Dune": [(55, "2021-03-01"), (10, june(1)), (501, june(1, 9)), (500, june(2))],
        "Elm": [(90, june(1)), (60, june(2)), (30, june(3)), (2, june(4))],
    }
    return compute_trends(
        spark, [(city, *row) for city, rows in series.items() for row in rows]
    )


@pytest.fixture(scope="module")
def clean(trends):
    return marts.clean_trends(marts.trends_since(trends))


@pytest.fixture(scope="module")
def joined(spark, trends):
    rows = [
        ("Alder", 30, 50, 6, june(1)),
        ("Alder", 30, 50, 5.004, june(2)),
        ("Birch", 20.00, 70, 1, june(1)),
        ("Birch", 20.01, 71, 2, june(1, 9)),
        ("Cedar", 25, 80, 7, june(1)),
        ("Dune", 25, 90, 1, june(1)),
        ("Elm", 25, 60, 3, june(9)),
    ]
    return marts.pollution_weather(
        trends, marts.daily_city_weather(weather(spark, rows))
    )


def test_daily_aggregates_include_duplicate_readings(trends):
    city_day = trends.where("city = 'Birch' AND reading_date = DATE '2026-06-01'")
    assert collect_rows(city_day, "avg_pm25", "max_pm25", "num_readings") == [
        (60.0, 100, 3)
    ]
    assert trends.count() == 14


def test_flags_only_daily_max_strictly_above_threshold(trends):
    flagged = trends.where("likely_sensor_error")
    assert collect_rows(flagged, "city", "reading_date") == [("Dune", date(2026, 6, 1))]


def test_aqi_band_upper_bounds_are_inclusive(spark):
    levels = [-1, 30, 30.01, 60, 60.01, 90, 90.01, 120, 120.01, 250, 250.01, None]
    daily_df = compute_trends(
        spark, [("Alder", level, june(i + 1)) for i, level in enumerate(levels)]
    )
    labelled = marts.aqi_categories(daily_df).orderBy("reading_date")
    expected = [(band.category,) for band in config.AQI_BANDS for _ in range(2)]
    assert collect_rows(labelled, "aqi_category") == expected


def test_mean_at_band_boundary_has_no_floating_point_error(spark):
    values = [30.1, 30.1, 30.1, 29.7] * 7
    labelled = marts.aqi_categories(
        compute_trends(spark, [("Alder", v, june(1)) for v in values])
    )
    assert collect_rows(labelled, "avg_pm25", "aqi_category") == [(30.0, "Good")]


def test_ranking_drops_flagged_cities_and_leaves_a_gap_after_ties(trends):
    assert collect_rows(
        marts.city_ranking(trends), "city", "overall_avg_pm25", "pollution_rank"
    ) == [
        ("Elm", Decimal("45.50"), 1),
        ("Birch", 40, 2),
        ("Cedar", 40, 2),
        ("Alder", 15, 4),
    ]


def test_ranking_rounds_half_up_and_detects_ties_with_repeating_decimals(spark):
    repeating_mean_rows = [
        ("Alder", v, june(day)) for day in (1, 2, 3) for v in (100, 100, 101)
    ]
    rows = [
        *repeating_mean_rows,
        ("Alder", 99.02, june(4)),
        ("Birch", 100.005, june(1)),
    ]
    ranking = marts.city_ranking(compute_trends(spark, rows))
    assert (
        collect_rows(ranking, "overall_avg_pm25", "pollution_rank")
        == [(Decimal("100.01"), 1)] * 2
    )


@pytest.mark.parametrize(
    ("unnamed_value", "birch_value", "ranked"),
    [
        (20, 30, ["Cedar", "Birch", None, "Alder"]),
        (20, 900, ["Cedar", "Alder"]),
        (900, 30, []),
    ],
)
def test_null_city_follows_sql_not_in_semantics(
    spark, unnamed_value, birch_value, ranked
):
    levels = {"Alder": 10, None: unnamed_value, "Birch": birch_value, "Cedar": None}
    daily_df = compute_trends(
        spark, [(city, value, june(1)) for city, value in levels.items()]
    )
    assert [row.city for row in marts.city_ranking(daily_df).collect()] == ranked
    assert {
        row.city for row in marts.unflagged_city_days(daily_df, daily_df).collect()
    } == set(ranked)


def test_patterns_compare_rounded_weather_with_unrounded_pollution(joined):
    columns = ("city", "avg_temp", "avg_wind_speed", "weather_pollution_pattern")
    assert collect_sorted_rows(joined, *columns) == [
        ("Alder", 30, 5, config.NORMAL_PATTERN),
        ("Alder", 30, 6, config.WINDY_PATTERN),
        ("Birch", Decimal("20.01"), Decimal("1.50"), config.HUMID_PATTERN),
        ("Cedar", 25, 7, config.NORMAL_PATTERN),
    ]


def test_leaderboard_sorts_by_pm25_ascending_and_includes_flagged_cities(clean):
    assert collect_rows(
        panels.city_leaderboard(clean), "city", "avg_pm25", "safe_to_exercise"
    ) == [
        ("Alder", 15.0, "Yes"),
        ("Birch", 40.0, "Yes"),
        ("Cedar", 40.0, "Yes"),
        ("Elm", 45.5, "Yes"),
        ("Dune", 500.0, "No"),
    ]


def test_leaderboard_assigns_category_after_rounding_half_to_even(spark):
    levels = {"Alder": None, "Birch": 30.15, "Cedar": 30.05}
    daily_df = compute_trends(
        spark, [(city, value, june(1)) for city, value in levels.items()]
    )
    assert collect_rows(
        panels.city_leaderboard(daily_df), "avg_pm25", "aqi_category"
    ) == [
        (30.0, "Good"),
        (30.2, "Satisfactory"),
        (None, "Severe"),
    ]


def test_status_uses_latest_date_and_last_non_null_level(spark):
    daily_df = compute_trends(
        spark, [("Alder", 100, june(1)), ("Alder", None, june(2)), (None, 5, june(2))]
    )
    assert collect_rows(panels.current_status(daily_df)) == [
        (
            "Alder",
            date(2026, 6, 2),
            100.0,
            "Poor",
            "#ea580c",
            "Wear a mask if going outside.",
        )
    ]


def test_forecast_uses_calendar_days_and_is_non_negative(clean):
    assert collect_sorted_rows(forecast_next_day(clean)) == [
        ("Alder", 4, date(2026, 6, 8), 24.0, 2.3, "Good"),
        ("Birch", 2, None, None, None, None),
        ("Cedar", 1, None, None, None, None),
        ("Dune", 1, None, None, None, None),
        ("Elm", 4, date(2026, 6, 5), 0.0, 16.4, "Good"),
    ]


def test_city_series_filters_to_selected_cities(clean):
    selected = panels.city_series(clean, ["Dune", "Alder"])
    expected = [("Alder", 0), ("Alder", 1), ("Alder", 3), ("Alder", 6), ("Dune", 0)]
    assert collect_rows(selected, "city", "day_num") == expected
    assert panels.city_series(clean, []).isEmpty()
    assert panels.city_series(clean).count() == 12


def test_data_view_is_newest_first_and_hides_flagged_days_by_default(trends):
    recent = marts.trends_since(trends)
    rows = collect_rows(panels.browse_trends(recent), "row_no", "city")
    assert rows[:3] == [(1, "Alder"), (2, "Alder"), (3, "Elm")]
    assert [row_no for row_no, _ in rows] == list(range(1, 13))
    assert panels.browse_trends(recent, include_flagged=True).count() == 13


def test_dashboard_summary_metrics(trends, clean, joined):
    header = panels.dashboard_header(clean)
    assert collect_rows(header) == [(date(2026, 6, 7), "07 Jun 2026", 5, 500, 575)]
    assert collect_rows(panels.quality_summary(marts.trends_since(trends))) == [
        (13, 12, 1, 5)
    ]
    assert collect_rows(panels.weather_summary(joined)) == [(4, 3, 4.9, 63, 60, 69)]
    assert collect_rows(panels.weather_correlations(joined)) == [(4, -0.61, 4, 0.82)]
    assert collect_rows(panels.pattern_counts(joined)) == [
        (config.NORMAL_PATTERN, 2),
        (config.HUMID_PATTERN, 1),
        (config.WINDY_PATTERN, 1),
    ]


def test_correlation_with_constant_column_is_null(spark):
    daily_df = compute_trends(
        spark, [("Alder", 65.1, june(day)) for day in (1, 3, 7) for _ in range(day)]
    )
    raw_weather = weather(
        spark, [("Alder", 20, 50, day, june(day)) for day in (1, 3, 7)]
    )
    joined_df = marts.pollution_weather(daily_df, marts.daily_city_weather(raw_weather))
    assert collect_rows(panels.weather_correlations(joined_df)) == [(3, None, 3, None)]


def test_reports_one_violation_per_row_and_failed_check(spark):
    raw_air = air(
        spark, [(None, -0.01, None), ("", 0, june(1)), ("Alder", None, june(1))]
    )
    assert collect_sorted_rows(
        quality.quality_violations(raw_air), "id", "check_name"
    ) == [
        (1, "no_negative_pm25"),
        (1, "not_null_city"),
        (1, "not_null_recorded_at"),
        (3, "not_null_pm25_value"),
    ]


def test_flag_consistency_fails_on_false_negatives_but_allows_false_positives(spark):
    stored_trends = spark.createDataFrame(
        [(501, False), (10, True), (None, False)],
        "max_pm25 int, likely_sensor_error boolean",
    )
    assert collect_rows(quality.check_flag_consistency(stored_trends)) == [(501, False)]
    report = quality.quality_report(
        marts.stage_air_quality(air(spark, [])), stored_trends
    )
    assert collect_rows(report.where("NOT passed")) == [("flag_consistency", 1, False)]


def test_city_name_variants_match_only_when_unambiguous(spark):
    cities = registry(spark, [("Cédar Hill", 1), ("Elm", 2), ("ELM", 3)])
    names = ["Cédar Hill", "cedar  hill\u00a0", "Ce\u0301dar Hill", "elm", "Fir", None]
    unregistered = quality.find_unregistered_cities(
        air(spark, [(name, 1, None) for name in names]), cities
    )
    assert dict(collect_rows(unregistered, "city", "likely_city")) == {
        names[1]: "Cédar Hill",
        names[2]: "Cédar Hill",
        "elm": None,
        "Fir": None,
    }
