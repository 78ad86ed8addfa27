"""Tests for the study's grid, calendar and service levels with non-default settings."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from stopgrid.errors import InsufficientDataError
from stopgrid.operators import grid, published_supply, service_levels
from stopgrid.settings import DEFAULT_STUDY, Study
from stopgrid.sources.schemas import CALENDAR_DATES, STOP_TIMES, STOPS, TRIPS
from stopgrid.study import StudyTables
from tests.support import make_df, make_raw_lines_df, collect_dict, collect_sorted

# A 30-day window starting on a Monday, with holidays on a Thursday and a Saturday.
STUDY = Study.from_mapping(
    {
        "region": {"south": 10, "north": 11, "west": 20, "east": 21},
        "window": ["2024-01-01", "2024-01-30"],
        "recent_start": "2024-01-08",
        "test_start": "2024-01-22",
        "holidays": ["2024-01-11", "2024-01-27"],
        "bridge_days": ["2024-01-12", "2024-01-26"],
        "vacations": [["2023-12-23", "2024-01-02"]],
    }
)


def make_study_tables(spark, study: Study = STUDY) -> StudyTables:
    """Build study tables from a small synthetic feed.

    N:1 has two morning departures on working days (one on bridge days). N:2 has one late-night departure on one date.
    """
    working_days = [day for day in STUDY.days() if day.day_type == "ouvre"]
    calendar = [("base", f"{day.service_date:%Y%m%d}", "1") for day in working_days * 2]
    calendar += [
        ("extra", f"{day.service_date:%Y%m%d}", "01")
        for day in working_days
        if not day.is_bridge
    ]
    calendar += [
        ("once", "20240130", "1"),
        ("once", "20240130", "2"),
        ("once", "20240129", "2"),
    ]
    stop_times = [
        ("b", "N:1", "07:00:00", ""),
        ("e", "N:1", "8:99", "?"),
        ("b", "N:3", "07:10:00", "1"),
        ("b", "N:1", "soon", "0"),
        ("b", "FAR:1", "07:20:00", "0"),
        ("o", "N:2", "25:10:00", None),
    ]
    stops = [
        ("N:1", "10", "21"),
        ("N:1", "0", "0"),
        ("N:2", "11", "20"),
        ("N:3", "10", "20"),
        ("FAR:1", "0", "20"),
    ]
    feed = {
        CALENDAR_DATES: make_raw_lines_df(
            spark, CALENDAR_DATES, "service_id date exception_type", calendar
        ),
        TRIPS: make_raw_lines_df(
            spark,
            TRIPS,
            "trip_id service_id",
            [("b", "base"), ("e", "extra"), ("o", "once"), ("o", "base")],
        ),
        STOP_TIMES: make_raw_lines_df(
            spark, STOP_TIMES, "trip_id stop_id departure_time pickup_type", stop_times
        ),
        STOPS: make_raw_lines_df(spark, STOPS, "stop_id stop_lat stop_lon", stops),
    }
    return StudyTables(feed, study)


def test_classifies_holidays_as_sundays_and_bridge_days_as_working_days():
    day_types = {day.service_date.day: day.day_type for day in STUDY.days()}
    assert [day_types[day] for day in (10, 12, 13)] == ["ouvre", "ouvre", "samedi"]
    assert {day_types[day] for day in (11, 14, 27)} == {"dimanche_ferie"}
    assert [day.service_date.day for day in STUDY.days() if not day.is_normal] == [
        1,
        2,
        11,
        12,
        26,
        27,
    ]


@pytest.mark.parametrize(
    "values",
    [
        {"windows": []},
        {"window": ["2025-06-29", "2025-04-07"]},
        {"test_start": "2025-07-01"},
        {
            "training_blocks": [
                {
                    "target": ["2025-05-01", "2025-05-11"],
                    "history": ["2025-04-07", "2025-05-01"],
                }
            ]
        },
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Study.from_mapping(values)


def test_rejects_training_blocks_overlapping_test_period():
    with pytest.raises(ValueError, match="training blocks"):
        len(replace(DEFAULT_STUDY, test_start=date(2025, 5, 19)).blocks)


def test_grid_covers_all_dates_and_periods_for_served_stops_in_region(spark):
    rows = collect_sorted(
        grid.supply_grid(make_study_tables(spark).series, STUDY),
        *grid.GRID_KEY,
        "departures",
    )
    assert len({row[:3] for row in rows}) == len(rows) == 2 * 30 * 7
    working_days = [day for day in STUDY.days() if day.day_type == "ouvre"]
    assert [row for row in rows if row[3]] == [
        *(
            ("N:1", day.service_date, "morning_peak", 1 if day.is_bridge else 2)
            for day in working_days
        ),
        ("N:2", date(2024, 1, 30), "night_service", 1),
    ]


def test_profile_and_service_levels_exclude_special_days(spark):
    tables = make_study_tables(spark)
    peak_df = tables.profile.filter("time_period = 'morning_peak'")
    assert collect_sorted(
        peak_df,
        "day_type",
        "normal_days",
        "departures_per_day",
        "share_of_day",
        "drop_vs_working",
    ) == [
        ("dimanche_ferie", 4, 0.0, None, 1.0),
        ("ouvre", 17, 2.0, pytest.approx(34 / 35), 0.0),
        ("samedi", 3, 0.0, None, 1.0),
    ]
    levels = collect_sorted(
        tables.levels, "stop_id", "departures_per_day", "no_morning_peak"
    )
    assert levels == [("N:1", 2.0, False), ("N:2", 0.0, True)]


def test_bridge_ratio_is_fitted_on_training_period_and_applied_to_test_period(spark):
    bridge_day_df = make_study_tables(spark).baselines.filter(
        "stop_id = 'N:1' AND service_date = '2024-01-26'"
    )
    forecasts = {
        row.time_period: (row.b_cal_recent, row.b_cal_recent_ponts)
        for row in bridge_day_df.collect()
    }
    assert forecasts.pop("morning_peak") == (2.0, 1.0)
    assert set(forecasts.values()) == {(0.0, 0.0)}


def test_region_without_stops_has_empty_grid(spark):
    tables = make_study_tables(
        spark, replace(STUDY, region=DEFAULT_STUDY.region, rail_prefix="FAR")
    )
    assert collect_sorted(tables.perimeter) == [(6, 1, 3, 3, 1, 1, 0, None)]
    assert tables.profile.collect() == []


def test_service_levels_require_normal_working_day():
    with pytest.raises(InsufficientDataError):
        service_levels.measured_days(replace(STUDY, recent_start=date(2024, 1, 20)))


def test_station_exactly_at_threshold_gets_higher_service_class(spark):
    schema = "stop_id string, service_class int, departures_per_day double, morning_peak_per_day double"
    levels_df = make_df(spark, schema, [(f"p{i}", 1, 0.1, 0.0) for i in range(51)])
    stops = [
        ("station", None),
        ("p50", "unknown"),
        *((f"p{i}", "station") for i in range(50)),
    ]
    stops_df = make_df(spark, "stop_id string, parent_station string", stops)
    stations_df = service_levels.station_service_levels(
        levels_df, stops_df, DEFAULT_STUDY
    )
    assert collect_sorted(stations_df) == [
        ("p50", 1, 1, 0.1, 0.0, 1),
        ("station", 50, 50, 5.0, 0.0, 2),
    ]


@pytest.fixture
def daily(spark):
    totals = {(2024, 1, 1): 25, (2024, 1, 2): 100, (2024, 1, 7): 1, (2024, 1, 28): 26}
    return make_df(
        spark,
        "service_date date, departures bigint",
        [(date(*day), count) for day, count in totals.items()],
    )


def test_weekly_means_include_weeks_without_departures(daily):
    means = collect_dict(
        published_supply.weekly_mean_departures(daily), "week_ending", "mean_departures"
    )
    assert means == {
        date(2024, 1, 7): 42.0,
        date(2024, 1, 14): None,
        date(2024, 1, 21): None,
        date(2024, 1, 28): 26.0,
    }


def test_full_service_date_exceeds_quarter_of_max_daily_departures(daily):
    first = date(2024, 1, 1)
    second = date(2024, 1, 2)
    last = date(2024, 1, 28)
    assert collect_sorted(published_supply.feed_horizon(daily, STUDY.window)) == [
        (first, last, second, last, 62, 0)
    ]
    assert collect_sorted(
        published_supply.feed_horizon(daily.limit(0), STUDY.window)
    ) == [(None, None, None, None, 0, 0)]
