"""Operator tests on small synthetic timetables with manually calculated expected results."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest

from stopgrid.forecasting import comparison
from stopgrid.operators import (
    connections,
    editions,
    geometry,
    service_levels,
    supply,
    supply_patterns,
    trips,
)
from stopgrid.settings import DEFAULT_STUDY
from stopgrid.sources.schemas import STOP_TIMES, STOPS, TRANSFERS
from tests.support import make_df, make_raw_lines_df, collect_sorted

MONDAY = date(2025, 5, 12)
TUESDAY = date(2025, 5, 13)
EIGHT_AM_SECONDS = 8 * 3600
DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def calls(spark, timetables: dict[str, list[tuple]], **service_by_trip: str):
    """Build stop times for route ``r`` from per-trip lists of ``(stop_id, time[, pickup_type, drop_off_type])``.

    Trips use the Monday service unless overridden in ``service_by_trip``.
    """
    rows = [
        (
            trip,
            "r",
            service_by_trip.get(trip, "monday"),
            0,
            1,
            sequence,
            stop,
            time,
            time,
            *(codes or (None, None)),
        )
        for trip, stops in timetables.items()
        for sequence, (stop, time, *codes) in enumerate(stops, start=len(trip))
    ]
    schema = (
        "trip_id string, route_id string, service_id string, direction_id int, wheelchair_accessible int, "
        "stop_sequence int, stop_id string, arrival_seconds int, departure_seconds int, pickup_type int, "
        "drop_off_type int"
    )
    return make_df(spark, schema, rows)


def make_trip_spans(spark, *offsets: tuple[int, int]):
    timetables = {
        f"t{i}": [("a", EIGHT_AM_SECONDS + start), ("b", EIGHT_AM_SECONDS + end)]
        for i, (start, end) in enumerate(offsets)
    }
    return trips.trip_spans(calls(spark, timetables))


@pytest.fixture
def calendar(spark):
    rows = [("monday", MONDAY, 1), ("monday", TUESDAY, 2), ("tuesday", TUESDAY, 1)]
    rows += [("both", MONDAY, 1), ("both", TUESDAY, 1)]
    return make_df(
        spark, "service_id string, service_date date, exception_type int", rows
    )


@pytest.fixture
def bus(spark):
    return make_df(
        spark, "route_id string, agency_id string, route_type int", [("r", "op", 3)]
    )


@pytest.mark.parametrize(
    ("times", "vehicles", "first_peak", "untimed"),
    [
        ([(-600, 5), (50, 600)], 1, -600, 0),
        ([(-600, 5), (5, 600)], 1, -600, 0),
        ([(-600, 5), (4, 600), (599, 700), (2, 2)], 2, 4, 1),
    ],
    ids=["same_minute", "same_second", "overlapping"],
)
def test_peak_vehicles_increases_only_for_overlapping_trips(
    spark, calendar, bus, times, vehicles, first_peak, untimed
):
    result_df = trips.peak_vehicles(make_trip_spans(spark, *times), calendar, bus)
    assert collect_sorted(result_df) == [
        (MONDAY, "op", 3, vehicles, EIGHT_AM_SECONDS + first_peak, untimed)
    ]


def test_route_headways_counts_all_trips_but_excludes_zero_durations_from_run_time(
    spark, calendar
):
    assert collect_sorted(
        trips.route_headways(
            make_trip_spans(spark, (0, 600), (900, 2100), (3000, 3000), (3600, 3900)),
            calendar,
        )
    ) == [
        (MONDAY, "r", 0, "morning", 1, None, 300, 0),
        (MONDAY, "r", 0, "morning_peak", 3, 1500, 900, 1),
    ]


def test_implausible_hops_flags_excessive_speed_and_negative_duration(spark, bus):
    coordinates = [("a", 47.0, 0.0), ("b", 47 + 9999 * DEGREES_PER_METRE, 0.0)]
    calls_df = calls(spark, {"t": [("a", 1000), ("b", 1180), ("a", 1359), ("a", 1358)]})
    stops_df = make_df(
        spark, "stop_id string, stop_lat double, stop_lon double", coordinates
    )
    hops_df = geometry.implausible_hops(calls_df, stops_df, bus, hot=False)
    assert collect_sorted(hops_df, "stop_sequence", "hop_seconds", "problem") == [
        (3, 179, "too_fast"),
        (4, -1, "time_travel"),
    ]


def levels(spark, *stops: tuple[float, float, float]):
    """Build stop service levels from ``(metres north, metres east, departures per day)`` around a fixed origin."""
    lon_scale = DEGREES_PER_METRE / math.cos(math.radians(47))
    data = [
        (str(i), "N", 47 + y * DEGREES_PER_METRE, x * lon_scale, float(departures))
        for i, (y, x, departures) in enumerate(stops)
    ]
    schema = "stop_id string, network string, stop_lat double, stop_lon double, departures_per_day double"
    data = make_df(spark, schema, data)
    return data.withColumn(
        "service_class", service_levels.service_class(data.departures_per_day)
    )


def test_walkable_supply_uses_400_metre_radius(spark):
    stops_df = levels(
        spark, (0, 0, 1), (0, 0, 2), (399, 0, 9), (0, -401, 60), (-290, 290, 3)
    )
    assert collect_sorted(service_levels.walkable_supply(stops_df, DEFAULT_STUDY)) == [
        ("0", 1, 3, 9, False),
        ("1", 2, 3, 9, False),
        ("2", 9, 3, 9, False),
        ("3", 60, 1, 60, False),
        ("4", 3, 1, 3, True),
    ]


def test_walkable_supply_matches_brute_force_for_dense_stops(spark):
    rng = random.Random(1)
    stops_df = levels(
        spark,
        *(
            (rng.gauss(0, 250), rng.gauss(0, 250), departures)
            for departures in range(400)
        ),
    )

    def haversine_metres(a, b) -> float:
        sin_half_dlat, sin_half_dlon = (
            math.sin(math.radians(a[col] - b[col]) / 2)
            for col in ("stop_lat", "stop_lon")
        )
        cos_lat_product = math.cos(math.radians(a.stop_lat)) * math.cos(
            math.radians(b.stop_lat)
        )
        return (
            2
            * 6_371_000
            * math.asin(
                math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
            )
        )

    rows = stops_df.collect()
    nearby_departures = {
        a.stop_id: [b.departures_per_day for b in rows if haversine_metres(a, b) <= 400]
        for a in rows
    }
    result_df = service_levels.walkable_supply(stops_df, DEFAULT_STUDY)
    actual = collect_sorted(
        result_df, "stop_id", "nearby_stop_count", "best_nearby_per_day"
    )
    assert actual == sorted(
        (stop_id, len(values), max(values))
        for stop_id, values in nearby_departures.items()
    )


def test_sector_is_underserved_only_if_all_stops_are_underserved(spark):
    stops_df = levels(spark, (10, 10, 2), (20, 20, 5), (10, -10, 4.5))
    assert collect_sorted(
        service_levels.territory_coverage(stops_df, DEFAULT_STUDY)
    ) == [
        (376, -1, 1, 1, 4.5, 4.5, 1.0, True),
        (376, 0, 2, 1, 7.0, 5.0, 0.5, False),
    ]


def test_supply_by_mode_counts_total_and_wheelchair_accessible_departures(
    spark, calendar, bus
):
    timetables = {
        "t1": [("a", 1), ("b", 2), ("c", 3, 1, 0)],
        "t2": [("a", 4)],
        "t3": [("c", 5, 1, 0)],
    }
    stops_df = make_df(
        spark, "stop_id string, wheelchair_boarding int", [("a", 1), ("b", 2), ("c", 1)]
    )
    result_df = supply.supply_by_mode(
        calls(spark, timetables, t2="both"), calendar, bus, stops_df
    )
    assert collect_sorted(result_df) == [
        (MONDAY, "op", 3, 3, 1, 2, 2, 2),
        (TUESDAY, "op", 3, 1, 1, 1, 1, 1),
    ]


def test_reconciliation_keeps_dates_from_both_inputs(spark):
    raw_df = make_df(
        spark,
        "service_date date, departures bigint",
        [(MONDAY, 8), (date(2025, 5, 1), 2)],
    )
    loaded_df = make_df(
        spark,
        "service_date date, planned_departures bigint",
        [(MONDAY, 6), (TUESDAY, 1)],
    )
    expected = [
        (date(2025, 5, 1), 2, 0, 2, 0.0),
        (MONDAY, 8, 6, 2, 0.75),
        (TUESDAY, 0, 1, -1, None),
    ]
    assert (
        collect_sorted(supply.reconcile_daily_departures(raw_df, loaded_df)) == expected
    )


def test_supply_with_weather_fills_missing_departures_with_zero(spark, calendar):
    readings = [
        ("2025-05-12T00:00", 47.0, 10.0),
        ("2025-05-12T23:00", 48.0, 15.0),
        ("2025-05-14T08:00", 47.0, 9.0),
    ]
    weather_df = make_df(
        spark, "observed_at string, latitude double, temperature_c double", readings
    )
    calls_df = calls(spark, {"t": [("a", 1)] * 3})
    result_df = supply.supply_with_weather(
        weather_df.selectExpr("*", "0 AS longitude"), calls_df, calendar
    )
    assert collect_sorted(result_df) == [
        (MONDAY, 2, 2, 10, 12.5, 15, True, 3),
        (date(2025, 5, 14), 1, 1, 9, 9, 9, False, 0),
    ]


def test_supply_breaks_flags_changes_above_ten_percent(spark):
    dates = [day.service_date for day in DEFAULT_STUDY.days()]
    series = [100 if day < MONDAY else 110 if day.month == 5 else 98 for day in dates]
    series_df = make_df(
        spark,
        "network string, time_period string, series array<bigint>",
        [("N", "midday", series)],
    )
    weekly_df = supply_patterns.network_supply_breaks(series_df, DEFAULT_STUDY)
    assert collect_sorted(
        weekly_df.filter("ratio != 1"),
        "week_start",
        "previous_per_day",
        "departures_per_day",
        "is_break",
    ) == [
        (MONDAY, 100, 110, False),
        (date(2025, 6, 2), 110, 98, True),
    ]


def test_error_by_segment_uses_absolute_errors(spark):
    predictions_df = make_df(
        spark,
        "stop_id string, departures int, guess double",
        [("a", 4, 3.0), ("a", 0, 1.0), ("b", 0, 2.0)],
    )
    segments_df = make_df(
        spark,
        "stop_id string, network string, service_class int",
        [("a", "N", 2), ("b", "N", 1)],
    )
    result_df = comparison.error_by_segment(predictions_df, segments_df, "guess")
    assert collect_sorted(result_df) == [
        ("N", 1, 1, 1, 0, 2, 2, None),
        ("N", 2, 1, 2, 4, 4, 1, 0.5),
    ]


def test_transfer_waits_match_a_different_trip_with_no_wait_limit(spark, calendar):
    timetables = {
        "through": [("a", 100), ("b", 160), ("b", 170)],
        "feeder": [("a", 100), ("a", 101), ("a", 300_000), ("a", 5, 0, 1)],
        "late": [("b", 200, 1, 0), ("b", 200_000)],
    }
    schema = "from_stop_id string, to_stop_id string, transfer_type int, min_transfer_time int"
    transfers_df = make_df(spark, schema, [("a", "b", 2, 60), ("a", "b", 3, None)])
    result_df = connections.transfer_waits(
        calls(spark, timetables), calendar, transfers_df
    )
    assert collect_sorted(result_df) == [
        (MONDAY, "a", "b", 2, 4, 1, 300_000, 60, (199_900 + 60 + 69) / 3, 199_900)
    ]


@pytest.mark.parametrize("hot", [False, True])
def test_duplicate_trips_are_reported_only_on_shared_service_dates(
    spark, calendar, hot
):
    outbound = [("a", 1), ("b", 2)]
    timetables = {
        "t": outbound,
        "u": outbound,
        "copy": [("a", 1), ("b", 2, 1, 0)],
        "back": outbound[::-1],
    }
    timetables |= {"x": outbound[:1], "y": outbound[:1]}
    result_df = editions.duplicated_trips(
        calls(spark, timetables, u="tuesday"), calendar, hot
    )
    assert collect_sorted(result_df) == [(MONDAY, "t", "r", "copy", 2, 2)]


def test_supply_changes_compares_by_date_regardless_of_service_id(spark):
    def make_edition(supply_rows: list[tuple], date_rows: list[tuple]):
        schema = "service_id string, route_id string, stop_id string, departures bigint"
        return make_df(spark, schema, supply_rows), make_df(
            spark, "service_id string, service_date date", date_rows
        )

    before = make_edition(
        [("1", "r", "same", 2), ("1", None, "moved", 3), ("2", "r", "gone", 1)],
        [("1", MONDAY), ("2", TUESDAY)],
    )
    after = make_edition(
        [("2", "r", "same", 2), ("1", None, "moved", 3), ("2", "r", "added", 4)],
        [("2", MONDAY), ("1", TUESDAY)],
    )
    assert collect_sorted(editions.supply_changes(before, after)) == [
        ("route", "r", 3, 6, 3, 1, 1, "gain"),
        ("stop", "added", 0, 4, 4, 1, 0, "new"),
        ("stop", "gone", 1, 0, -1, 0, 1, "withdrawn"),
        ("stop", "moved", 3, 3, 0, 1, 1, "shifted"),
    ]


def test_forecast_staleness_includes_added_and_removed_stops(spark):
    schema = "stop_id string, service_date date, time_period string, departures int, prediction double"
    old_df = make_df(
        spark,
        schema,
        [("N:kept", MONDAY, "night", 9, 2.0), ("N:lost", MONDAY, "night", 9, 2.0)],
    )
    new_df = make_df(
        spark,
        schema,
        [("N:kept", MONDAY, "night", 4, 4.0), ("N:new", MONDAY, "night", 2, 5.0)],
    )
    assert collect_sorted(comparison.compute_staleness(old_df, new_df)) == [
        ("N", 3, 1, 1, 2, 1, 2, pytest.approx(math.sqrt(3)))
    ]


def test_block_conflicts_use_latest_ending_prior_trip_per_block_and_date(
    spark, calendar, either_plan
):
    schedule = {
        "long": ("x", 0, 1000),
        "inside": ("x", 100, 200),
        "beyond": ("x", 900, 1500),
        "just_after": ("x", 1500, 1600),
        "untimed": ("x", 500, 500),
        "next_day": ("x", 0, 2000),
        "other_block": ("y", 0, 2000),
        "other_twin": ("y", 0, 60),
        "free": (None, 0, 2000),
        "free_too": (None, 10, 2000),
    }
    timetables = {
        trip: [("a", start), ("b", end)] for trip, (_, start, end) in schedule.items()
    }
    blocks_df = make_df(
        spark,
        "trip_id string, block_id string",
        [(trip, block) for trip, (block, *_) in schedule.items()],
    )
    result_df = trips.block_conflicts(
        trips.trip_spans(calls(spark, timetables, next_day="tuesday")),
        calendar,
        blocks_df,
    )
    assert collect_sorted(result_df) == [
        (MONDAY, "x", "beyond", 900, "long", 100),
        (MONDAY, "x", "inside", 100, "long", 100),
        (MONDAY, "y", "other_twin", 0, "other_block", 60),
    ]


def test_stop_changes_classifies_each_change_type(spark):
    def make_stops_df(*rows: tuple):
        raw_rows = [
            (stop, name, north and str(north * DEGREES_PER_METRE), "1")
            for stop, name, north in rows
        ]
        return make_raw_lines_df(
            spark, STOPS, "stop_id stop_name stop_lat stop_lon", raw_rows
        )

    before_df = make_stops_df(
        ("a", "A", 100),
        ("a", "Z", 900),
        ("b", "B", 100),
        ("c", "C", 100),
        ("d", "D", None),
        ("e", "E", 1),
    )
    after_df = make_stops_df(
        (" a", "A ", 119),
        ("b", "b", 121),
        ("c", "C", None),
        ("d", None, 100),
        ("f", "F", 1),
        ("", "G", 1),
    )
    assert collect_sorted(editions.stop_changes(before_df, after_df)) == [
        ("b", "moved", "B", "b", pytest.approx(21)),
        ("b", "renamed", "B", "b", pytest.approx(21)),
        ("c", "position_lost", "C", "C", None),
        ("d", "position_gained", "D", None, None),
        ("d", "renamed", "D", None, None),
        ("e", "removed", "E", None, None),
        ("f", "added", None, "F", None),
    ]
