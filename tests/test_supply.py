"""Tests for the supply operators against a brute-force enumeration of all departures."""

from __future__ import annotations

import random
from collections import defaultdict, namedtuple
from datetime import date, timedelta
from itertools import pairwise

import pytest

from stopgrid.operators import catalogue, supply
from stopgrid.operators.catalogue import Page
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted

Call = namedtuple(
    "Call",
    "trip_id route_id service_id wheelchair_accessible stop_id departure_seconds pickup_type",
)
STOP_TIME_SCHEMA = (
    "trip_id string, route_id string, service_id string, wheelchair_accessible int, stop_id string, "
    "departure_seconds int, pickup_type int"
)
STOP_IDS = ["hub", "a", "b", "c"]

_rng = random.Random(3)
# The dates span the Unix epoch (1970-01-01), where epoch day numbers change sign.
CALENDAR = [
    (f"s{service}", date(1969, 10, 1) + timedelta(days=day), _rng.choice([1, 1, 1, 2]))
    for service in range(5)
    for day in _rng.sample(range(200), 70)
]
TIMES = [0, 3599, 3600, 30_000, 33_600, 37_200, 86_400, 91_000, 400_000]
STOP_TIME_ROWS = [
    Call(
        f"t{trip}",
        f"r{trip % 4}",
        f"s{trip % 6}",
        trip % 3,
        stop,
        _rng.choice(TIMES),
        _rng.choice([None, 0, 1, 3]),
    )
    for trip in range(30)
    for stop in ["hub", *_rng.choices(STOP_IDS, k=2)]
]


def group_departures_by(column: str) -> dict[tuple, list[Call]]:
    groups = defaultdict(list)
    for service_id, day, exception_type in CALENDAR:
        for row in STOP_TIME_ROWS:
            if (
                row.service_id == service_id
                and exception_type == 1
                and row.pickup_type != 1
            ):
                groups[day, getattr(row, column)].append(row)
    return groups


@pytest.fixture(params=[[], ["hub"]], ids=["no_hub", "hub"])
def calls(spark, request):
    return supply.mark_hubs(
        make_df(spark, STOP_TIME_SCHEMA, STOP_TIME_ROWS), request.param
    )


@pytest.fixture
def calendar(spark):
    return make_df(
        spark, "service_id string, service_date date, exception_type int", CALENDAR
    )


@pytest.fixture
def stop(spark):
    return make_df(
        spark,
        "stop_id string, stop_name string",
        [(stop_id, stop_id.upper()) for stop_id in STOP_IDS],
    )


def compute_expected_stop_days() -> list[tuple]:
    rows = []
    for (day, stop_id), group in group_departures_by("stop_id").items():
        times = [row.departure_seconds for row in group]
        routes = {row.route_id for row in group}
        rows.append(
            (
                day,
                stop_id,
                stop_id.upper(),
                len(group),
                len(routes),
                min(times),
                max(times),
            )
        )
    return sort_rows(rows)


def test_stop_day_supply(calls, calendar, stop):
    assert (
        collect_sorted(supply.stop_day_supply(calls, calendar, stop))
        == compute_expected_stop_days()
    )


def test_route_day_supply_falls_back_to_long_name(spark, calls, calendar):
    routes = [("r0", "0", "long"), *((f"r{i}", None, "long") for i in (1, 2, 3))]
    routes_df = make_df(
        spark,
        "route_id string, route_short_name string, route_long_name string",
        routes,
    )
    expected = []
    for (day, route_id), group in group_departures_by("route_id").items():
        trips = {row.trip_id for row in group}
        stops = {row.stop_id for row in group}
        expected.append(
            (
                day,
                route_id,
                "0" if route_id == "r0" else "long",
                len(group),
                len(trips),
                len(stops),
            )
        )
    assert collect_sorted(
        supply.route_day_supply(calls, calendar, routes_df)
    ) == sort_rows(expected)


def test_longest_gap_breaks_ties_by_earliest_start(calls, calendar):
    expected = []
    for key, group in group_departures_by("stop_id").items():
        times = sorted({row.departure_seconds for row in group})
        gaps = [(end - start, start) for start, end in pairwise(times)]
        longest_gap = max(gaps, key=lambda gap: gap[0], default=(None, None))
        span = times[-1] - times[0]
        expected.append(
            (*key, len(times), span, *longest_gap, span / len(gaps) if gaps else None)
        )
    assert collect_sorted(supply.stop_service_gaps(calls, calendar)) == sort_rows(
        expected
    )


def test_stop_day_pagination_numbers_rows_across_all_matches(calls, calendar, stop):
    matches = [row for row in compute_expected_stop_days() if row[1] == "hub"]
    page_df = catalogue.stop_days(
        calls, calendar, stop, stop_id="hub", page=Page(limit=3, offset=4)
    )
    assert collect_sorted(page_df) == [
        (position, *matches[position - 1]) for position in (5, 6, 7)
    ]


@pytest.mark.parametrize("filters", [{}, {"day": "20250231"}, {"day": "2025-05-13"}])
def test_stop_day_lookup_requires_valid_date_or_stop_id(spark, calendar, stop, filters):
    with pytest.raises(ValueError):
        catalogue.stop_days(
            make_df(spark, STOP_TIME_SCHEMA, []), calendar, stop, **filters
        )


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (1001, 0), (10, -1)])
def test_page_rejects_invalid_limit_or_offset(limit, offset):
    with pytest.raises(ValueError):
        Page(limit, offset)


@pytest.mark.parametrize(
    ("fragment", "found"),
    [("École", ["1"]), ("%", ["4"]), ("_", []), ("cOLE", ["1", "2", "3"])],
)
def test_name_search_is_literal_and_case_insensitive_for_ascii_only(
    spark, fragment, found
):
    names = [
        ("1", "ÉCOLE"),
        ("2", "école"),
        ("3", "E\N{COMBINING ACUTE ACCENT}cole"),
        ("4", "100% bus"),
    ]
    matches_df = catalogue.search_stops(
        make_df(spark, "stop_id string, stop_name string", names), fragment
    )
    assert collect_sorted(matches_df, "position", "stop_id") == list(
        enumerate(found, start=1)
    )


def test_deep_pagination_avoids_single_partition_sort(spark, small_keys_are_hot):
    page_df = Page(limit=2, offset=900).of(
        spark.range(1000).selectExpr("999 - id AS id"), "id"
    )
    assert collect_sorted(page_df) == [(901, 900), (902, 901)]
    assert "TakeOrdered" not in get_executed_plan(page_df)
