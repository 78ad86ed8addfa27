"""Tests for cleaning and loading feeds that contain deliberately invalid records."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date

import pytest

from stopgrid.model import FeedModel
from stopgrid.operators import cleaning, rules
from stopgrid.sources.schemas import (
    AGENCY,
    CALENDAR_DATES,
    ROUTES,
    SHAPES,
    STOP_TIMES,
    STOPS,
    TRANSFERS,
    TRIPS,
)
from tests.support import make_raw_lines_df, collect_dict, settings, collect_sorted

STOP_TIME_COLUMNS = (
    "trip_id stop_id stop_sequence arrival_time departure_time pickup_type"
)
VALID_FEED = {
    AGENCY: (
        "agency_id agency_name agency_timezone",
        [("op", "Operator", "Europe/Paris"), ("nameless", " ", "UTC")],
    ),
    ROUTES: (
        "route_id agency_id route_long_name route_type",
        [
            ("bus", " op ", "Bus", "03"),
            ("cable", "op", "Cable car", "6"),
            ("stray", "nameless", "Stray", "3"),
        ],
    ),
    STOPS: (
        "stop_id stop_name stop_lat stop_lon",
        [("A", "Alpha", "47", "-1"), ("lost", "Lost", "", "-1")],
    ),
    CALENDAR_DATES: ("service_id date exception_type", [("week", "20250513", "1")]),
    SHAPES: ("shape_id", [("path",)]),
    TRIPS: (
        "trip_id route_id service_id shape_id",
        [(trip, "bus", "week", "") for trip in "tuvw"],
    ),
}


def make_feed_model(spark, **files) -> FeedModel:
    overrides = {
        file: files[file.name]
        for file in (*VALID_FEED, STOP_TIMES, TRANSFERS)
        if file.name in files
    }
    return FeedModel(
        {
            file: make_raw_lines_df(spark, file, *content)
            for file, content in (VALID_FEED | overrides).items()
        }
    )


def test_clean_stops_flags_coordinates_without_dropping_rows(spark):
    expected = {
        ("46.0", "0.5"): "within_pdl_bbox",
        (" 48.6", "-2.4 "): "within_pdl_bbox",
        ("48.61", "-1"): "outside_pdl_bbox",
        ("-1.5", "47.2"): "outside_pdl_bbox",
        ("NaN", "-1"): "outside_pdl_bbox",
        ("47,2", "-1"): "invalid_coordinate",
        ("47", None): "invalid_coordinate",
    }
    flagged_df = cleaning.clean_stops(
        make_raw_lines_df(spark, STOPS, "stop_lat stop_lon", expected)
    )
    assert collect_dict(flagged_df, "line_no", "coordinate_status") == dict(
        enumerate(expected.values(), start=1)
    )


def test_stop_time_reject_reason_is_first_failed_rule(spark):
    expected = {
        ("t", "A", "5", "8:00:00", "8:00:00"): None,
        ("T", "A", "x", "late", "8:00:00"): "missing_reference",
        ("t", " ", "9", "8:00:00", "8:00:00"): "missing_reference",
        ("t", "A", "9.0", "9:00:00", "8:00:00"): "invalid_time_or_sequence",
        ("t", "A", "9", "8:61:00", "8:61:00"): "invalid_time_or_sequence",
        ("t", "A", "9", "9:00:00", "8:00:00"): "arrival_after_departure",
        ("t", "A", "05", "8:00:00", "8:00:00"): "non_increasing_sequence",
        (" t\t", "lost", "6", "7:00:00", "25:00:00"): None,
    }
    validated_df = make_feed_model(
        spark, stop_times=(STOP_TIME_COLUMNS, expected)
    ).screened_stop_times
    numbered_rows = list(enumerate(expected.items(), start=1))
    assert collect_sorted(cleaning.rejected_stop_times(validated_df)) == [
        (n, *row, reason) for n, (row, reason) in numbered_rows if reason
    ]
    assert collect_sorted(cleaning.accepted_stop_times(validated_df)) == [
        (1, "t", "week", "bus", None, "A", 5, 28800, 28800, None, None),
        (8, "t", "week", "bus", None, "lost", 6, 25200, 90000, None, None),
    ]


def test_sequence_check_matches_sequential_reference(spark, either_plan):
    rng = random.Random(2)
    stop_times = [
        (
            rng.choice("tttttuvwx"),
            rng.choice("AAAAAZ"),
            str(i // 4 + rng.randint(-9, 9)),
            "8:00:00",
            "8:00:00",
        )
        for i in range(400)
    ]
    expected, last_accepted = [], {}
    for line_no, (trip, stop, sequence, *_) in enumerate(stop_times, start=1):
        if (
            trip != "x"
            and stop == "A"
            and int(sequence) > last_accepted.get(trip, -100)
        ):
            last_accepted[trip] = int(sequence)
            expected.append((line_no,))
    validated_df = make_feed_model(
        spark, stop_times=(STOP_TIME_COLUMNS, stop_times)
    ).screened_stop_times
    assert (
        collect_sorted(cleaning.accepted_stop_times(validated_df), "line_no")
        == expected
    )


def test_skewed_trip_is_distributed_across_partitions(spark, small_keys_are_hot):
    stop_times = [
        ("t", "A", str(sequence), "8:00:00", "8:00:00") for sequence in range(400)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        validated_df = make_feed_model(
            spark, stop_times=(STOP_TIME_COLUMNS, stop_times)
        ).screened_stop_times
        partition_sizes = Counter(
            validated_df.selectExpr("spark_partition_id()", "reject_reason").collect()
        )
    assert max(partition_sizes.values()) < len(stop_times) / 3


def test_cleaning_uses_first_trip_row_and_loading_uses_first_valid_row(spark):
    trips = [
        ("corrected", "cable", "week", None),
        ("corrected", " bus", "week ", "path"),
        ("unsupported", "cable", "week", None),
        ("shapeless", "bus", "week", "unknown"),
        ("shapeless", "bus", "week", "path"),
    ]
    stop_times = [
        (trip, "A", "1", "8:00:00", "8:00:00")
        for trip in ("corrected", "unsupported", "shapeless")
    ]
    model = make_feed_model(
        spark,
        trips=("trip_id route_id service_id shape_id", trips),
        stop_times=(STOP_TIME_COLUMNS, stop_times),
    )
    cleaned_df = cleaning.accepted_stop_times(model.screened_stop_times)
    assert collect_dict(cleaned_df, "trip_id", "route_id") == {
        "corrected": "cable",
        "unsupported": "cable",
    }
    assert collect_dict(model.calls, "trip_id", "route_id") == {"corrected": "bus"}


def test_loading_rejects_cleaned_stop_times_that_violate_constraints(spark):
    cases = [
        ("A", "0", ""),
        ("A", "1", " 01"),
        ("A", "2", "4"),
        ("lost", "3", "0"),
        ("A", "4", " "),
    ]
    rows = [
        ("t", stop, sequence, "8:00:00", "8:00:00", pickup)
        for stop, sequence, pickup in cases
    ]
    model = make_feed_model(spark, stop_times=(STOP_TIME_COLUMNS, rows))
    assert collect_sorted(
        model.stop_time_lines, "line_no", "reject_reason", "pickup_type"
    ) == [
        (1, "domain:stop_sequence", None),
        (2, None, 1),
        (3, "domain:pickup_type", None),
        (4, "foreign_key:stop_id", 0),
        (5, None, None),
    ]


def test_every_row_is_loaded_or_quarantined_with_original_values(spark):
    rows = [
        ("s", "20250231", "1"),
        ("s", "20250301", "2"),
        (" s", "20250301", "1"),
        ("", "20250302", "1"),
    ]
    model = make_feed_model(
        spark, calendar_dates=("service_id date exception_type", rows)
    )
    assert collect_sorted(model.service_date) == [("s", date(2025, 3, 1), 2)]
    quarantined = collect_sorted(rules.SERVICE_DATE.dropped(model.service_date_lines))
    assert [
        (line_no, reason, tuple(json.loads(record).values()))
        for line_no, reason, record in quarantined
    ] == [
        (1, "domain:date", rows[0]),
        (3, "duplicate_key", rows[2]),
        (4, "not_null:service_id", rows[3]),
    ]


def test_foreign_keys_are_trimmed_and_must_reference_loaded_rows(spark):
    transfers = [
        (" A", "A\t", "0", ""),
        ("A", "lost", "0", ""),
        ("A", "a", "0", ""),
        ("A", "A", "2", "-1"),
    ]
    model = make_feed_model(
        spark,
        transfers=(
            "from_stop_id to_stop_id transfer_type min_transfer_time",
            transfers,
        ),
    )
    assert collect_sorted(model.route, "route_id", "agency_id", "route_type") == [
        ("bus", "op", 3)
    ]
    assert collect_sorted(model.transfer) == [("A", "A", 0, None)]


@pytest.mark.parametrize("view", ["stop_period_supply", "route_day_supply"])
def test_supply_views_are_empty_without_stop_times(spark, view):
    assert (
        getattr(
            make_feed_model(spark, stop_times=(STOP_TIME_COLUMNS, [])), view
        ).collect()
        == []
    )
