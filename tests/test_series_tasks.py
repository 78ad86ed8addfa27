"""Tests that supply series joins and deduplication use more partitions on larger feeds and return the same rows."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stopgrid.operators.keyed import TASK_INPUT_SETTING, get_shuffle_partitions
from stopgrid.plans import forecast, forecast_sql
from stopgrid.sources.schemas import CALENDAR_DATES, STOP_TIMES, STOPS, TRIPS
from stopgrid.study import StudyTables
from tests.support import (
    assert_matches_sql,
    make_raw_lines_df,
    settings,
    collect_sorted,
)
from tests.test_scaling import get_physical_plan

LARGE_FEED_CONF = {TASK_INPUT_SETTING: "1000"}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> str:
    """Write a synthetic feed with duplicate IDs. Trip ``long`` has most stop times and service ``a`` most trips."""
    stop_times = [
        ("long" if i % 3 else f"t{i % 40}", f"N:{i % 31}", f"{i % 23}:00:00")
        for i in range(900)
    ]
    trips = [("long", "b"), ("t0", None), *((f"t{trip}", "a") for trip in range(40))]
    trips += [(" t1", "a"), ("t1", "c"), (None, "a")] * 2 + [
        ("t1", "a"),
        (None, "a"),
    ] * 15
    dates = [
        ("a", "20250513"),
        ("a", "20250527"),
        ("b", "20250502"),
        ("b", "20250514"),
        ("b", "20250530"),
    ]
    stops = [
        ("N:0", "0", "0"),
        *((f"N:{stop}", "47.4", "-0.5") for stop in range(30)),
        *[("N:1", "0", "0")] * 15,
    ]
    tables = {
        STOP_TIMES: ("trip_id stop_id departure_time", stop_times),
        TRIPS: ("trip_id service_id", trips),
        CALENDAR_DATES: (
            "service_id date exception_type",
            [(*row, "1") for row in dates * 2],
        ),
        STOPS: ("stop_id stop_lat stop_lon", stops),
    }
    feed_dir = tmp_path_factory.mktemp("feed")
    for file, (columns, rows) in tables.items():
        pq.write_table(
            make_raw_lines_df(spark, file, columns, rows).toArrow(),
            feed_dir / f"{file.table_name}.parquet",
        )
    return str(feed_dir)


def get_min_shuffle_partitions(df: DataFrame, keys: str) -> int:
    """Return the smallest partition count among shuffles whose partition keys match the regex ``keys``."""
    plan = re.sub(r"#\d+L?", "", get_physical_plan(df))
    return min(map(int, re.findall(rf"hashpartitioning\((?:{keys}), (\d+)\)", plan)))


def get_service_join_partitions(df: DataFrame) -> int:
    return get_min_shuffle_partitions(df, "service_id, _lane|_key_hash, service_id")


def test_calendar_join_partitions_scale_with_feed_size(spark, feed, either_plan):
    with settings(spark, LARGE_FEED_CONF):
        scores_df = forecast.calendar_forecast_scores(spark, feed)
        assert get_service_join_partitions(scores_df) > get_shuffle_partitions(
            scores_df
        )
        assert_matches_sql(scores_df, feed, forecast_sql.CALENDAR_FORECAST_SCORES)


def test_detects_hot_services_by_trip_count_or_stop_times_per_trip(
    spark, feed, small_keys_are_hot
):
    assert StudyTables.open(spark, feed).hot_services is None
    with settings(spark, LARGE_FEED_CONF):
        assert StudyTables.open(spark, feed).hot_services == ["a", "b"]


def test_trip_sort_partitions_scale_with_feed_size(spark, feed):
    with settings(spark, LARGE_FEED_CONF):
        forecasts_df = forecast.calendar_forecasts(spark, feed)
        assert get_min_shuffle_partitions(
            forecasts_df, "trip_id"
        ) > get_shuffle_partitions(forecasts_df)
        assert_matches_sql(forecasts_df, feed, forecast_sql.CALENDAR_FORECASTS)


def test_hot_trip_deduplication_is_distributed_across_partitions(
    spark, feed, small_keys_are_hot
):
    expected = collect_sorted(StudyTables.open(spark, feed).by_service)
    with settings(spark, LARGE_FEED_CONF):
        departures_df = StudyTables.open(spark, feed).by_service
        assert get_min_shuffle_partitions(
            departures_df, "line_no"
        ) > get_shuffle_partitions(departures_df)
        assert collect_sorted(departures_df) == expected != []


def test_stop_deduplication_partitions_scale_with_feed_size(spark, feed):
    expected = collect_sorted(StudyTables.open(spark, feed).stops)
    with settings(spark, LARGE_FEED_CONF):
        stops_df = StudyTables.open(spark, feed).stops
        assert get_min_shuffle_partitions(stops_df, "stop_id") > get_shuffle_partitions(
            stops_df
        )
        assert collect_sorted(stops_df) == expected != []
        assert_matches_sql(
            forecast.forecast_by_day(spark, feed), feed, forecast_sql.FORECAST_BY_DAY
        )


def test_departure_weighting_partitions_scale_with_feed_size(spark, feed, either_plan):
    expected = collect_sorted(StudyTables.open(spark, feed).levels)
    with settings(spark, LARGE_FEED_CONF):
        levels_df = StudyTables.open(spark, feed).levels
        assert get_service_join_partitions(levels_df) > get_shuffle_partitions(
            levels_df
        )
        assert collect_sorted(levels_df) == expected != []
        errors_df = forecast.forecast_error_by_segment(spark, feed)
        assert_matches_sql(errors_df, feed, forecast_sql.FORECAST_ERROR_BY_SEGMENT)


def test_series_avoids_broadcast_and_sort_merge_joins(spark, feed, either_plan):
    with settings(spark, LARGE_FEED_CONF):
        profiles_df = forecast.recent_profiles(spark, feed)
        assert not re.search("Broadcast|SortMergeJoin", get_physical_plan(profiles_df))
        assert_matches_sql(profiles_df, feed, forecast_sql.RECENT_PROFILES)
