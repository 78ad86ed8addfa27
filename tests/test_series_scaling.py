"""Tests that the number of departures per task in the study's series stays bounded as the feed grows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from stopgrid.operators.keyed import get_shuffle_partitions
from stopgrid.plans import forecast
from stopgrid.sources.schemas import CALENDAR_DATES, STOP_TIMES, STOPS, TRIPS
from stopgrid.study import StudyTables
from tests.support import make_raw_lines_df, settings, collect_sorted
from tests.test_scaling import (
    SMALL_TASK_CONF,
    get_max_shuffle_partitions,
    get_physical_plan,
)

LARGE_FEED_CONF = {**SMALL_TASK_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
QUERIES = [
    forecast.bridge_day_ratios,
    forecast.calendar_forecast_scores,
    forecast.calendar_forecasts,
    forecast.forecast_by_day,
    forecast.forecast_error_by_segment,
    forecast.recent_profiles,
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> str:
    stop_times = [(f"t{i % 3}", f"N:{i % 5}", f"{i % 24}:00:00") for i in range(200)]
    tables = {
        STOP_TIMES: ("trip_id stop_id departure_time", stop_times),
        TRIPS: ("trip_id service_id", [("t0", "a"), ("t1", "a"), ("t2", "b")]),
        CALENDAR_DATES: (
            "service_id date exception_type",
            [("a", "20250513", "1"), ("b", "20250502", "1")],
        ),
        STOPS: (
            "stop_id stop_lat stop_lon",
            [(f"N:{stop}", "47.4", "-0.5") for stop in range(4)],
        ),
    }
    feed_dir = tmp_path_factory.mktemp("feed")
    for file, (columns, rows) in tables.items():
        make_raw_lines_df(spark, file, columns, rows).coalesce(1).write.parquet(
            str(feed_dir / f"{file.table_name}.parquet")
        )
    return str(feed_dir)


def sorts_by_service(df: DataFrame) -> bool:
    return bool(re.search(r"Sort \[.*service_id", get_physical_plan(df)))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_departure_aggregation_scales_partitions_without_sorting(
    spark, feed, monkeypatch, query
):
    monkeypatch.setattr(StudyTables, "_share", lambda _, df: df)
    with settings(spark, LARGE_FEED_CONF):
        result_df = query(spark, feed)
        assert get_max_shuffle_partitions(
            result_df, "service_id"
        ) > get_shuffle_partitions(result_df)
        assert not sorts_by_service(result_df)


def test_service_levels_match_without_sorting_materialized_departures(
    spark, feed, monkeypatch
):
    expected = collect_sorted(StudyTables.open(spark, feed).levels)
    tables = StudyTables.open(spark, feed, shared=True)
    assert tables.by_service.inputFiles()
    monkeypatch.setattr(StudyTables, "_share", lambda _, df: df)
    with settings(spark, LARGE_FEED_CONF):
        assert not sorts_by_service(tables.levels)
        assert collect_sorted(tables.levels) == expected != []
