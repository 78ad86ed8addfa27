"""Check the built-in queries against their reference SQL and inspect their physical plans."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pytest
from stopgrid.plans import (
    catalogue,
    editions,
    holdout,
    network,
    study,
    study_sql,
    supply,
    supply_sql,
)
from stopgrid.settings import MAIN_INTERCHANGE
from stopgrid.sources.schemas import STOP_TIMES
from tests.support import get_executed_plan, run_sql, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize(
    "query", [supply.stop_period_supply, study.supply_grid], ids=name_of
)
def test_core_plans_avoid_forced_broadcast_single_partition_and_python_udfs(
    spark, small_feed, query
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(query(spark, small_feed))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_stop_lookup_materializes_only_requested_stop(spark, small_feed):
    result_df = catalogue.stop_day_lookup(
        spark, small_feed, {"only": {"stop_id": MAIN_INTERCHANGE}}
    )
    materialized_df = spark.read.parquet(
        *(file for file in result_df.inputFiles() if "gtfs_" not in file)
    )
    assert materialized_df.select("stop_id").distinct().collect() == [
        (MAIN_INTERCHANGE,)
    ]


def test_daily_departures_prunes_stop_times_scan_to_four_columns(spark, small_feed):
    plan = get_executed_plan(study.daily_departures(spark, small_feed))
    scans = {
        re.sub(r"#\d+L?", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    }
    assert {scan for scan in scans if "departure_time" in scan} == {
        "trip_id,departure_time,stop_id,pickup_type"
    }


def test_approx_coverage_is_within_five_percent(spark, medium_feed):
    estimates = {
        row.service_date: row
        for row in supply.approx_daily_coverage(spark, medium_feed).collect()
    }
    exact_rows = run_sql(medium_feed, supply_sql.EXACT_DAILY_COVERAGE).to_pylist()
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["service_date"]]
        assert estimate.planned_departures == expected["planned_departures"]
        for metric in ("stops", "routes", "trips"):
            assert estimate[f"approx_{metric}"] == pytest.approx(
                expected[metric], rel=0.05
            )


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, medium_feed
):
    quantiles_df = study.approx_supply_quantiles(spark, medium_feed)
    estimates = {(row.network, row.day_type): row for row in quantiles_df.collect()}
    groups = run_sql(medium_feed, study_sql.SORTED_STOP_DAY_TOTALS).to_pylist()
    assert len(estimates) == len(groups)
    for group in groups:
        estimate = estimates[group["network"], group["day_type"]]
        totals = group["totals"]
        assert estimate.stop_days == len(totals)
        rank_tolerance = 0.01 * len(totals) + 1
        for percentile in (10, 50, 90, 99):
            value = estimate[f"p{percentile}"]
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(totals)
                <= max_rank + rank_tolerance
            )
