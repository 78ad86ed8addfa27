"""Tests that the optimizations limiting shuffle, broadcast and task sizes on large feeds apply and preserve results."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date, timedelta
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from stopgrid.forecasting import boosting
from stopgrid.model import FeedModel
from stopgrid.operators import (
    cleaning,
    connections,
    grid,
    journeys,
    keyed,
    published_supply,
    supply,
)
from stopgrid.operators.supply_patterns import approx_supply_quantiles
from stopgrid.settings import DEFAULT_STUDY
from stopgrid.sources.schemas import STOP_TIMES, TRIPS
from stopgrid.sources.scratch import materialize
from stopgrid.warehouse import VIEWS, Warehouse
from tests.support import (
    make_df,
    sort_rows,
    make_raw_lines_df,
    settings,
    collect_sorted,
)
from tests.test_forecasting import make_modelling_table
from tests.test_network import STOP_TIME_SCHEMA, TRANSFER_SCHEMA

SERVICE_DATE = date(2025, 5, 13)
CALENDAR_SCHEMA = "service_id string, service_date date, exception_type int"
SMALL_TASK_CONF = {"spark.stopgrid.inputBytesPerTask": "100"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spy(monkeypatch, target, name: str) -> Mock:
    mock = Mock(wraps=getattr(target, name))
    monkeypatch.setattr(target, name, mock)
    return mock


def get_max_shuffle_partitions(df: DataFrame, key: str) -> int:
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\)", get_physical_plan(df)
            ),
        ),
        default=0,
    )


@pytest.fixture
def warehouse(spark, output) -> Warehouse:
    """Build a warehouse with one trip that serves two stops on thirty dates."""
    result = Warehouse(output)
    trip_schema = "trip_id string, route_id string, service_id string, shape_id string, direction_id int"
    route_schema = "route_id string, agency_id string, route_short_name string, route_long_name string"
    tables = {
        "agency": ("agency_id string", [("g",)]),
        "route": (route_schema, [("r", "g", "1", "Ring")]),
        "stop": (
            "stop_id string, stop_name string, coordinate_status string",
            [("a", "A", None), ("b", "B", None)],
        ),
        "service": ("service_id string", [("s",)]),
        "service_date": (
            CALENDAR_SCHEMA,
            [("s", SERVICE_DATE + timedelta(day), 1) for day in range(30)],
        ),
        "shape": ("shape_id string", []),
        "trip": (
            f"{trip_schema}, wheelchair_accessible int",
            [("t", "r", "s", None, 0, 0)],
        ),
        "transfer": (TRANSFER_SCHEMA, []),
        "weather_observation": (
            "observed_at string, latitude double, longitude double, temperature_c double",
            [],
        ),
    }
    for name, (schema, rows) in tables.items():
        result.store(name, make_df(spark, schema, rows).coalesce(1))
    stop_times = [("t", "s", 1, "a", 0, 0, 0, 0), ("t", "s", 2, "b", 9, 9, 0, 0)]
    result.store(
        "stop_time", make_df(spark, STOP_TIME_SCHEMA, stop_times).drop("service_id")
    )
    for name, view in VIEWS.items():
        result.store(name, view.figures(result.calls, result["service_date"]))
    return result


@pytest.mark.parametrize(
    "busy_stop_calls", [0, 100, 10_000], ids=["all_busy", "hub_busy", "none_busy"]
)
def test_transfer_waits_match_brute_force_without_shuffling_by_date(
    spark, busy_stop_calls
):
    rng = random.Random(3)
    stops = ["hub", "a", "b", "c", "unserved"]
    dates = {
        service: {SERVICE_DATE + timedelta(day) for day in rng.sample(range(80), 25)}
        for service in "uvwxyz"
    }
    stop_times = []
    for trip, sequence in product(range(60), range(4)):
        stop, arrival = rng.choice(["hub"] * 4 + stops[:4]), 60 * rng.randrange(6)
        times = (arrival, arrival + rng.choice([0, 60]))
        boarding_types = rng.choices([None, 0, 0, 1], k=2)
        stop_times.append(
            (f"t{trip}", "uvwxyz"[trip % 6], sequence, stop, *times, *boarding_types)
        )
    transfers = [
        (*stop_pair, rng.randrange(3), rng.choice([None, 0, 60, 90]))
        for stop_pair in product(stops, stops)
    ]

    waits = defaultdict(list)
    for (from_stop, to_stop, transfer_type, min_wait), day in product(
        transfers, set().union(*dates.values())
    ):
        active_rows = [row for row in stop_times if day in dates[row[1]]]
        departures = [
            (row[0], row[5]) for row in active_rows if row[3] == to_stop and row[6] != 1
        ]
        for trip, arrival in (
            (row[0], row[4])
            for row in active_rows
            if row[3] == from_stop and row[7] != 1
        ):
            candidates = [
                t - arrival
                for to_trip, t in departures
                if to_trip != trip and t >= arrival + (min_wait or 0)
            ]
            waits[day, from_stop, to_stop, transfer_type].append(
                (arrival, min(candidates, default=None))
            )
    expected = []
    for key, arrivals in waits.items():
        unmatched = [arrival for arrival, wait in arrivals if wait is None]
        durations = [wait for _, wait in arrivals if wait is not None]
        stats = (
            (min(durations), sum(durations) / len(durations), max(durations))
            if durations
            else (None, None, None)
        )
        expected.append(
            (*key, len(arrivals), len(unmatched), min(unmatched, default=None), *stats)
        )

    calendar_df = make_df(
        spark,
        CALENDAR_SCHEMA,
        [(service, day, 1) for service in dates for day in dates[service]],
    )
    tables = (
        make_df(spark, STOP_TIME_SCHEMA, stop_times),
        calendar_df,
        make_df(spark, TRANSFER_SCHEMA, transfers),
    )
    result_df = connections.transfer_waits(*tables, busy_stop_calls)
    assert not re.search(r"Exchange .*service_date", get_physical_plan(result_df))
    assert collect_sorted(result_df) == sort_rows(expected)


def test_boosting_aggregates_dates_with_same_fold_membership(spark):
    table = make_modelling_table(spark)
    folds = table.timeline.folds
    train_df = table.rows.filter(table.timeline.holdout.learns)
    agg_df = materialize(
        boosting._aggregate_weighted_rows(
            boosting._encode_features(train_df, train_df, 32), folds
        )
    )
    assert agg_df.select("service_date").distinct().count() == len(folds) + 1
    for predicate in (
        predicate for fold in folds for predicate in (fold.learns, fold.scores)
    ):
        assert (
            agg_df.filter(predicate).agg(F.sum("weight")).first()[0]
            == train_df.filter(predicate).count()
        )


def test_trip_join_scales_partitions_and_distributes_hot_key(spark, small_keys_are_hot):
    rows = [
        (" hot " if i % 2 else f"t{i % 9}", f"s{i % 50}", f"{i % 24}:00:00")
        for i in range(400)
    ]
    stop_times_df = materialize(
        make_raw_lines_df(
            spark, STOP_TIMES, "trip_id stop_id departure_time", rows
        ).coalesce(1)
    )
    trips_df = make_raw_lines_df(
        spark,
        TRIPS,
        "trip_id service_id",
        [("hot", "a"), ("hot", "b"), ("t1", "b"), ("t2", None)],
    )
    expected = collect_sorted(
        published_supply.service_stop_departures(stop_times_df, trips_df)
    )
    with settings(spark, SMALL_TASK_CONF):
        boardings_df = published_supply.boardings(stop_times_df, trips_df)
        assert (
            collect_sorted(
                published_supply.service_stop_departures(stop_times_df, trips_df)
            )
            == expected
        )
    assert get_max_shuffle_partitions(
        boardings_df, "trip_id"
    ) > keyed.get_shuffle_partitions(boardings_df)
    assert (
        max(
            count
            for _, count in boardings_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 50
    )


def test_series_and_quantile_partitions_scale_with_input_size(spark):
    schema = "service_id string, stop_id string, time_period string, departures bigint"
    rows = [("s", f"N:{stop}", "midday", stop) for stop in range(9)]
    departures_df = materialize(make_df(spark, schema, rows).coalesce(1))
    stops_df = departures_df.selectExpr(
        "stop_id", "47.4D AS stop_lat", "-0.5D AS stop_lon"
    )
    active_dates_df = make_df(
        spark, "service_id string, service_date date", [("s", SERVICE_DATE)]
    )
    expected_df = grid.supply_series(
        departures_df, active_dates_df, stops_df, DEFAULT_STUDY
    )
    with settings(spark, SMALL_TASK_CONF):
        series_df = grid.supply_series(
            departures_df, active_dates_df, stops_df, DEFAULT_STUDY
        )
    assert collect_sorted(series_df) == collect_sorted(expected_df) != []
    assert get_max_shuffle_partitions(
        approx_supply_quantiles(series_df, DEFAULT_STUDY), "stop_id"
    ) > keyed.get_shuffle_partitions(series_df)


def test_relax_costs_does_not_broadcast_best_costs(spark, monkeypatch):
    materialize_spy = spy(monkeypatch, journeys, "materialize")
    reached_df = make_df(
        spark, "stop_id string, cost bigint", [("kept", 3), ("lowered", 3)]
    )
    best_costs_df = make_df(
        spark,
        "stop_id string, cost bigint",
        [("kept", 9), ("settled", 1), ("untouched", 1)],
    )
    candidates_df = make_df(
        spark,
        "stop_id string, offer bigint",
        [("kept", 3), ("lowered", 2), ("settled", 1), ("new", 5)],
    )
    improved_df = journeys._relax_costs(reached_df, candidates_df, best_costs_df)
    assert collect_sorted(improved_df) == [
        ("kept", 3, False),
        ("lowered", 2, True),
        ("new", 5, True),
    ]
    assert "Broadcast" not in get_physical_plan(materialize_spy.call_args.args[0])


def test_cleaning_keeps_raw_text_only_for_noncanonical_rows_and_quarantines_original_values(
    spark,
):
    canonical = [
        ("t", "a", "1", "07:05:09", "25:00:00"),
        ("t", "unknown", "-3", "00:00:00", "99:59:59"),
    ]
    times = [
        "7:05:09",
        " 7:05:09",
        "07:05:9 ",
        "007:5:09",
        "100:00:00",
        "07:65:00",
        None,
    ]
    noncanonical = [
        ("t", "a", "1", *pair)
        for time in times
        for pair in ((time, "08:00:00"), ("06:00:00", time))
    ]
    noncanonical += [
        (*ids, "08:00:00", "08:00:00")
        for ids in ((" t", "a", "1"), ("t", "", "1"), ("t", "unloaded", "+01"))
    ]
    columns = "trip_id stop_id stop_sequence arrival_time departure_time"
    stop_times_df = make_raw_lines_df(
        spark, STOP_TIMES, columns, canonical + noncanonical
    )
    assert cleaning._parse_stop_times(stop_times_df).filter(
        "raw IS NULL"
    ).count() == len(canonical)

    empty_trips_df = keyed.with_key_hash(
        make_df(spark, "trip_id string, usable_trip string, last_sequence int", []),
        "trip_id",
    )
    stop_ids_df = make_df(
        spark,
        "stop_id string, loaded boolean",
        [("a", True), ("unloaded", False), (None, False)],
    )
    validated_df = cleaning.validate_stop_times(
        stop_times_df, empty_trips_df, stop_ids_df, {"trip_id": [], "stop_id": []}
    )
    assert collect_sorted(
        cleaning.rejected_stop_times(validated_df), *columns.split()
    ) == sort_rows(canonical + noncanonical)
    expected_stop_flags = {
        ("a", True),
        ("unloaded", False),
        ("unknown", None),
        (None, None),
    }
    assert (
        set(collect_sorted(validated_df, "stop_id", "stop_id_known"))
        == expected_stop_flags
    )


def test_shared_model_validates_trips_once(spark, small_feed):
    model = FeedModel.open(spark, small_feed, shared=True)
    assert not [
        file
        for df in (model.trip, model.trip_index)
        for file in df.inputFiles()
        if "gtfs_" in file
    ]


def test_date_expansion_partitions_scale_with_input_size(spark):
    stop_times_df = materialize(
        make_df(
            spark,
            f"route_id string, {STOP_TIME_SCHEMA}",
            [("r", "t", "s", 1, "a", 5, 5, 0, 0)],
        )
    )
    with settings(spark, SMALL_TASK_CONF):
        metrics_df = supply.stop_day_figures(
            stop_times_df, make_df(spark, CALENDAR_SCHEMA, [("s", SERVICE_DATE, 1)])
        )
    assert get_max_shuffle_partitions(
        metrics_df, "stop_id"
    ) > keyed.get_shuffle_partitions(metrics_df)
    assert collect_sorted(metrics_df) == [(SERVICE_DATE, "a", 1, 1, 5, 5)]
