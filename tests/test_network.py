"""Check graph searches and distance calculations against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations, pairwise
from unittest.mock import Mock
from unittest.mock import Mock

import pytest

from stopgrid.operators import geometry, interchanges, journeys
from stopgrid.sources.schemas import SHAPES
from tests.support import make_df, make_raw_lines_df, collect_dict, collect_sorted

SERVICE_DATE = date(2025, 5, 13)
STOP_IDS = [f"s{number:02d}" for number in range(25)]
TRANSFER_SCHEMA = (
    "from_stop_id string, to_stop_id string, transfer_type int, min_transfer_time int"
)
STOP_TIME_SCHEMA = (
    "trip_id string, service_id string, stop_sequence int, stop_id string, arrival_seconds int, departure_seconds int, "
    "pickup_type int, drop_off_type int"
)


def generate_random_timetable() -> tuple[list[dict], list[tuple]]:
    """Generate stop times and transfers for one long trip and several short ones. Times may decrease within a trip."""
    rng, calls = random.Random(4), []
    for trip, num_stops in enumerate([14, 4, 4, 4, 4, 4, 4, 4]):
        arrival_seconds = rng.randrange(0, 3000) if trip else 0
        for sequence in range(num_stops):
            arrival_seconds += rng.randrange(-100, 400)
            calls.append(
                {
                    "trip_id": f"t{trip}",
                    "service_id": "cancelled" if trip == 1 else "running",
                    "stop_sequence": sequence,
                    "stop_id": rng.choice(STOP_IDS[:-1]),
                    "arrival_seconds": arrival_seconds,
                    "departure_seconds": arrival_seconds + 30,
                    "pickup_type": rng.choice([None, 0, 0, 0, 2, 1]),
                    "drop_off_type": rng.choice([None, 0, 0, 0, 3, 1]),
                }
            )
    transfers = [
        (*rng.choices(STOP_IDS[:-1], k=2), rng.randrange(4), rng.choice([None, 90]))
        for _ in range(12)
    ]
    return calls, transfers


CALLS, TRANSFERS = generate_random_timetable()
ORIGIN = CALLS[5]["stop_id"]


def compute_expected_min_costs(
    initial_cost: int, cost_after_ride, cost_after_walk
) -> dict[str, int]:
    """Return the minimum cost to each reachable stop by repeatedly relaxing all rides and transfers (Bellman-Ford)."""
    rides = [
        (src, dst)
        for src, dst in combinations(CALLS, 2)
        if src["trip_id"] == dst["trip_id"] and src["service_id"] == "running"
        if src["pickup_type"] != 1 and dst["drop_off_type"] != 1
    ]
    costs = dict.fromkeys(STOP_IDS, math.inf) | {ORIGIN: initial_cost}
    for _ in CALLS:
        for src, dst in rides:
            costs[dst["stop_id"]] = min(
                costs[dst["stop_id"]], cost_after_ride(costs[src["stop_id"]], src, dst)
            )
        for from_stop, to_stop, transfer_type, walk_seconds in TRANSFERS:
            if transfer_type != 3:
                costs[to_stop] = min(
                    costs[to_stop], cost_after_walk(costs[from_stop], walk_seconds or 0)
                )
    return {stop: cost for stop, cost in costs.items() if cost < math.inf}


@pytest.fixture(scope="module")
def network(spark):
    calendar_rows = [
        ("running", SERVICE_DATE, 1),
        ("cancelled", SERVICE_DATE, 2),
        ("cancelled", date(2025, 5, 14), 1),
    ]
    calendar_df = make_df(
        spark, "service_id string, service_date date, exception_type int", calendar_rows
    )
    stops_df = make_df(spark, "stop_id string", zip(STOP_IDS))
    transfers_df = make_df(spark, TRANSFER_SCHEMA, TRANSFERS)
    return journeys.DayNetwork.on(
        SERVICE_DATE,
        make_df(spark, STOP_TIME_SCHEMA, CALLS),
        calendar_df,
        stops_df,
        transfers_df,
    )


def test_fewest_rides(network):
    expected = compute_expected_min_costs(
        0, lambda rides, *_: rides + 1, lambda rides, _: rides
    )
    assert max(expected.values()) > 1
    assert (
        collect_dict(journeys.fewest_rides(network, ORIGIN), "stop_id", "rides")
        == dict.fromkeys(STOP_IDS) | expected
    )


def test_earliest_arrivals(network, either_plan):
    def get_arrival_time(time, src, dst):
        return (
            dst["arrival_seconds"]
            if time <= src["departure_seconds"] <= dst["arrival_seconds"]
            else math.inf
        )

    expected = compute_expected_min_costs(
        300, get_arrival_time, lambda time, seconds: time + seconds
    )
    assert len(expected) > 5
    assert (
        collect_dict(
            journeys.earliest_arrivals(network, ORIGIN, 300),
            "stop_id",
            "arrival_seconds",
        )
        == expected
    )


def test_long_transfer_chain_needs_single_pass_over_calls(spark, network, monkeypatch):
    stop_ids = [f"w{i}" for i in range(31)]
    edges = [(*pair, 10) for pair in pairwise(stop_ids)]
    walks_df = make_df(
        spark, "stop_id string, to_stop_id string, walk_seconds int", edges
    )
    walk_network = journeys.DayNetwork(
        make_df(spark, "stop_id string", zip(stop_ids)), network.calls, walks_df
    )
    with_preceding_spy = Mock(wraps=journeys.with_preceding)
    monkeypatch.setattr(journeys, "with_preceding", with_preceding_spy)
    arrivals = collect_dict(
        journeys.earliest_arrivals(walk_network, "w0", 0), "stop_id", "arrival_seconds"
    )
    assert arrivals == {stop: 10 * i for i, stop in enumerate(stop_ids)}
    assert with_preceding_spy.call_count == 1


def test_earliest_arrivals_is_empty_for_unknown_origin(network):
    assert journeys.earliest_arrivals(network, "nowhere", 0).collect() == []


def test_transfer_clusters_match_connected_components(spark):
    rng = random.Random(5)
    stop_ids = [f"{'AB'[i % 2]}:{i}" for i in range(120)]
    rng.shuffle(stop_ids)
    transfers = [
        (from_stop, to_stop, 0, None) for from_stop, to_stop in pairwise(stop_ids[:40])
    ]
    transfers += [(stop_ids[40], spoke, 2, None) for spoke in stop_ids[40:70]]
    transfers += [
        (*rng.choices(stop_ids[70:], k=2), rng.randrange(4), None) for _ in range(30)
    ]

    labels = {stop: stop for stop in stop_ids}
    for from_stop, to_stop, transfer_type, _ in transfers:
        if transfer_type != 3:
            min_label, max_label = sorted([labels[from_stop], labels[to_stop]])
            labels = {
                stop: min_label if label == max_label else label
                for stop, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    network_counts = Counter(
        label for label, _ in {(label, stop[0]) for stop, label in labels.items()}
    )

    stops_df = make_df(spark, "stop_id string", zip(stop_ids))
    transfers_df = make_df(spark, TRANSFER_SCHEMA, transfers)
    expected = sorted(
        (stop_id, label, cluster_sizes[label], network_counts[label])
        for stop_id, label in labels.items()
    )
    assert (
        collect_sorted(interchanges.transfer_clusters(stops_df, transfers_df))
        == expected
    )


@pytest.mark.parametrize("stretch_points", [3, geometry.POINTS_PER_SEGMENT])
def test_shape_length_is_independent_of_segment_size(spark, stretch_points):
    points = [
        ("meridian", str(step / 10), "5", str(2 * step - 7))
        for step in reversed(range(11))
    ]
    points += [
        ("meridian", "80", "5", "1"),
        ("meridian", "NaN", "5", "2"),
        ("dot", "1", "1", "1"),
    ]
    shapes_df = make_raw_lines_df(
        spark, SHAPES, "shape_id shape_pt_lat shape_pt_lon shape_pt_sequence", points
    )
    lengths = collect_dict(
        geometry.shape_lengths(shapes_df, stretch_points), "shape_id", "length_km"
    )
    assert lengths == {"meridian": pytest.approx(6371 * math.pi / 180)}


def test_search_iterations_do_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        journeys, "materialize", materialize_spy := Mock(wraps=journeys.materialize)
    )
    calls_df = make_df(
        spark,
        STOP_TIME_SCHEMA,
        [("t", "s", 1, "a", 5, 5, 0, 0), ("t", "s", 2, "b", 9, 9, 0, 0)],
    )
    calendar_df = make_df(
        spark,
        "service_id string, service_date date, exception_type int",
        [("s", SERVICE_DATE, 1)],
    )
    stops_df = make_df(spark, "stop_id string", zip("abcd"))
    transfers_df = make_df(spark, TRANSFER_SCHEMA, [("b", "c", 2, 60)])
    arrivals_df = journeys.earliest_arrivals(
        journeys.DayNetwork.on(
            SERVICE_DATE, calls_df, calendar_df, stops_df, transfers_df
        ),
        "a",
        1,
    )
    assert collect_sorted(arrivals_df) == [("a", 1, 0), ("b", 9, 8), ("c", 69, 68)]
    for invocation in materialize_spy.call_args_list:
        assert (
            "Broadcast"
            not in invocation.args[0]._jdf.queryExecution().executedPlan().toString()
        )
