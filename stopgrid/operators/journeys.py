"""Find the stops reachable from an origin on a given date, with any number of transfers.

Both searches track the lowest known cost per stop. Each iteration expands the frontier of newly improved stops
by one ride, then follows transfers transitively without rescanning the calls. Rides are computed as a running
minimum over each trip's calls, which avoids a self-join. The search ends when no cost improves.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.functions.timetable import is_pickup_drop_off_allowed
from stopgrid.operators.interchanges import possible_transfers
from stopgrid.operators.keyed import (
    has_hot_key,
    lookup_join,
    repeated_lookup,
    union_all,
    with_preceding,
)
from stopgrid.operators.service_days import active_service_dates
from stopgrid.sources.scratch import materialize, materialize_all


@dataclass(frozen=True)
class DayNetwork:
    """The transit network for one date: stops, calls of active trips, and transfers with their ``walk_seconds``."""

    stop: DataFrame
    calls: DataFrame
    walks: DataFrame

    @classmethod
    def on(
        cls,
        day: date,
        calls: DataFrame,
        service_date: DataFrame,
        stop: DataFrame,
        transfer: DataFrame,
    ) -> DayNetwork:
        services = active_service_dates(service_date).filter(
            F.col("service_date") == day
        )
        calls = lookup_join(calls, services, "service_id", "left_semi").select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "arrival_seconds",
            "departure_seconds",
            is_pickup_drop_off_allowed(F.col("pickup_type")).alias("can_board"),
            is_pickup_drop_off_allowed(F.col("drop_off_type")).alias("can_alight"),
        )
        walks = possible_transfers(transfer).selectExpr(
            "from_stop_id AS stop_id",
            "to_stop_id",
            "coalesce(min_transfer_time, 0) AS walk_seconds",
        )
        return cls(*materialize_all(stop.select("stop_id"), calls, walks))


def fewest_rides(network: DayNetwork, origin: str) -> DataFrame:
    """Return the minimum number of rides from ``origin`` to each stop, ignoring times, or null if unreachable."""
    best_costs = _find_lowest_costs(
        network,
        origin,
        0,
        board=F.col("cost") + 1,
        alight=F.col("aboard"),
        walk=F.col("cost"),
    )
    return network.stop.join(best_costs, "stop_id", "left").select(
        "stop_id", F.col("cost").cast("int").alias("rides")
    )


def earliest_arrivals(
    network: DayNetwork, origin: str, start_seconds: int
) -> DataFrame:
    """Return the earliest arrival time at each reachable stop, starting from ``origin`` at ``start_seconds``."""
    time = F.col("cost")
    arrival = F.col("arrival_seconds")
    departure = F.col("departure_seconds")
    best_costs = _find_lowest_costs(
        network,
        origin,
        start_seconds,
        board=F.when(departure >= time, departure),
        # Times are not always monotonic within a trip, so exclude arrivals earlier than the boarding time.
        alight=F.when(arrival >= F.col("aboard"), arrival),
        walk=time + F.col("walk_seconds"),
    )
    return best_costs.select(
        "stop_id",
        time.alias("arrival_seconds"),
        (time - start_seconds).alias("travel_seconds"),
    )


def _find_lowest_costs(
    network: DayNetwork,
    origin: str,
    start: int,
    *,
    board: Column,
    alight: Column,
    walk: Column,
) -> DataFrame:
    """Return the lowest ``cost`` for each reachable stop.

    ``board`` maps the ``cost`` at a stop to the cost after boarding, or null if the departure is missed.
    ``alight`` maps ``aboard``, the minimum boarding cost over the trip's preceding calls, to the cost after
    alighting. ``walk`` is the cost after a transfer.
    """
    has_hot_trip = has_hot_key(network.calls, "trip_id")

    def expand_rides(frontier: DataFrame) -> DataFrame:
        boardings = lookup_departures(frontier).withColumn("boards", board)
        boardings = boardings.filter("boards IS NOT NULL").select(
            "trip_id", "stop_sequence", "boards"
        )
        arrivals = lookup_arrivals(boardings.select("trip_id").distinct())
        # Within a call, sort alighting before boarding.
        order = ["stop_sequence", F.col("boards").isNotNull()]
        calls = union_all([arrivals, boardings])
        calls = with_preceding(
            calls,
            "aboard",
            F.min,
            F.col("boards"),
            keys=["trip_id"],
            order=order,
            hot=has_hot_trip,
        )
        return (
            calls.filter("can_alight")
            .select("stop_id", alight.alias("offer"))
            .filter("offer IS NOT NULL")
        )

    def expand_transfers(frontier: DataFrame) -> DataFrame:
        return lookup_transfers(frontier).select(
            F.col("to_stop_id").alias("stop_id"), walk.alias("offer")
        )

    candidates = network.stop.filter(F.col("stop_id") == origin).withColumn(
        "offer", F.lit(start).cast("bigint")
    )
    best_costs = candidates.toDF("stop_id", "cost").limit(0)
    with (
        repeated_lookup(
            network.calls.filter("can_board").drop("arrival_seconds"), "stop_id"
        ) as lookup_departures,
        repeated_lookup(
            network.calls.filter("can_alight").drop("departure_seconds"), "trip_id"
        ) as lookup_arrivals,
        repeated_lookup(network.walks, "stop_id") as lookup_transfers,
    ):
        while True:
            improved = _relax_costs(best_costs.limit(0), candidates, best_costs)
            if improved.isEmpty():
                return best_costs
            while not (transfer_frontier := improved.filter("fresh")).isEmpty():
                improved = _relax_costs(
                    improved, expand_transfers(transfer_frontier), best_costs
                )
            best_costs = materialize(
                union_all([best_costs, improved])
                .groupBy("stop_id")
                .agg(F.min("cost").alias("cost"))
            )
            candidates = expand_rides(improved)


def _relax_costs(
    improved: DataFrame, candidates: DataFrame, best_costs: DataFrame
) -> DataFrame:
    """Update this iteration's ``improved`` stops with candidates cheaper than both them and ``best_costs``.

    Updated rows are flagged ``fresh``. A union and one aggregation avoid re-broadcasting ``best_costs`` at every step.
    """
    min_costs = union_all(
        [improved.selectExpr("stop_id", "cost AS known"), candidates, best_costs]
    ).groupBy("stop_id")
    min_costs = min_costs.agg(
        *(F.min(name).alias(name) for name in ("known", "offer", "cost"))
    )
    updated = min_costs.filter("cost IS NULL OR least(known, offer) < cost")
    fresh_flag_sql = "known IS NULL OR offer < known AS fresh"
    return materialize(
        updated.selectExpr("stop_id", "least(known, offer) AS cost", fresh_flag_sql)
    )
