"""Trip-level supply metrics: route headways and vehicle requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.functions.timetable import period_of_seconds
from stopgrid.operators.keyed import has_hot_key, lookup_join, with_preceding
from stopgrid.operators.service_days import aggregate_by_date, active_service_dates


def trip_spans(calls: DataFrame) -> DataFrame:
    """Return each trip's first departure (``start_seconds``) and last arrival (``end_seconds``, null unless later)."""
    spans = calls.groupBy("trip_id", "route_id", "service_id", "direction_id").agg(
        F.min("departure_seconds").alias("start_seconds"),
        F.max("arrival_seconds").alias("end_seconds"),
    )
    return spans.withColumn(
        "end_seconds", F.expr("if(end_seconds > start_seconds, end_seconds, NULL)")
    )


def route_headways(spans: DataFrame, service_date: DataFrame) -> DataFrame:
    """Compute trip count, mean headway and mean duration by date, route, direction and start period.

    Two routes with equal daily totals differ a lot to a passenger if one of them only runs at peak times.
    ``untimed_trips`` end no later than they start. They count as trips but are excluded from the mean duration.
    """
    keys = ["route_id", "direction_id", "time_period"]
    by_service = (
        spans.withColumn("time_period", period_of_seconds(F.col("start_seconds")))
        .groupBy("service_id", *keys)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("end_seconds").isNull()).alias("untimed_trips"),
            F.min("start_seconds").alias("first_start"),
            F.max("start_seconds").alias("last_start"),
            F.sum(F.col("end_seconds") - F.col("start_seconds")).alias(
                "running_seconds"
            ),
        )
    )
    sums = dict.fromkeys(("trip_count", "untimed_trips", "running_seconds"), "sum")
    measures = {**sums, "first_start": "min", "last_start": "max"}
    return aggregate_by_date(
        by_service, active_service_dates(service_date), keys, measures
    ).selectExpr(
        "service_date",
        *keys,
        "trip_count",
        "try_divide(last_start - first_start, trip_count - 1) AS mean_headway_seconds",
        "try_divide(running_seconds, trip_count - untimed_trips) AS mean_trip_seconds",
        "untimed_trips",
    )


def peak_vehicles(
    spans: DataFrame, service_date: DataFrame, route: DataFrame
) -> DataFrame:
    """Return the peak number of concurrent trips and the second it is first reached, per date, agency and mode.

    This is the minimum fleet size the timetable requires. Trip end times are exclusive, so a vehicle is available
    the second its trip ends. ``untimed_trips``, which end no later than they start, need no vehicle. Start and end
    events are aggregated per second before the running total is computed.
    """
    fleet_keys = ["agency_id", "route_type"]
    events = "stack(2, start_seconds, 1, coalesce(end_seconds, start_seconds), -1) AS (second, change)"
    deltas = (
        lookup_join(spans, route.select("route_id", *fleet_keys), "route_id")
        .selectExpr("*", events)
        .groupBy("service_id", *fleet_keys, "second")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change = 1 AND end_seconds IS NULL) AS untimed"),
        )
    )
    concurrent_trips = F.sum("change").over(
        Window.partitionBy("service_date", *fleet_keys).orderBy("second")
    )
    return (
        aggregate_by_date(
            deltas,
            active_service_dates(service_date),
            [*fleet_keys, "second"],
            {"change": "sum", "untimed": "sum"},
        )
        .withColumn("vehicles", concurrent_trips)
        .groupBy("service_date", *fleet_keys)
        .agg(
            F.max("vehicles").alias("vehicles"),
            F.expr("max_by(second, struct(vehicles, -second)) AS peak_seconds"),
            F.sum("untimed").alias("untimed_trips"),
        )
    )


def block_conflicts(
    spans: DataFrame, service_date: DataFrame, trip: DataFrame
) -> DataFrame:
    """Find trips that overlap an earlier trip in the same vehicle block on the same service date.

    Each is reported once, against the ``earlier_trip_id`` that ends last, which avoids a self-join. Ties on start
    or end time are broken by trip ID. End times are exclusive, so back-to-back trips do not conflict.
    Trips without a block, and those that end no later than they start, are ignored.
    """
    blocks = trip.filter("block_id IS NOT NULL").select("trip_id", "block_id")
    timed_trips = spans.filter("end_seconds IS NOT NULL").join(blocks, "trip_id")
    dated_trips = with_preceding(
        lookup_join(timed_trips, active_service_dates(service_date), "service_id"),
        "earlier",
        F.max,
        F.struct("end_seconds", "trip_id"),
        keys=["block_id", "service_date"],
        order=["start_seconds", "trip_id"],
        hot=has_hot_key(blocks, "block_id"),
    )
    return dated_trips.filter("start_seconds < earlier.end_seconds").selectExpr(
        "service_date",
        "block_id",
        "trip_id",
        "start_seconds",
        "earlier.trip_id AS earlier_trip_id",
        "least(end_seconds, earlier.end_seconds) - start_seconds AS overlap_seconds",
    )
