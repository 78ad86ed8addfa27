"""Compute passenger wait times for each transfer.

One row per arrival, transfer and date is far too much data to shuffle. Instead, transfers are partitioned, each
partition receives the calls at its stops with their day patterns, and dates are expanded inside the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopgrid.functions.timetable import TRANSFER_IMPOSSIBLE, is_pickup_drop_off_allowed
from stopgrid.operators.keyed import (
    preceding_rows_window,
    lookup_join,
    get_shuffle_partitions,
    repartition_for_fanout,
    union_all,
)
from stopgrid.operators.service_days import (
    BLOCK_DAYS,
    explode_day_patterns,
    active_service_dates,
    with_day_patterns,
)
from stopgrid.shipping import ship_library
from stopgrid.sources.scratch import materialize, materialize_all

BUSY_STOP_CALLS = 5_000
CALLS_PER_PARTITION = 100_000

_TRANSFER_KEY = ["from_stop_id", "to_stop_id", "transfer_type"]
_WAITS_SCHEMA = pa.schema(
    {
        "service_date": pa.date32(),
        "from_stop_id": pa.string(),
        "to_stop_id": pa.string(),
        "transfer_type": pa.int32(),
        "arrival_count": pa.int64(),
        "broken_count": pa.int64(),
        "first_broken_seconds": pa.int32(),
        "min_wait_seconds": pa.int32(),
        "mean_wait_seconds": pa.float64(),
        "max_wait_seconds": pa.int32(),
    }
)
# Greater than any arrival time plus any transfer time.
_NO_DEPARTURE_SENTINEL = 1 << 34


def transfer_waits(
    calls: DataFrame,
    service_date: DataFrame,
    transfer: DataFrame,
    busy_stop_calls: int = BUSY_STOP_CALLS,
) -> DataFrame:
    """Return arrival counts, broken connection counts and wait time statistics per transfer and date.

    An arrival connects to the first departure of a different trip from the transfer's destination stop, on the
    same service date, once the minimum transfer time has elapsed. Stops with more than ``busy_stop_calls`` calls
    are pre-aggregated per second, which bounds the row count even at hubs without changing the result.
    """
    links = transfer.where(F.col("transfer_type") != TRANSFER_IMPOSSIBLE).fillna(
        {"min_transfer_time": 0}
    )
    calls = calls.select(
        "stop_id",
        "service_id",
        "trip_id",
        F.when(
            is_pickup_drop_off_allowed(F.col("drop_off_type")), F.col("arrival_seconds")
        ).alias("arrives"),
        F.when(
            is_pickup_drop_off_allowed(F.col("pickup_type")), F.col("departure_seconds")
        ).alias("leaves"),
    )
    links, active_dates, calls = materialize_all(
        links, active_service_dates(service_date), calls
    )
    num_partitions = max(
        calls.count() // CALLS_PER_PARTITION,
        calls.sparkSession.sparkContext.defaultParallelism,
    )
    busy_stops = (
        calls.groupBy("stop_id")
        .count()
        .where(F.col("count") > busy_stop_calls)
        .select("stop_id")
    )
    links, busy_stops = materialize_all(
        _assign_partitions(links, num_partitions), busy_stops
    )

    regular_calls, busy_calls = (
        with_day_patterns(calls.join(busy_stops, "stop_id", how), active_dates)
        for how in ("anti", "semi")
    )
    arrivals, departures = materialize_all(
        _arrivals_by_second(busy_calls), _top_two_departures_per_second(busy_calls)
    )
    timetables = union_all(
        [
            regular_calls.drop("service_id").withColumn("arrivals", F.lit(1)),
            arrivals,
            departures,
        ]
    )
    partition_stops = links.selectExpr(
        "part", "explode(array(from_stop_id, to_stop_id)) AS stop_id"
    ).distinct()
    busy_origin_links = links.selectExpr(
        "part", "from_stop_id AS stop_id", "to_stop_id"
    ).join(busy_stops, "stop_id")
    partition_stops, busy_origin_links = materialize_all(
        partition_stops, busy_origin_links
    )
    partition_calls = union_all(
        [
            lookup_join(timetables, partition_stops, "stop_id"),
            _restore_through_trip_ids(busy_calls, timetables, busy_origin_links),
        ]
    )

    ship_library(calls.sparkSession)
    num_tasks = max(num_partitions, get_shuffle_partitions(calls))
    left, right = (
        df.toDF(*df.columns).repartition(num_tasks, "part").groupBy("part")
        for df in (links, partition_calls)
    )
    return left.cogroup(right).applyInArrow(
        _compute_partition_waits, from_arrow_schema(_WAITS_SCHEMA)
    )


def _assign_partitions(links: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each transfer a ``part`` by hashing its lower-degree endpoint, so hubs do not cause skew."""
    degrees = (
        links.selectExpr("explode(array(from_stop_id, to_stop_id)) AS stop_id")
        .groupBy("stop_id")
        .count()
    )
    for side in ("from", "to"):
        links = lookup_join(
            links, degrees.toDF(f"{side}_stop_id", f"{side}_links"), f"{side}_stop_id"
        )
    partition_key = F.expr(
        "least(struct(from_links AS n, from_stop_id AS id), struct(to_links AS n, to_stop_id AS id)).id"
    )
    return links.select(
        *_TRANSFER_KEY,
        "min_transfer_time",
        F.pmod(F.xxhash64(partition_key), F.lit(num_partitions)).alias("part"),
    )


def _arrivals_by_second(calls: DataFrame) -> DataFrame:
    """Count ``arrivals`` per stop and second across all trips. ``pattern`` is a bitmask of the days with that count."""
    keys = ["stop_id", "block", "arrives"]
    pattern_counts = (
        calls.where("arrives IS NOT NULL").groupBy(*keys, "pattern").count()
    )
    daily_counts = (
        explode_day_patterns(repartition_for_fanout(pattern_counts, *keys))
        .groupBy(*keys, "day")
        .agg(F.sum("count").alias("arrivals"))
    )
    return daily_counts.groupBy(*keys, "arrivals").agg(
        F.expr("bit_or(shiftleft(1L, day)) AS pattern")
    )


def _top_two_departures_per_second(calls: DataFrame) -> DataFrame:
    """Keep the first two departing trips per stop, second and date. One of the two always differs from the arriving trip."""
    keys = ["stop_id", "block", "leaves"]
    trips = (
        calls.where("leaves IS NOT NULL")
        .groupBy(*keys, "trip_id")
        .agg(F.bit_or("pattern").alias("pattern"))
    )
    window = preceding_rows_window(keys, ["trip_id"])
    trips = trips.withColumn("once", F.bit_or("pattern").over(window))
    trips = trips.withColumn("twice", F.expr("bit_or(pattern & once)").over(window))
    return trips.where("pattern & ~coalesce(twice, 0L) != 0").drop("once", "twice")


def _restore_through_trip_ids(
    busy_calls: DataFrame, timetables: DataFrame, busy_origin_links: DataFrame
) -> DataFrame:
    """Restore trip ids on aggregated arrivals whose trip also departs from the destination, to prevent self-connections."""
    departures = timetables.where("leaves IS NOT NULL").selectExpr(
        "stop_id AS to_stop_id", "trip_id"
    )
    through_trips = (
        lookup_join(departures, busy_origin_links, "to_stop_id")
        .select("part", "stop_id", "trip_id")
        .distinct()
    )
    through_arrivals = busy_calls.where("arrives IS NOT NULL").join(
        through_trips.hint("merge"), ["stop_id", "trip_id"]
    )
    adjustments_sql = "stack(2, trip_id, 1, NULL, -1) AS (trip_id, arrivals)"
    return through_arrivals.selectExpr(
        "part", "stop_id", "block", "pattern", "arrives", adjustments_sql
    )


def _compute_partition_waits(links: pa.Table, calls: pa.Table) -> pa.Table:
    def to_int_array(column: pa.ChunkedArray) -> np.ndarray:
        return column.fill_null(-1).to_numpy().astype(np.int64)

    def to_sorted_events(time_column: str) -> np.ndarray:
        """Return stop, time, trip, arrivals, pattern and block where the time is not null, sorted by the first three."""
        rows = calls.filter(calls[time_column].is_valid())
        stop_idx = pc.index_in(rows["stop_id"], stops)
        trip_idx = pc.index_in(rows["trip_id"], trips)
        columns = (
            stop_idx,
            rows[time_column],
            trip_idx,
            rows["arrivals"],
            rows["pattern"],
            rows["block"].cast(pa.int32()),
        )
        events = np.array([to_int_array(column) for column in columns])
        return events[:, np.lexsort(events[2::-1])]

    daily_tables = [_WAITS_SCHEMA.empty_table()]
    if not calls.num_rows:
        return daily_tables[0]
    stops = pc.unique(calls["stop_id"])
    trips = pc.unique(calls["trip_id"])
    endpoints = (
        pc.index_in(links[name], stops) for name in ("from_stop_id", "to_stop_id")
    )
    transfers = np.array(
        [to_int_array(column) for column in (*endpoints, links["min_transfer_time"])]
    )
    all_events = to_sorted_events("arrives"), to_sorted_events("leaves")
    for block in np.unique(all_events[0][5]).tolist():
        block_events = [events[:, events[5] == block] for events in all_events]
        for day in range(BLOCK_DAYS):
            arrivals, departures = (
                events[:4, events[4] & (1 << day) != 0] for events in block_events
            )
            served_idx = np.flatnonzero(np.isin(transfers[0], arrivals[0]))
            if len(served_idx):
                dates = np.full(len(served_idx), block + day, "datetime64[D]")
                metrics = _compute_daily_waits(
                    transfers[:, served_idx], arrivals, departures
                )
                daily_tables.append(
                    pa.table(
                        [
                            dates,
                            *links.select(_TRANSFER_KEY).take(served_idx).columns,
                            *metrics,
                        ],
                        schema=_WAITS_SCHEMA,
                    )
                )
    return pa.concat_tables(daily_tables).combine_chunks()


def _compute_daily_waits(
    transfers: np.ndarray, arrivals: np.ndarray, departures: np.ndarray
) -> list[pa.Array]:
    """Compute wait metrics from one date's sorted calls. Every transfer must have at least one arrival."""
    group_starts = np.flatnonzero(np.diff(arrivals[:3], prepend=-1).any(axis=0))
    count = np.add.reduceat(arrivals[3], group_starts)
    (arr_stop, arr_time, arr_trip), count = (
        arrivals[:3, group_starts[count > 0]],
        count[count > 0],
    )

    origin, target, transfer_time = transfers
    origin_starts = np.searchsorted(arr_stop, origin)
    sizes = np.searchsorted(arr_stop, origin, "right") - origin_starts
    offsets = sizes.cumsum() - sizes
    arr_idx = np.arange(sizes.sum()) + np.repeat(origin_starts - offsets, sizes)
    arr_time = arr_time[arr_idx]
    arr_trip = arr_trip[arr_idx]
    count = count[arr_idx]
    target = np.repeat(target, sizes)

    # Append a sentinel departure that sorts after every stop and matches no trip, so searches stay in bounds.
    sentinel_stop = max(target.max(), departures[0].max(initial=0)) + 1
    dep_stop, dep_time, dep_trip = np.append(
        departures[:3], [[sentinel_stop], [0], [-1]], axis=1
    )
    dep_idx = np.searchsorted(
        dep_stop * _NO_DEPARTURE_SENTINEL + dep_time,
        target * _NO_DEPARTURE_SENTINEL + arr_time + np.repeat(transfer_time, sizes),
    )
    is_same_trip = dep_trip[dep_idx] == arr_trip
    trip_boundaries = np.flatnonzero(np.diff(dep_trip)) + 1
    dep_idx[is_same_trip] = trip_boundaries[
        np.searchsorted(trip_boundaries, dep_idx[is_same_trip], "right")
    ]

    is_connected = dep_stop[dep_idx] == target
    wait = dep_time[dep_idx] - arr_time
    num_arrivals = np.add.reduceat(count, offsets)
    num_connected = np.add.reduceat(count * is_connected, offsets)
    return [
        pa.array(num_arrivals),
        pa.array(num_arrivals - num_connected),
        pa.array(
            np.minimum.reduceat(
                np.where(is_connected, _NO_DEPARTURE_SENTINEL, arr_time), offsets
            ),
            mask=num_connected == num_arrivals,
        ),
        pa.array(
            np.minimum.reduceat(
                np.where(is_connected, wait, _NO_DEPARTURE_SENTINEL), offsets
            ),
            mask=num_connected == 0,
        ),
        pa.array(
            np.add.reduceat(wait * count * is_connected, offsets)
            / np.maximum(num_connected, 1),
            mask=num_connected == 0,
        ),
        pa.array(
            np.maximum.reduceat(wait * is_connected, offsets), mask=num_connected == 0
        ),
    ]
