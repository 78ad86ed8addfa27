"""Compare two editions of a feed, and detect duplicate trips within an edition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.functions.text import latitude, longitude, stripped
from stopgrid.functions.timetable import is_pickup_drop_off_allowed
from stopgrid.operators.geometry import great_circle_km
from stopgrid.operators.keyed import (
    deduplicate_by_key,
    lookup_join,
    union_all,
    with_preceding,
)
from stopgrid.operators.service_days import aggregate_by_date, active_service_dates
from stopgrid.sources.scratch import materialize

# Smaller shifts can be caused by rounding coordinates to four decimals or by re-surveying a stop.
MOVE_THRESHOLD_METRES = 20

_DEPARTURE_COLUMNS = ("departures_before", "departures_after")


def supply_changes(
    before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Return the stops and routes whose departure counts differ on any date, with totals and ``change_kind``.

    Each edition is a pair: ``departures`` by service, route and stop, and the active service dates to compare.
    Service ids are not stable across editions, so they are prefixed per edition and only dates are matched.
    """
    departure_dfs, date_dfs = [], []
    for edition_index, (column, (departures, active_dates)) in enumerate(
        zip(_DEPARTURE_COLUMNS, (before, after))
    ):
        service_id_sql = f"'{edition_index}' || service_id AS service_id"
        entities_sql = (
            "stack(2, 'stop', stop_id, 'route', route_id) AS (entity_kind, entity_id)"
        )
        departure_dfs.append(
            departures.selectExpr(
                service_id_sql, entities_sql, f"departures AS {column}"
            )
        )
        date_dfs.append(active_dates.selectExpr(service_id_sql, "service_date"))

    keys = ["entity_kind", "entity_id"]
    totals = [F.sum(column).alias(column) for column in _DEPARTURE_COLUMNS]
    by_service = (
        union_all(departure_dfs)
        .filter("entity_id IS NOT NULL")
        .fillna(0)
        .groupBy("service_id", *keys)
        .agg(*totals)
    )
    changed = (
        aggregate_by_date(
            by_service,
            union_all(date_dfs),
            keys,
            dict.fromkeys(_DEPARTURE_COLUMNS, "sum"),
        )
        .selectExpr("*", "departures_after - departures_before AS delta")
        .groupBy(*keys)
        .agg(
            *totals,
            F.expr("sum(delta) AS delta"),
            F.expr("count_if(delta > 0) AS days_gained"),
            F.expr("count_if(delta < 0) AS days_lost"),
        )
        .filter("days_gained + days_lost > 0")
    )
    change_kind_sql = """CASE WHEN departures_before = 0 THEN 'new' WHEN departures_after = 0 THEN 'withdrawn'
        WHEN delta > 0 THEN 'gain' WHEN delta < 0 THEN 'loss' ELSE 'shifted' END"""
    return changed.withColumn("change_kind", F.expr(change_kind_sql))


def stop_changes(
    before: DataFrame, after: DataFrame, threshold_metres: float = MOVE_THRESHOLD_METRES
) -> DataFrame:
    """Compare the raw stops of two editions, returning one row per stop and ``change_kind`` with names and distance.

    A stop is ``added``, ``removed``, ``renamed`` or ``moved`` by more than ``threshold_metres``. A stop with valid
    coordinates in only one edition is ``position_lost`` or ``position_gained``. Duplicate ids keep their first row.
    """

    def parse_stops(raw_stops: DataFrame, alias: str) -> DataFrame:
        stops = raw_stops.selectExpr(
            "line_no",
            f"{stripped('stop_id')} AS stop_id",
            f"{stripped('stop_name')} AS name",
            f"radians({latitude('stop_lat')}) AS lat",
            f"radians({longitude('stop_lon')}) AS lon",
        )
        deduplicated = deduplicate_by_key(
            stops.filter("stop_id IS NOT NULL"), ["stop_id"]
        )
        return deduplicated.selectExpr(
            "stop_id",
            f"struct(name, lat, lon, lat + lon IS NOT NULL AS placed) AS {alias}",
        )

    old, new = F.col("old"), F.col("new")
    distance = 1000 * great_circle_km(old, new)
    conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "renamed": old.isNotNull()
        & new.isNotNull()
        & ~old["name"].eqNullSafe(new["name"]),
        "moved": distance > threshold_metres,
        "position_lost": old["placed"] & ~new["placed"],
        "position_gained": ~old["placed"] & new["placed"],
    }
    changes = F.array_compact(
        F.array(*(F.when(condition, kind) for kind, condition in conditions.items()))
    )
    joined = parse_stops(before, "old").join(
        parse_stops(after, "new"), "stop_id", "full"
    )
    return joined.select(
        "stop_id",
        F.explode(changes).alias("change_kind"),
        old["name"].alias("name_before"),
        new["name"].alias("name_after"),
        distance.alias("distance_metres"),
    )


def duplicated_trips(calls: DataFrame, service_date: DataFrame, hot: bool) -> DataFrame:
    """Return, for each date, the trips that duplicate the route and timetable of an active trip with a lower id.

    Timetables are compared by call count and a 128-bit hash XORed across calls, which avoids collecting a
    trip's calls into an array. ``hot`` indicates whether any trip id is a hot key.
    """
    calls = with_preceding(
        calls,
        "earlier",
        F.sum,
        F.lit(1),
        keys=["trip_id"],
        order=["stop_sequence"],
        hot=hot,
    )
    hash_inputs = "coalesce(earlier, 0), stop_id, arrival_seconds, departure_seconds"
    hashes_sql = ", ".join(
        f"bit_xor(xxhash64({seed}, {hash_inputs}))" for seed in (1, 2)
    )
    trips = calls.groupBy("trip_id", "route_id", "service_id").agg(
        F.expr(f"concat_ws(' ', count(*), {hashes_sql}, route_id) AS timetable"),
        F.count_if(is_pickup_drop_off_allowed(F.col("pickup_type"))).alias(
            "surplus_departures"
        ),
        F.count("*").alias("call_count"),
    )
    trips = materialize(trips.filter("call_count >= 2"))
    duplicate_timetables = trips.groupBy("timetable").count().filter("count > 1")
    active_trips = lookup_join(
        lookup_join(trips, duplicate_timetables, "timetable", "left_semi"),
        active_service_dates(service_date),
        "service_id",
    )
    active_trips = materialize(
        active_trips.selectExpr("*", "struct(service_date, timetable) AS run")
    )
    groups = active_trips.groupBy("run").agg(
        F.min("trip_id").alias("original_trip_id"), F.count("*").alias("group_size")
    )
    duplicates = lookup_join(active_trips, groups, "run").filter(
        "trip_id != original_trip_id"
    )
    return duplicates.select(
        "service_date",
        "trip_id",
        "route_id",
        "original_trip_id",
        "group_size",
        "surplus_departures",
    )
